"""CSV file readers and the versioned store."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cartwise.sources.csv_files import read_csv_inferred, read_csv_positional


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_inferred_reader_cleans_and_types(spark, scratch_dir):
    # Made-up CSV with padded names and values, a quoted comma and null tokens.
    path = _write(scratch_dir, "a.csv", ' HSHD_NUM , COMMODITY ,SPEND,DAY\n1, DAIRY ,1.5,2020-01-02\n'
                                        '2,"BEER, LIGHT",null,NA\nnull,NA,2,2020-02-03\n')
    df = read_csv_inferred(spark, path)
    assert df.columns == ["HSHD_NUM", "COMMODITY", "SPEND", "DAY"]
    types = dict(df.dtypes)
    assert types == {"HSHD_NUM": "bigint", "COMMODITY": "string", "SPEND": "double", "DAY": "date"}
    rows = df.orderBy("SPEND").collect()
    assert rows[0].COMMODITY == "BEER, LIGHT" and rows[0].SPEND is None and rows[0].DAY is None
    assert rows[1].COMMODITY == "DAIRY" and rows[1].DAY == dt.date(2020, 1, 2)


def test_positional_reader_fails_on_bad_record(spark, scratch_dir):
    schema = StructType([StructField("product_num", LongType()), StructField("department", StringType()),
                         StructField("commodity", StringType())])
    good = _write(scratch_dir, "p.csv", "PRODUCT_NUM,DEPARTMENT,COMMODITY\n10, FOOD ,DAIRY\n20,FOOD,\n")
    rows = read_csv_positional(spark, good, schema).orderBy("product_num").collect()
    assert rows[0].department == "FOOD" and rows[1].commodity is None
    bad = _write(scratch_dir, "q.csv", "PRODUCT_NUM,DEPARTMENT,COMMODITY\nx1,FOOD,DAIRY\n")
    with pytest.raises(Exception):
        read_csv_positional(spark, bad, schema)


def test_codes_with_a_type_letter_stay_text(spark, scratch_dir):
    with open(f"{scratch_dir}/codes.csv", "w") as file:
        file.write("code,size,exponent,day,word\n10D,1,1e3,2020-01-02,NaN\n20F,2.5,-2E-1,2020-02-03,Infinity\n")
    rows = read_csv_inferred(spark, f"{scratch_dir}/codes.csv").collect()
    assert [(r.code, r.size, r.exponent, r.word) for r in rows] == [("10D", 1.0, 1000.0, "NaN"), ("20F", 2.5, -0.2, "Infinity")]


def test_positional_reading_rejects_missing_and_surplus_fields(spark, scratch_dir):
    schema = StructType.fromDDL("a int, b string")
    for k, line in enumerate(["1,x", "1", "1,x,y", "z,x"]):
        with open(f"{scratch_dir}/{k}.csv", "w") as file:
            file.write(f"A,B\n{line}\n")
    assert [tuple(r) for r in read_csv_positional(spark, f"{scratch_dir}/0.csv", schema).collect()] == [(1, "x")]
    for k in (1, 2, 3):
        with pytest.raises(Exception):
            read_csv_positional(spark, f"{scratch_dir}/{k}.csv", schema)
