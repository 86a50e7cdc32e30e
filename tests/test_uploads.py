"""Upload parsing against Python's csv module, plus hand-made edge cases."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from cartwise.sources import dataset_store as store
from tests.oracle import duckdb_rows

EXPECTED = {"transactions": 9, "households": 9, "products": 3}
INT_FIELDS = {"transactions": (0, 1, 3, 5, 7, 8), "households": (0, 8), "products": (0,)}


def _null(v):
    v = v.strip()
    return None if v.lower() in ("", "null", "na") else v


def _is_int(v):
    import re
    return bool(re.fullmatch(r"[+-]?[0-9]+", v)) and -2 ** 63 <= int(v) < 2 ** 63


def _brute_force(root):
    _, files = duckdb_rows("SELECT file_id, kind, body FROM upload_files", root)
    rejects = {}
    for file_id, kind, body in files:
        for no, line in enumerate(body.split("\n"), start=1):
            line = line[:-1] if line.endswith("\r") else line
            if no == 1 or not line.strip():
                continue
            fields = next(csv.reader(io.StringIO(line)))
            exp = EXPECTED[kind]
            if len(fields) != exp:
                rejects[(file_id, no)] = (exp, len(fields), "field_count")
                continue
            bad = False
            for i in INT_FIELDS[kind]:
                v = _null(fields[i])
                bad |= v is not None and not _is_int(v)
            if kind == "transactions":
                import re
                v = _null(fields[4])
                bad |= v is not None and not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v)
            if bad:
                rejects[(file_id, no)] = (exp, len(fields), "bad_number")
    return files, rejects


def _files(spark, rows):
    return spark.createDataFrame(
        [(i + 1, b, k, f"{k}.csv", dt.datetime(2020, 1, b % 28 + 1), body) for i, (b, k, body) in enumerate(rows)],
        "file_id bigint, batch_id bigint, kind string, file_name string, uploaded_at timestamp, body string")


# Made-up upload bodies for the test.
TX_OK = ('BASKET_NUM,HSHD_NUM,PURCHASE_,PRODUCT_NUM,SPEND,UNITS,STORE_R,WEEK_NUM, YEAR \r\n'
         '1, 10 ,2020-08-05,100,"1,5",1,EAST,32,2020\r\n\r\n'
         '2,11,05-AUG-20,101,2.50,null,"WE""ST",32,2020\n')
HH_OK = "HSHD_NUM,L,AGE_RANGE,MARITAL,INCOME_RANGE,HOMEOWNER,HSHD_COMPOSITION,HH_SIZE,CHILDREN\n10,Y,35-44,Married,50-74K,Homeowner,\"2 Adults, Kids\",3,NA\n"
PR_OK = "PRODUCT_NUM,DEPARTMENT,COMMODITY\n100, FOOD ,DAIRY\n101,FOOD,BAKERY"
PR_BAD = "PRODUCT_NUM,DEPARTMENT,COMMODITY\n100,FOOD,DAIRY,EXTRA\nx1,FOOD,BAKERY\n"


def test_failed_write_keeps_previous_version(spark, scratch_dir):
    path = scratch_dir + "/store"
    good = spark.createDataFrame([(1,)], "x int")
    store.write_version(spark, path, {"t": good})

    class Boom:
        @property
        def write(self):
            raise RuntimeError("disk full")
    with pytest.raises(RuntimeError):
        store.write_version(spark, path, {"t": good, "u": Boom()})
    assert len(store.completed_versions(spark, path)) == 1
    assert store.read_current(spark, path, "t").count() == 1
