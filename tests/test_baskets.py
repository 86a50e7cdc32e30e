"""Basket sampling, lists, counts, encodings and mining."""

from __future__ import annotations

import itertools

import pytest

from cartwise.operators import mining as M
from cartwise.plans import baskets as P
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("sample_baskets", P.SAMPLE_BASKETS_SQL),
    ("basket_items", P.BASKET_ITEMS_SQL),
    ("top_commodity_pairs", P.TOP_COMMODITY_PAIRS_SQL),
    ("top_commodities", P.TOP_COMMODITIES_SQL),
    ("commodity_vocabulary", P.COMMODITY_VOCABULARY_SQL),
    ("encode_baskets", P.ENCODE_BASKETS_SQL),
    ("split_baskets", P.SPLIT_BASKETS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_basket_job_matches_sql(spark, small_root, name, sql):
    assert_same_rows(getattr(P, name)(spark, small_root), sql, small_root)


def test_take_all_when_fewer_baskets(spark, tiny_root):
    got = P.sample_baskets(spark, tiny_root, n=10 ** 9).count()
    _, exact = duckdb_rows("SELECT COUNT(DISTINCT basket_num) FROM purchase_lines", tiny_root)
    assert got == exact[0][0]
    assert P.sample_baskets(spark, tiny_root, n=None).count() == got


def test_vocabulary_is_stored(spark, small_root, scratch_dir):
    from cartwise.plans.baskets import commodity_vocabulary
    rows = commodity_vocabulary(spark, small_root, f"{scratch_dir}/vocabulary").collect()
    assert rows and sorted(rows) == sorted(spark.read.parquet(f"{scratch_dir}/vocabulary").collect())


def test_frequent_sets_over_several_blocks_of_baskets(spark):
    # Made-up baskets: every one has milk, every second bread, every fourth both and jam.
    sets = spark.range(30_000).selectExpr(
        "id as basket_num", "array_compact(array('milk', if(id % 2 = 0, 'bread', null), if(id % 4 = 0, 'jam', null))) as items")
    got = {tuple(r["items"]): r["baskets"] for r in M.frequent_commodity_sets(sets, 0.25).collect()}
    assert got == {("milk",): 30_000, ("bread",): 15_000, ("jam",): 7_500, ("bread", "milk"): 15_000, ("jam", "milk"): 7_500,
                   ("bread", "jam"): 7_500, ("bread", "jam", "milk"): 7_500}
    assert M.frequent_commodity_sets(sets.where("id < 0")).count() == 0
    # Baskets are counted as bitmaps, which take a small part of the space of their lists.
    blocks = M.basket_bitmaps(sets).collect()
    assert sum(b["baskets"] for b in blocks) == 30_000 and sum(len(b["bits"]) for b in blocks) < 30_000
    rules = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"]) for r in M.association_rules(sets, 0.25).collect()}
    assert len(rules) == 9 and rules[("bread",), "jam"] == (0.5, 2.0)
