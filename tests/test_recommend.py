"""Association scores, predictor ranking and recommendation rules."""

from __future__ import annotations

import pytest

from cartwise.operators import associations as AS


@pytest.fixture()
def scores(spark):
    rows = [("BAKERY", "DAIRY", 0.40), ("BAKERY", "DELI", 0.30), ("BAKERY", "PET", 0.20),
            ("BAKERY", "PRODUCE", 0.10), ("DAIRY", "DELI", 0.50), ("DAIRY", "BAKERY", 0.25),
            ("DAIRY", "PRODUCE", 0.15), ("DAIRY", "PET", 0.10)]
    return spark.createDataFrame(rows, AS.SCORE_SCHEMA)


@pytest.fixture()
def vocabulary(spark):
    names = ["BAKERY", "DAIRY", "DELI", "PET", "PRODUCE"]
    return spark.createDataFrame(list(enumerate(names)), "position int, commodity string")


def _recommend(spark, scores, vocabulary, requests):
    reqs = spark.createDataFrame(requests, "request_id bigint, items string")
    ranked = AS.rank_predictors(scores, vocabulary)
    out = AS.recommend(AS.request_items(reqs, "request_id", "items"), ranked, "request_id")
    return {rid: [(r.rank, r.item, r.score, r.based_on) for r in sorted(out.collect(), key=lambda r: r.rank)
                  if r.request_id == rid] for rid, _ in requests}


def test_first_occurrence_wins_and_held_items_may_return(spark, scores, vocabulary):
    got = _recommend(spark, scores, vocabulary,
                     [(1, "BAKERY,DAIRY,PET"), (2, "PET"), (3, ""), (4, None), (5, ",BAKERY"),
                      (6, "BAKERY, DAIRY")])
    assert got[1] == [(1, "DELI", 0.30, "BAKERY"), (2, "PET", 0.20, "BAKERY"), (3, "PRODUCE", 0.15, "DAIRY")]
    assert got[2] == [] and got[3] == [] and got[4] == [] and got[5] == []
    # " DAIRY" is not trimmed, so it is not a trained target and DAIRY stays a candidate.
    assert [r[1] for r in got[6]] == ["DAIRY", "DELI", "PET"]


def test_rank_ties_follow_vocabulary(spark, vocabulary):
    s = spark.createDataFrame([("T", "PET", 0.5), ("T", "DELI", 0.5), ("T", "BAKERY", 0.1)], AS.SCORE_SCHEMA)
    ranked = AS.rank_predictors(s, vocabulary).orderBy("rank").collect()
    assert [r.predictor for r in ranked] == ["DELI", "PET", "BAKERY"]
    assert [r.predictor for r in AS.rank_predictors(s, vocabulary, k=1).collect()] == ["DELI"]


def test_planted_pair_ranks_each_other_first(spark):
    # Made-up baskets: A and B always together, C and D independent noise.
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        ab = rnd.random() < 0.5
        m = [int(ab), int(ab), int(rnd.random() < 0.5), int(rnd.random() < 0.5)]
        rows.append((i, m))
    encoded = spark.createDataFrame(rows, "basket_num bigint, membership array<int>")
    vocab = ["A", "B", "C", "D"]
    scores = AS.train_associations(encoded, vocab, max_targets=None, trees=20)
    v = spark.createDataFrame(list(enumerate(vocab)), "position int, commodity string")
    top = {r.target: r.predictor for r in AS.rank_predictors(scores, v, k=1).collect()}
    assert top["A"] == "B" and top["B"] == "A"
    sums = {r.target: r["s"] for r in scores.groupBy("target").agg({"importance": "sum"})
            .withColumnRenamed("sum(importance)", "s").collect()}
    assert all(abs(x - 1.0) < 1e-6 for x in sums.values())


def test_constant_target_gets_zero_importances(spark):
    rows = [(i, [1, i % 2, (i // 2) % 2]) for i in range(40)]
    encoded = spark.createDataFrame(rows, "basket_num bigint, membership array<int>")
    scores = AS.train_associations(encoded, ["X", "Y", "Z"], max_targets=None, trees=5)
    assert all(r.importance == 0.0 for r in scores.where("target = 'X'").collect())


def test_hit_rate_equals_hiding_items_one_by_one(spark, scores, vocabulary):
    import hashlib
    import random
    from collections import Counter

    rnd, names = random.Random(5), ["BAKERY", "DAIRY", "DELI", "PET", "PRODUCE"]
    baskets = [(k, sorted(rnd.sample(names, rnd.randint(0, 5)))) for k in range(60)]
    ranked = AS.rank_predictors(scores, vocabulary).cache()
    hidden, rest = {}, []
    for number, items in baskets:
        if len(items) > 1:
            hidden[number] = min(items, key=lambda item: hashlib.md5(f"42:{number}:{item}".encode()).hexdigest())
            rest.append((number, [item for item in items if item != hidden[number]]))
    shown = spark.createDataFrame(rest, "basket_num bigint, items array<string>")
    advised = {(r.basket_num, r.item) for r in AS.recommend(AS.array_items(shown, "basket_num", "items"), ranked, "basket_num").collect()}
    expected = Counter(hidden.values())
    hits = Counter(item for number, item in hidden.items() if (number, item) in advised)
    got = AS.hidden_item_hits(spark.createDataFrame(baskets, "basket_num bigint, items array<string>"), ranked, "basket_num").collect()
    assert {r.commodity: (r.baskets, r.hits, r.hit_rate) for r in got} == {c: (n, hits[c], hits[c] / n) for c, n in expected.items()}
    assert 0 < sum(hits.values()) < len(hidden)


def test_hit_rate_covers_every_basket_not_learned_from(spark, small_root):
    from cartwise.operators import baskets as B
    from cartwise.operators.mining import basket_sets
    from cartwise.plans.common import tables
    from cartwise.plans.recommend import recommendation_hit_rate

    lines, products = tables(spark, small_root, "purchase_lines", "products")
    learned = {r.basket_num for r in B.split_baskets(B.sample_baskets(lines)).where("split = 'train'").collect()}
    larger = {r.basket_num for r in basket_sets(lines, products).where("size(items) > 1").collect()}
    rows = recommendation_hit_rate(spark, small_root).collect()
    assert sum(r.baskets for r in rows) == len(larger - learned)
    assert all(0 <= r.hits <= r.baskets for r in rows)


def test_baskets_are_read_once_for_all_hidden_items(spark, scores, vocabulary):
    # Made-up baskets.
    baskets = spark.createDataFrame([(1, ["A", "B"]), (2, ["A", "C"])], "basket_num long, items array<string>")
    hits = AS.hidden_item_hits(baskets, AS.rank_predictors(scores, vocabulary), "basket_num")
    plan = hits._jdf.queryExecution().withCachedData().toString()
    assert plan.count("InMemoryRelation") >= 2 and "LogicalRDD [basket_num" not in plan.split("InMemoryRelation")[0]
    assert sum(r.baskets for r in hits.collect()) == 2
