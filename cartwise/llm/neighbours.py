"""Approximate nearest neighbours with balanced posting lists.

Vectors are clustered into lists of similar length, and a vector near the
boundary of several clusters is entered in each of them.  A query walks a graph of
the lists' centroids to find the closest ones, and searches those that are not
much farther away than the very closest.  How much farther is allowed is fitted on
sample queries, whose true neighbours are found among all vectors, so that the
wanted recall is met however the vectors are spread.

Nearness is the inner product.  Vectors get one more component that brings them
all to the same length, after which the largest inner product is the smallest
distance.  Identical vectors are indexed once, with as many of their smallest ids
as any result can show, so a vector that makes up a third of the table is no
burden.  Vectors that are null, zero, hold nulls or non-finite numbers, or have not
the most frequent number of components take no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.storage import stored

COPIES = 4             # posting lists that a boundary vector may enter
COPY_RATIO = 1.05      # and how much farther than the closest they may lie
NEIGHBOURS = 24        # links of each centroid in the graph to its closest ones
BACK_LINKS = 16        # and to centroids that count it among their closest
ENTRIES = 4            # centroids measured first, times the root of their number
LEAST_WALK = 32        # centroids that every search goes on for, lest it ends in the wrong region
BLOCK_ROWS = 8_192     # rows of a posting list searched by one task at a time


def usable_vectors(table: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
            .where(F.col("vector").isNotNull()).where(F.coalesce(finite, F.lit(False)))
            .where(F.exists("vector", lambda x: x != 0)))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Cluster centres; clusters that fill up are made to look farther away."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    handicap = np.zeros(lists)
    for _ in range(rounds):
        nearest, least = np.empty(len(sample), int), np.empty(len(sample))
        for k in range(0, len(sample), 1024):
            distance = _distances(sample[k:k + 1024], centres)
            nearest[k:k + 1024], least[k:k + 1024] = (distance + handicap).argmin(axis=1), distance.min(axis=1)
        size = np.bincount(nearest, minlength=lists)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, sample)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
        handicap += 0.1 * least.mean() * (size * lists / len(sample) - 1).clip(-1, 1)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    square = (rows ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * rows @ centres.T
    return np.sqrt(np.maximum(square, 0))


class CentroidGraph:
    """A graph that leads from any centroid to those closest to a vector."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        links = []
        for k in range(0, len(centres), 1024):
            distance = _distances(centres[k:k + 1024], centres)
            links.append(np.argsort(distance, axis=1, kind="stable")[:, 1:NEIGHBOURS + 1])
        near = np.concatenate(links)
        # Centroids that are nobody's closest need links towards them: each gets some from the closest with room.
        back, used = np.tile(np.arange(len(centres))[:, None], BACK_LINKS), np.zeros(len(centres), int)
        for k, closest in enumerate(near):
            giving = closest[used[closest] < BACK_LINKS][:BACK_LINKS // 2]
            back[giving, used[giving]] = k
            used[giving] += 1
        # A ring keeps the graph in one piece.
        ring = (np.arange(len(centres)) + 1) % len(centres)
        self.links = np.column_stack([near, back, ring, np.roll(np.arange(len(centres)), 1)])

    def closest(self, rows: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``wanted`` closest centroids to each row found by best-first search, and their distances."""
        order, distance = self.within(rows, 0.0, wanted)
        return order[:, :wanted], distance[:, :wanted]

    def within(self, rows: np.ndarray, ratio: float, least: int, usual: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Centroids up to ``ratio`` times as far from each row as its closest one, and the ``least`` closest anyway.

        A closest one nearer than ``usual`` counts as that far away.  All centroids are
        returned, nearest first, with their distances.  The search ends beyond the wanted
        ones; those it never measured come last, infinitely far away.
        """
        n, lists = len(rows), len(self.centres)
        wanted = min(max(least, LEAST_WALK), lists)
        every = np.arange(n)
        distance = np.full((n, lists), np.inf)
        expanded = np.zeros((n, lists), bool)
        entry = np.linspace(0, lists - 1, min(lists, 8 + ENTRIES * math.isqrt(lists))).astype(int)
        distance[:, entry] = _distances(rows, self.centres[entry])
        active = every
        while len(active):
            known = distance[active]
            bound = np.maximum(np.partition(known, wanted - 1, axis=1)[:, wanted - 1], ratio * np.maximum(known.min(axis=1), usual))
            waiting = np.where(expanded[active], np.inf, known)
            best = waiting.argmin(axis=1)
            nearest = waiting[np.arange(len(active)), best]
            going = np.isfinite(nearest) & (nearest <= bound)
            active, best = active[going], best[going]
            expanded[active, best] = True
            next_ = self.links[best]
            offsets = self.centres[next_] - rows[active][:, None, :]
            distance[active[:, None], next_] = np.sqrt((offsets ** 2).sum(axis=2))
        order = np.argsort(distance, axis=1, kind="stable")
        return order, distance[every[:, None], order]


def _best(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of each query's best rows, ties included, with scores summed the same way for all."""
    rough = queries @ rows.T
    if rough.shape[1] > k:
        bar = np.partition(rough, -k, axis=1)[:, -k]
        found = np.nonzero(rough >= (bar - 1e-9 * np.abs(bar) - 1e-12)[:, None])
    else:
        found = np.nonzero(np.ones_like(rough, bool))
    return *found, (queries[found[0]] * rows[found[1]]).sum(axis=1)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


class Index:
    """Posting lists over the vectors of a table, ready to be searched for ``k`` neighbours."""

    def __init__(self, vectors: DataFrame, k: int, recall: float, sample_rows: int, sample_queries: int):
        self.k, self.spark = k, vectors.sparkSession
        # One more id than asked for: a query never counts itself.
        copies = Window.partitionBy("vector").orderBy("vec_id")
        few = vectors.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
        self.distinct = stored(few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                               .withColumn("key", F.col("ids")[0]), "vectors")
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
        self.rows, self.longest = self.distinct.agg(F.count("*"), F.max(length)).first()
        if not self.rows:
            return
        self.lists = max(1, round(math.sqrt(self.rows)))
        share = min(1.0, 1.2 * sample_rows / self.rows)
        picked = self.distinct.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
        sample = self._level(_matrix(picked.select("vector").limit(sample_rows).toPandas()["vector"]))
        self.lists = min(self.lists, len(sample))
        self.graph = self.spark.sparkContext.broadcast(CentroidGraph(balanced_centroids(sample, self.lists)))
        self.postings = stored(self._postings(), "postings")
        # Long lists are searched in blocks, each of which meets all queries of its list.
        self.lengths = self.postings.groupBy("list").agg(F.count_if(F.col("nth") == 0).alias("own"),
                                                         F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
        self.sizes, self.blocks = np.zeros(self.lists, np.int64), np.zeros(self.lists, np.int64)
        for row in self.lengths.collect():  # one row per list
            self.sizes[row["list"]], self.blocks[row["list"]] = row["own"], row["blocks"]
        self.ratio = self._fit_ratio(recall, sample_queries)

    def _level(self, rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (rows ** 2).sum(1), 0))
        return np.column_stack([rows, rest])

    def _postings(self) -> DataFrame:
        graph, level = self.graph, self._leveller()

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for k in range(0, len(batch), 512):
                    part = batch.iloc[k:k + 512]
                    lists, distance = graph.value.closest(level(_matrix(part["vector"])), COPIES)
                    row, nth = np.nonzero(distance <= COPY_RATIO * distance[:, :1])
                    yield pd.DataFrame({"list": lists[row, nth], "nth": nth, "key": part["key"].to_numpy()[row],
                                        "vector": part["vector"].to_numpy()[row]})

        return self.distinct.select("key", "vector").mapInPandas(
            assign, "list int, nth int, key long, vector array<double>")

    def _leveller(self):
        longest = self.longest

        def level(rows: np.ndarray) -> np.ndarray:
            rest = np.sqrt(np.maximum(longest ** 2 - (rows ** 2).sum(1), 0))
            return np.column_stack([rows, rest])
        return level

    def _fit_ratio(self, recall: float, sample_queries: int) -> float:
        """The smallest distance ratio that reaches every wanted neighbour of the sample queries."""
        order = F.xxhash64(F.lit(11), "key")
        sample = self.distinct.select("key", "vector").orderBy(order).limit(sample_queries).toPandas()
        queries, names, k = _matrix(sample["vector"]), sample["key"].to_numpy(), self.k

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    q, row, score = _best(queries, _matrix(batch["vector"]), k + 1)
                    yield pd.DataFrame({"q": q, "key": batch["key"].to_numpy()[row], "list": batch["list"].to_numpy()[row],
                                        "score": score})

        best = Window.partitionBy("q").orderBy(F.desc("score"), "key")
        found = (self.postings.mapInPandas(scan, "q int, key long, list int, score double")
                 .groupBy("q", "key").agg(F.max("score").alias("score"), F.collect_set("list").alias("lists"))
                 .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).toPandas())
        flat = np.column_stack([queries, np.zeros(len(queries))])
        distance = _distances(flat, self.graph.value.centres)
        # A vector right beside a centroid has neighbours as far away as others have.
        nearest = distance.min(axis=1)
        self.usual = float(np.median(nearest))
        needed = [distance[q, lists].min() / max(nearest[q], self.usual)
                  for q, key, lists in zip(found["q"], found["key"], found["lists"])
                  if key != names[q] and max(nearest[q], self.usual) > 0]
        return float(np.quantile(needed, recall)) if needed else 1.0

    def search(self, queries: DataFrame) -> DataFrame:
        """The ``k`` nearest of each row of ``queries`` (``vec_id``, ``vector``), its own id left out."""
        asked = stored(queries.groupBy("vector").agg(F.min("vec_id").alias("query")), "queries")
        graph, sizes, blocks, ratio, usual, k = self.graph, self.sizes, self.blocks, self.ratio, self.usual, self.k
        # So many lists hold more than k vectors, whichever they are.
        enough = int(np.searchsorted(np.cumsum(np.sort(sizes)), k, "right")) + 1

        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 512):
                    part = batch.iloc[at:at + 512]
                    flat = np.column_stack([_matrix(part["vector"]), np.zeros(len(part))])
                    # Lists beyond the ratio are searched too while the nearer ones hold too few vectors.
                    near, distance = graph.value.within(flat, ratio, enough, usual)
                    before = np.cumsum(sizes[near], axis=1) - sizes[near]
                    row, nth = np.nonzero((distance <= ratio * np.maximum(distance[:, :1], usual)) | (before <= k))
                    times = blocks[near[row, nth]]
                    row, nth = np.repeat(row, times), np.repeat(nth, times)
                    block = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                    yield pd.DataFrame({"list": near[row, nth], "block": block, "query": part["query"].to_numpy()[row],
                                        "vector": part["vector"].to_numpy()[row]})

        # Few queries need much work each, so they are dealt out however small their table is.
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        wanted = asked.repartition(parts, "query").mapInPandas(choose, "list int, block int, query long, vector array<double>")
        entries = self.postings.join(F.broadcast(self.lengths), "list") \
            .select("list", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int").alias("block"), "key", "vector")

        def scan(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            parts = []
            if len(rows):
                vectors, keys = _matrix(rows["vector"]), rows["key"].to_numpy()
                for at in range(0, len(queries), 1024):
                    part = queries.iloc[at:at + 1024]
                    q, row, score = _best(_matrix(part["vector"]), vectors, k + 1)
                    parts.append(pd.DataFrame({"query": part["query"].to_numpy()[q], "key": keys[row], "score": score}))
            return pd.concat(parts) if parts else pd.DataFrame({"query": [], "key": [], "score": []})

        hits = wanted.groupBy("list", "block").cogroup(entries.groupBy("list", "block")) \
            .applyInPandas(scan, "query long, key long, score double")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
        near = (hits.groupBy("query", "key").agg(F.max("score").alias("score"))
                .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
                .join(self.distinct.select("key", "ids"), "key")
                .select("query", "score", F.explode("ids").alias("vec_id")))
        # Back from distinct query vectors to the rows that asked; each leaves itself out.
        few = near.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))) \
            .where(F.col("n") <= k + 1)
        answers = few.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near"))
        mine = queries.join(asked, "vector").select(F.col("vec_id").alias("query_id"), "query").join(answers, "query")
        others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
        return mine.select("query_id", F.posexplode(others).alias("rank", "hit")) \
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def nearest_neighbours(table: DataFrame, is_query, vec_id: str = "vec_id", embedding: str = "embedding", k: int = 20,
                       recall: float = 0.97, sample_rows: int = 20_000, sample_queries: int = 200) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and a table with fewer other rows returns them all.  ``sample_rows``
    bounds the vectors that centroids are fitted on, ``sample_queries`` the queries
    that the searched distance is fitted on; every vector is indexed.
    """
    vectors = stored(usable_vectors(table, vec_id, embedding), "usable-vectors")
    index = Index(vectors, k, recall, sample_rows, sample_queries)
    if not index.rows:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return index.search(vectors.where(is_query))
