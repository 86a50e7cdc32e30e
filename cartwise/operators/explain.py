"""Model explanations: instance picking, partial dependence and local surrogates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cartwise.operators.positions import exact_percentiles, exact_percentiles_of, with_positions


def rows_at(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with their ``position`` in key order, for the positions in ``wanted``.

    ``wanted`` has one column ``index``, returned too; an index past the end means the last row.
    """
    placed = with_positions(rows, key)
    last = placed.count() - 1
    if last < 0:
        raise ValueError("no rows to pick from")
    asked = wanted.select("index", F.least(F.col("index").cast("long"), F.lit(last)).alias("position")).distinct()
    return placed.join(asked, "position").withColumn("position", F.col("position").cast("int"))


def pick_instance(rows: DataFrame, key: str, features: list[str], index: int = 0) -> DataFrame:
    """The row at a 0-based position in key order; past the end means the last row."""
    if index is None or int(index) < 0:
        raise ValueError("index must be a non-negative integer")
    asked = rows.sparkSession.range(1).select(F.lit(int(index)).alias("index"))
    return rows_at(rows, key, asked).select(
        "position", key, "churn", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features])


# Partial dependence -----------------------------------------------------------

def pdp_grid(train: DataFrame, column: str, key: str, grid_size: int = 100,
             lower: float = 0.05, upper: float = 0.95) -> list[float]:
    """The grid of one feature: its sorted distinct values when fewer than ``grid_size``,
    otherwise ``grid_size`` even steps between two percentiles (linear interpolation)."""
    few = train.select(column).distinct().limit(grid_size).collect()
    if len(few) < grid_size:
        return sorted(float(r[0]) for r in few if r[0] is not None)
    lo, hi = exact_percentiles(train, column, key, (lower, upper))
    step = (hi - lo) / (grid_size - 1)
    return [lo + i * step for i in range(grid_size)]


def partial_dependence(classifier, train: DataFrame, columns: list[str], grids: dict[str, list[float]],
                       prob_col: str = "probability") -> DataFrame:
    """Mean class-1 probability over all rows with one feature forced to each grid value.

    Every row is repeated once per grid value of each requested feature (the grid
    is a bounded list of literals), all requests are scored in one job, and the
    means are a grouped aggregate.
    """
    frames = []
    for column in columns:
        grid = grids[column]
        if not grid:
            continue
        points = F.explode(F.array(*[F.struct(F.lit(i).alias("grid_index"), F.lit(float(g)).alias("z_value"))
                                     for i, g in enumerate(grid)])).alias("g")
        forced = train.select(*[c for c in train.columns if c != column], points) \
            .select("*", F.col("g.grid_index").alias("grid_index"), F.col("g.z_value").alias(column)) \
            .drop("g").withColumn("feature", F.lit(column)).withColumn("z_value", F.col(column))
        frames.append(forced)
    if not frames:
        raise ValueError("no grid values to evaluate")
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    scored = classifier.transform(stacked).withColumn("_p", vector_to_array(prob_col)[1])
    return scored.groupBy("feature", "grid_index", "z_value").agg(F.avg("_p").alias("mean_probability"))


# Local surrogate explanations (LIME) -------------------------------------------

QUARTILES = (0.25, 0.5, 0.75)


def quartile_bins(train: DataFrame, columns: list[str], key: str) -> dict[str, list[float]]:
    """Training quartiles per feature (exact, linear interpolation)."""
    return exact_percentiles_of(train, columns, key, QUARTILES)


def _bin_of(col: F.Column, cuts: list[float]) -> F.Column:
    return (F.when(col <= cuts[0], 0).when(col <= cuts[1], 1).when(col <= cuts[2], 2).otherwise(3))


def bin_statistics(train: DataFrame, columns: list[str], cuts: dict[str, list[float]]) -> dict:
    """Per feature and quartile bin: frequency, mean, deviation, min and max of training values."""
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("f"), _bin_of(F.col(c), cuts[c]).alias("b"), F.col(c).cast("double").alias("v"))
        for i, c in enumerate(columns)])).alias("s")).select("s.*")
    rows = stacked.groupBy("f", "b").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
                                         F.stddev_pop("v").alias("std"), F.min("v").alias("lo"),
                                         F.max("v").alias("hi")).collect()
    out = {c: {} for c in columns}
    for r in rows:
        out[columns[r.f]][r.b] = (r.n, r.mean, r.std or 0.0, r.lo, r.hi)
    return out


def condition_text(name: str, b: int, cuts: list[float]) -> str:
    q1, q2, q3 = cuts
    return {0: f"{name} <= {q1:.2f}", 1: f"{q1:.2f} < {name} <= {q2:.2f}",
            2: f"{q2:.2f} < {name} <= {q3:.2f}", 3: f"{name} > {q3:.2f}"}[b]


def truncated_normal(rng, mean: float, deviation: float, low: float, high: float, size: int):
    """Normal draws within [low, high], where ``mean`` lies too; draws outside are drawn anew."""
    import numpy as np

    if deviation <= 0 or high <= low:
        return np.full(size, min(max(mean, low), high))
    values = rng.normal(mean, deviation, size)
    while (outside := np.flatnonzero((values < low) | (values > high))).size:
        values[outside] = rng.normal(mean, deviation, outside.size)
    return values


def _generator(key: str, columns: list[str], cuts: dict, stats: dict, num_samples: int, seed: int):
    import numpy as np
    import pandas as pd

    def bin_index(x, c):
        q1, q2, q3 = cuts[c]
        return 0 if x <= q1 else 1 if x <= q2 else 2 if x <= q3 else 3

    def generate(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, inst in pdf.iterrows():
            rng = np.random.default_rng([seed, int(inst[key]) & 0x7FFFFFFFFFFFFFFF])
            data = {key: np.full(num_samples, inst[key], dtype="int64"),
                    "sample_id": np.arange(num_samples, dtype="int32")}
            for c in columns:
                own = bin_index(float(inst[c]), c)
                bins = sorted(stats[c])
                freq = np.array([stats[c][b][0] for b in bins], dtype=float)
                chosen = rng.choice(bins, size=num_samples, p=freq / freq.sum())
                values = np.empty(num_samples)
                for b in bins:
                    mask = chosen == b
                    _, mean, std, lo, hi = stats[c][b]
                    values[mask] = truncated_normal(rng, mean, std, lo, hi, int(mask.sum()))
                values[0] = float(inst[c])
                chosen[0] = own
                data[c] = values
                data[f"same_{c}"] = (chosen == own).astype("int32")
            out.append(pd.DataFrame(data))
        return pd.concat(out, ignore_index=True)
    return generate


def _fitter(key: str, columns: list[str], cuts: dict, num_features: int, kernel_width: float, alpha: float):
    import numpy as np
    import pandas as pd

    def ridge(x, y, w):
        xm = np.average(x, axis=0, weights=w)
        ym = np.average(y, weights=w)
        xc, yc = x - xm, y - ym
        sw = np.sqrt(w)[:, None]
        a = (xc * sw).T @ (xc * sw) + alpha * np.eye(x.shape[1])
        coef = np.linalg.solve(a, (xc * sw).T @ (yc * np.sqrt(w)))
        pred = xc @ coef + ym
        ss_res = np.sum(w * (y - pred) ** 2)
        ss_tot = np.sum(w * (y - ym) ** 2)
        return coef, (1 - ss_res / ss_tot) if ss_tot > 0 else 0.0

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sample_id")
        x = pdf[[f"same_{c}" for c in columns]].to_numpy(dtype=float)
        y = pdf["p"].to_numpy(dtype=float)
        d = np.sqrt(((1.0 - x) ** 2).sum(axis=1))
        w = np.sqrt(np.exp(-(d ** 2) / kernel_width ** 2))
        chosen = []
        for _ in range(min(num_features, len(columns))):
            best, best_score = None, -np.inf
            for j in range(len(columns)):
                if j in chosen:
                    continue
                _, score = ridge(x[:, chosen + [j]], y, w)
                if score > best_score:
                    best, best_score = j, score
            chosen.append(best)
        coef, _ = ridge(x[:, chosen], y, w)
        inst = pdf.iloc[0]
        rows = []
        for j, cf in zip(chosen, coef):
            c = columns[j]
            q1, q2, q3 = cuts[c]
            v = float(inst[c])
            b = 0 if v <= q1 else 1 if v <= q2 else 2 if v <= q3 else 3
            rows.append((int(inst[key]), c, condition_text(c, b, cuts[c]), float(cf)))
        rows.sort(key=lambda r: -abs(r[3]))
        return pd.DataFrame([(*r, i + 1) for i, r in enumerate(rows)],
                            columns=[key, "feature", "condition", "weight", "rank"])
    return fit


def local_explanations(classifier, train: DataFrame, instances: DataFrame, key: str, columns: list[str],
                       num_features: int = 5, num_samples: int = 5000, seed: int = 42,
                       prob_col: str = "probability") -> DataFrame:
    """LIME-style explanation (Ribeiro, Singh and Guestrin, 2016) of each instance.

    Per instance: draw ``num_samples`` perturbations from the training quartile
    bins (the first is the instance), score them with the classifier in Spark,
    weight them by an exponential kernel on the bin-agreement distance, select
    ``num_features`` features forward and fit a weighted ridge regression
    (alpha 1) to the class-1 probability.  Generation and the small solve run per
    instance on executors; nothing but bounded quartile statistics reaches the driver.
    """
    cuts = quartile_bins(train, columns, key)
    stats = bin_statistics(train, columns, cuts)
    sample_schema = f"{key} bigint, sample_id int, " + ", ".join(
        f"{c} double, same_{c} int" for c in columns)
    samples = instances.select(key, *columns).distinct().groupBy(key).applyInPandas(
        _generator(key, columns, cuts, stats, num_samples, seed), sample_schema)
    scored = classifier.transform(samples).select(
        key, "sample_id", *columns, *[f"same_{c}" for c in columns],
        vector_to_array(prob_col)[1].alias("p"))
    kernel_width = 0.75 * len(columns) ** 0.5
    return scored.groupBy(key).applyInPandas(
        _fitter(key, columns, cuts, num_features, kernel_width, 1.0),
        f"{key} bigint, feature string, condition string, weight double, rank int")
