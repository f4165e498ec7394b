"""Profiles and summary statistics: missing values, types, quartiles, fits,
histograms."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StringType, StructField, StructType

from tablelens.operators.ranking import prefix_sum
from tablelens.sources.store import work_root


def _missing(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    col = F.col(f"`{c}`")
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """Percentage of missing values per column, in column order.

    Columns: position (1-based), column_name, pct_missing = 100 x share of
    rows that are NULL (or NaN), rounded to a whole number, halves to even.
    Empty text is not missing. One pass computes every column; the single
    result row is turned into one row per column.
    """
    cols = df.columns
    sums = [
        F.sum(_missing(df, c).cast("long")).alias(f"m{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(F.count(F.lit(1)).alias("_n"), *sums)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"m{i}").alias("_missing"),
            )
            for i, c in enumerate(cols)
        ]
    )
    long = wide.select("_n", F.inline(entries))
    pct = F.bround(F.try_divide(F.col("_missing") * 100.0, F.col("_n")), 0)
    return long.select(
        F.col("position").cast("int"),
        "column_name",
        pct.cast("int").alias("pct_missing"),
    )


def schema_profile(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Each column with its position (1-based) and lower-case type name."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString())
        for i, f in enumerate(df.schema.fields)
    ]
    schema = StructType(
        [
            StructField("position", IntegerType(), False),
            StructField("column_name", StringType(), False),
            StructField("data_type", StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def exact_quantiles(df: DataFrame, c: str, probs: list[float]) -> tuple[int, list[float | None]]:
    """Exact quantiles of ``c`` by linear interpolation, and the value count.

    With n values sorted ascending and numbered from 0, quantile p lies at
    position (n-1)p between the neighbouring values. Values are reduced to
    (value, count), positioned with a distributed prefix sum, and only the
    few values at the needed positions are fetched.
    """
    vals = df.select(F.col(c).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = prefix_sum(counts, ["v"], "cnt").cache()
    n = ranked.agg(F.sum("cnt")).first()[0] or 0
    if n == 0:
        ranked.unpersist()
        return 0, [None for _ in probs]
    targets = sorted(
        {int(math.floor((n - 1) * p)) for p in probs}
        | {int(math.ceil((n - 1) * p)) for p in probs}
    )
    picks = ranked.agg(
        *[
            F.max(
                F.when(
                    (F.col("before") <= k) & (F.lit(k) < F.col("before") + F.col("cnt")),
                    F.col("v"),
                )
            ).alias(f"k{k}")
            for k in targets
        ]
    ).first()
    ranked.unpersist()
    at = {k: picks[f"k{k}"] for k in targets}
    out = []
    for p in probs:
        pos = (n - 1) * p
        lo, hi = int(math.floor(pos)), int(math.ceil(pos))
        frac = pos - lo
        out.append(at[lo] + (at[hi] - at[lo]) * frac)
    return n, out


def box_stats(df: DataFrame, c: str) -> DataFrame:
    """Box-plot figures of ``c``: n, q1, median, q3, whiskers, outlier count.

    Whiskers are the most extreme values within 1.5 IQR of the box; values
    beyond them are outliers.
    """
    n, (q1, med, q3) = exact_quantiles(df, c, [0.25, 0.5, 0.75])
    schema = (
        "n bigint, q1 double, median double, q3 double, whisker_low double, "
        "whisker_high double, n_outliers bigint"
    )
    v = F.col(c).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    if n == 0:
        return vals.agg(
            F.count(F.lit(1)).alias("n"),
            *[F.lit(None).cast("double").alias(x) for x in ("q1", "median", "q3", "whisker_low", "whisker_high")],
            F.lit(0).cast("bigint").alias("n_outliers"),
        ).select(*[s.split()[0] for s in schema.split(", ")])
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = F.col("v")
    return vals.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.lit(q1).alias("q1"),
        F.lit(med).alias("median"),
        F.lit(q3).alias("q3"),
        F.min(F.when(x >= lo_fence, x)).alias("whisker_low"),
        F.max(F.when(x <= hi_fence, x)).alias("whisker_high"),
        F.count(F.when((x < lo_fence) | (x > hi_fence), F.lit(1))).cast("bigint").alias("n_outliers"),
    )


def approx_quartiles(df: DataFrame, c: str, accuracy: int = 10_000) -> DataFrame:
    """n and approximate quartiles of ``c`` from a mergeable sketch.

    Each quartile is an actual value whose rank is within n / ``accuracy``
    of the exact rank; no sort or shuffle of the values is needed.
    """
    v = F.col(c).cast("double")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (
        df.where(v.isNotNull() & ~F.isnan(v))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            F.col("n").cast("bigint"),
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


def linear_fit(df: DataFrame, y: str, x: str) -> DataFrame:
    """Least-squares line y = intercept + slope x over rows with both values.

    Columns: n, slope, intercept, r2 (squared Pearson correlation). slope and
    intercept are NULL when n < 2 or x is constant; r2 also when y is
    constant.
    """
    yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
    stats = df.agg(
        F.regr_count(yy, xx).alias("n"),
        F.regr_sxx(yy, xx).alias("sxx"),
        F.regr_syy(yy, xx).alias("syy"),
        F.regr_sxy(yy, xx).alias("sxy"),
        F.regr_avgx(yy, xx).alias("ax"),
        F.regr_avgy(yy, xx).alias("ay"),
        # Merged sums of squares of a constant column may be slightly above 0.
        *(
            (F.min(F.when(other.isNotNull(), c)) < F.max(F.when(other.isNotNull(), c))).alias(name)
            for c, other, name in ((xx, yy, "x_varies"), (yy, xx, "y_varies"))
        ),
    )
    ok = F.col("x_varies") & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    r2 = F.when(
        ok & F.col("y_varies") & (F.col("syy") > 0),
        F.least(
            F.lit(1.0),
            F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")),
        ),
    )
    return stats.select(
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        F.when(ok, F.col("ay") - slope * F.col("ax")).alias("intercept"),
        r2.alias("r2"),
    )


def histogram(
    df: DataFrame, c: str, lo: float, hi: float, bins: int
) -> DataFrame:
    """Counts of ``c`` in ``bins`` equal bins over [lo, hi].

    Bin i covers [lo + (i-1)w, lo + iw); the last bin also holds ``hi``.
    NULLs and values outside [lo, hi] are not counted; empty bins report 0.
    """
    spark = df.sparkSession
    width = (hi - lo) / bins
    v = F.col(c).cast("double")
    idx = F.least(F.floor((v - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
    counts = (
        df.where(v.isNotNull() & (v >= lo) & (v <= hi))
        .groupBy(idx.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("bin_hi"),
    )
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select("bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        .orderBy("bin_lo")
    )


def group_quantile(
    df: DataFrame, keys: list[str], c: str, p: float, output: str
) -> DataFrame:
    """Exact quantile ``p`` of ``c`` per ``keys`` group, by linear
    interpolation (position (n-1)p among the group's sorted values).

    Values are reduced to (group, value, count) and positioned per group
    with :func:`prefix_sum`, so a group holding most of the rows is still
    spread over tasks. NULL and NaN values are skipped; NULL keys form a
    group.
    """
    v = F.col(c).cast("double")
    counts = (
        df.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(*keys, v.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    ranked = prefix_sum(counts, ["_v"], "_cnt", keys, output="_before")
    sizes = counts.groupBy(*keys).agg(F.sum("_cnt").alias("_n"))
    on = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    cond = on[0]
    for extra in on[1:]:
        cond = cond & extra
    joined = ranked.alias("r").join(sizes.alias("s"), cond).select(
        *[F.col(f"r.{k}").alias(k) for k in keys], "_v", "_cnt", "_before", "_n"
    )
    pos = (F.col("_n") - 1) * F.lit(p)
    lo, hi = F.floor(pos), F.ceil(pos)

    def at(k):
        return F.max(F.when((F.col("_before") <= k) & (k < F.col("_before") + F.col("_cnt")), F.col("_v")))

    picked = joined.groupBy(*keys).agg(
        at(lo).alias("_lo"), at(hi).alias("_hi"), F.first(pos - lo).alias("_frac")
    )
    return picked.select(
        *keys, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias(output)
    )


def multiple_fit(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Least-squares fit of ``target`` on all ``features`` together, with an intercept.

    Returns feature ('intercept' first), coefficient, and std_coefficient in
    standard deviations (NULL for the intercept). All are NULL if the target
    is constant or the best coefficients are not unique. Columns are centred
    and scaled before their products are summed, which keeps large units exact.
    """
    names = [*features, target]
    values = df.select(*(F.col(c).cast("double").alias(c) for c in names)).na.drop()
    stats = values.agg(
        F.count(F.lit(1)),
        *(f(c) for c in names for f in (F.avg, F.stddev_pop, F.min, F.max)),
    ).first()
    mean, spread, low, high = (stats[i::4] for i in range(1, 5))
    slopes = None
    if stats[0] > len(features) and all(a < b for a, b in zip(low, high)):
        scaled = [(F.col(c) - m) / s for c, m, s in zip(names, mean, spread)]
        products = values.agg(*(F.avg(x * y) for x in scaled for y in scaled)).first()
        corr = np.array(products).reshape(len(names), -1)
        if np.linalg.eigvalsh(corr[:-1, :-1])[0] > 1e-10:
            slopes = np.linalg.solve(corr[:-1, :-1], corr[:-1, -1]).tolist()
    rows = [("intercept", None, None), *((c, None, None) for c in features)]
    if slopes is not None:
        own = [b * spread[-1] / s for b, s in zip(slopes, spread)]
        start = mean[-1] - sum(b * m for b, m in zip(own, mean))
        rows = [("intercept", start, None), *zip(features, own, slopes)]
    return df.sparkSession.createDataFrame(rows, "feature string, coefficient double, std_coefficient double")


def logistic_fit(df: DataFrame, x: str, outcome: str) -> tuple[float, float] | None:
    """(a, b) for which 1 / (1 + exp(-(a + b x))) makes the boolean ``outcome`` likeliest.

    None if no single finite pair does: an outcome never occurs, or some
    value of ``x`` keeps the outcomes apart. Rows without ``x`` don't count.
    Newton's method; each step is one aggregate over the different values of
    ``x``, and is halved where it would make the outcomes less likely.
    """
    work_root(df.sparkSession)
    cells = (
        df.where(F.col(x).isNotNull())
        .groupBy(F.col(x).cast("double").alias("x"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(outcome)).alias("k"))
        .checkpoint()
    )
    yes, no = F.expr("CASE WHEN k > 0 THEN x END"), F.expr("CASE WHEN k < n THEN x END")
    ends = tuple(cells.agg(F.min(yes), F.max(yes), F.min(no), F.max(no), F.avg("x"), F.stddev_pop("x")).first())
    if None in ends or ends[1] <= ends[2] or ends[3] <= ends[0]:
        return None
    mean, spread = ends[4:]
    z = (F.col("x") - mean) / spread
    at, step, best = np.zeros(2), np.zeros(2), -np.inf
    while True:
        a, b = (at + step).tolist()
        score = a + b * z
        chance = 1 / (1 + F.exp(-score))
        rest, weight = F.col("k") - F.col("n") * chance, F.col("n") * chance * (1 - chance)
        likelihood = F.col("k") * score - F.col("n") * (F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score))))
        sums = cells.agg(*map(F.sum, (likelihood, rest, rest * z, weight, weight * z, weight * z * z))).first()
        if sums[0] < best - 1e-9 * abs(best):
            step /= 2
            continue
        at, best = at + step, sums[0]
        step = np.linalg.solve([sums[3:5], sums[4:6]], sums[1:3])
        if np.abs(step).max() < 1e-10:
            slope = float(at[1] / spread)
            return float(at[0]) - slope * mean, slope
