"""Pairwise correlation of numeric columns: Pearson, Spearman and Kendall tau-b.

Pearson sums the products of all columns without missing values in one
pass. For the others it starts from a *pair frame*: every row of the input
becomes one row per unordered column pair (a, b) in which both values are
present, holding (a, b, x, y), which is aggregated over (a, b). Spearman and
Kendall order the values of all pairs together, range by range (see
``rank_pairs``). Missing values are left out pair by pair.

Results are long frames (col_a, col_b, corr) with both orientations and
the diagonal. Undefined correlations (fewer than two rows, a constant
column) are NULL, never NaN.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from math import isfinite

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.rank_pairs import Pairs, pair_orders, rank_products

_PAIR = ["a", "b"]


def _clean_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """``cols`` as doubles ``_v0``, ``_v1``, ..., NULL for NaN."""
    return df.select(
        *[
            F.when(~F.isnan(F.col(f"`{c}`").cast("double")), F.col(f"`{c}`").cast("double")).alias(f"_v{i}")
            for i, c in enumerate(cols)
        ]
    )


def _column_pairs(cols: list[str]) -> list[tuple[str, str]]:
    """Pairs of ``cols``, the first before the second or the same."""
    return list(combinations(cols, 2)) + [(c, c) for c in cols]


def pair_frame(df: DataFrame, cols: list[str], pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """(a, b, x, y) for each row and each of ``pairs`` (default: all unordered
    pairs of ``cols``, a = b included) with both values present (NaN counts
    as missing). Values are doubles."""
    pairs = _column_pairs(cols) if pairs is None else pairs
    index = {c: i for i, c in enumerate(cols)}
    # Cast once per column; the pair structs below only reference the result.
    clean = _clean_values(df, cols)
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("a"),
                F.lit(b).alias("b"),
                F.col(f"_v{index[a]}").alias("x"),
                F.col(f"_v{index[b]}").alias("y"),
            )
            for a, b in pairs
        ]
    )
    return (
        clean.select(F.inline(entries))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    )


def _pearson_expr(varies: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """``varies`` says whether both columns do: merged sums of squares of a
    constant column may be slightly above 0."""
    r = sxy / F.sqrt(sxx * syy)
    return F.when(varies & (sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _pearson_by_pair(pairs: DataFrame) -> DataFrame:
    stats = pairs.groupBy(*_PAIR).agg(
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    return stats.select(
        *_PAIR, _pearson_expr(F.col("varies"), F.col("sxx"), F.col("syy"), F.col("sxy")).alias("corr")
    )


def _all_orientations(found: DataFrame, cols: list[str]) -> DataFrame:
    """Every ordered pair of ``cols`` from results over pairs a < b and a = b.

    Results for a < b are mirrored; the diagonal is exactly 1 where defined;
    a pair without complete rows is NULL.
    """
    diag = F.col("a") == F.col("b")
    r = F.when(diag & F.col("corr").isNotNull(), F.lit(1.0)).otherwise(F.col("corr"))
    forward = F.struct(F.col("a").alias("col_a"), F.col("b").alias("col_b"), r.alias("corr"))
    backward = F.struct(F.col("b").alias("col_a"), F.col("a").alias("col_b"), r.alias("corr"))
    both = found.select(F.explode(F.array_distinct(F.array(forward, backward))).alias("_p")).select("_p.*")
    spark = found.sparkSession
    grid = spark.createDataFrame(
        [(a, b) for a in cols for b in cols], "col_a string, col_b string"
    )
    # At most len(cols)**2 rows: a size fixed by the column list.
    return grid.join(F.broadcast(both), ["col_a", "col_b"], "left").select(
        "col_a", "col_b", F.col("corr").cast("double")
    )


def _vector(values: list[Column]) -> Column:
    return array_to_vector(F.array(*values)).alias("v")


def _pearson_of_complete(clean: DataFrame, cols: list[str]) -> tuple[set[str], DataFrame | None]:
    """The columns without missing or infinite values, and (a, b, corr) of
    those that vary, from one sum of products per task; only figures per
    column and pair reach the driver."""
    if clean.isEmpty():
        return set(), None
    missing_as_nan = [F.coalesce(F.col(c), F.lit(float("nan"))) for c in clean.columns]
    summary = clean.select(_vector(missing_as_nan)).select(
        Summarizer.metrics("mean", "std", "min", "max").summary(F.col("v")).alias("s")
    ).first()["s"]
    complete = {c for c, mean in zip(cols, summary["mean"]) if isfinite(mean)}
    varying = [i for i, c in enumerate(cols) if c in complete and summary["min"][i] < summary["max"][i]]
    if not varying:
        return complete, None
    # Standard scores keep the products in range whatever the columns' units.
    scores = [(F.col(f"_v{i}") - float(summary["mean"][i])) / float(summary["std"][i]) for i in varying]
    matrix = Correlation.corr(clean.select(_vector(scores)), "v").first()[0].toArray()
    found = [
        (cols[i], cols[j], max(-1.0, min(1.0, float(matrix[x, y]))))
        for x, i in enumerate(varying)
        for y, j in enumerate(varying)
        if x <= y
    ]
    return complete, clean.sparkSession.createDataFrame(found, "a string, b string, corr double")


def pearson(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` over pairwise-complete rows.

    Columns without missing values are multiplied where they are read; only
    pairs with another column go through the pair frame, since each such pair
    has means of its own. ``df`` is read several times, so store it first if
    it is costly to compute.
    """
    complete, found = _pearson_of_complete(_clean_values(df, cols), cols)
    rest = [p for p in _column_pairs(cols) if not complete.issuperset(p)]
    if rest or found is None:
        others = _pearson_by_pair(pair_frame(df, cols, rest or _column_pairs(cols)))
        found = others if found is None else found.union(others)
    return _all_orientations(found, cols)


def _varying(values: DataFrame, cols: list[str]) -> DataFrame:
    """(a, b, corr) of each column that varies with itself: 1."""
    spread = values.agg(*(F.coalesce(F.min(c) < F.max(c), F.lit(False)).alias(c) for c in values.columns)).first()
    return values.sparkSession.createDataFrame(
        [(c, c, 1.0) for c, varies in zip(cols, spread) if varies], "a string, b string, corr double"
    )


def _by_rank(df: DataFrame, cols: list[str], figures: Callable[[DataFrame, Pairs], DataFrame], corr: Column) -> DataFrame:
    """``corr`` of the ``figures`` of every two columns, for every ordered pair."""
    values = _clean_values(df, cols)
    found = _varying(values, cols)
    pairs = list(combinations(range(len(cols)), 2))
    if pairs:
        name = lambda side: F.array(*(F.lit(cols[p[side]]) for p in pairs))[F.col("pair")]
        found = found.union(figures(values, pairs).select(name(0), name(1), corr))
    return _all_orientations(found, cols)


def spearman(df: DataFrame, cols: list[str]) -> DataFrame:
    """Spearman rho: Pearson r of average ranks, ranked per pair over the
    rows complete for that pair. ``df`` is read several times."""
    return _by_rank(df, cols, rank_products, _pearson_expr(F.lit(True), F.col("sxx"), F.col("syy"), F.col("sxy")))


def kendall(df: DataFrame, cols: list[str]) -> DataFrame:
    """Kendall tau-b for every ordered pair of ``cols``.

    tau_b = (n0 - n1 - n2 + n3 - 2D) / sqrt((n0 - n1)(n0 - n2)), where n0 =
    n(n-1)/2, n1 and n2 count pairs tied in x and in y, n3 pairs tied in
    both, and D discordant pairs. ``df`` is read several times.
    """
    n0 = F.expr("n * (n - 1) div 2")
    untied_x, untied_y = n0 - F.col("tied_x"), n0 - F.col("tied_y")
    num = untied_x - F.col("tied_y") + F.col("tied_both") - 2 * F.col("discordant")
    den = untied_x.cast("double") * untied_y.cast("double")
    tau = F.when(den > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), num / F.sqrt(den))))
    return _by_rank(df, cols, pair_orders, tau)


def correlate(df: DataFrame, cols: list[str], method: str = "pearson") -> DataFrame:
    """Correlation of every ordered pair of ``cols`` by ``method``
    (``pearson``, ``spearman`` or ``kendall``)."""
    methods = {"pearson": pearson, "spearman": spearman, "kendall": kendall}
    if method not in methods:
        raise ValueError(f"unknown method {method!r}; use one of {sorted(methods)}")
    return methods[method](df, cols)


def to_matrix(pairs: DataFrame, cols: list[str]) -> DataFrame:
    """Lay long (col_a, col_b, corr) out as a square table: one row per
    col_a and one double column per column name."""
    return (
        pairs.groupBy("col_a")
        .pivot("col_b", cols)
        .agg(F.first("corr"))
        .select("col_a", *[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
    )


def strong_pairs(
    pairs: DataFrame,
    threshold: float = 0.5,
    *,
    absolute: bool = False,
    unique_pairs: bool = False,
) -> DataFrame:
    """Pairs with corr > ``threshold`` (or abs(corr) > it); NULL is dropped.

    With ``unique_pairs`` each unordered pair appears once (col_a < col_b)
    and the diagonal is left out.
    """
    r = F.abs(F.col("corr")) if absolute else F.col("corr")
    kept = pairs.where(r > threshold)
    if unique_pairs:
        kept = kept.where(F.col("col_a") < F.col("col_b"))
    return kept
