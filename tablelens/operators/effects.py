"""Separating two influences that are only seen together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.graph import connected_components
from tablelens.operators.sizing import checked_broadcast
from tablelens.sources.store import work_root


def two_way_effects(df: DataFrame, unit: str, rater: str, value: str, *, precision: float = 1e-10) -> DataFrame:
    """Level of every ``rater`` once the units they rated are taken into account.

    Each unit gets a number a and each rater a number b so that the squares of
    ``value`` - a - b add up to the least possible. Returns ``rater``, n (its
    rows), mean (of its values), effect (b) and component. Raters linked by
    shared units form a component, named after its smallest rater; only they
    can be compared. The effects of a component average the mean of its rows.
    Rows with a NULL do not count.

    The units' numbers are eliminated, and conjugate gradients solve for the
    raters'. A step is one pass over the different (unit, rater) pairs; what
    leaves Spark are a few sums. The error shrinks to ``precision`` of the
    start, which takes some ten steps where raters share many units.
    """
    work_root(df.sparkSession)
    rows = df.select(F.col(unit).alias("unit"), F.col(rater).alias("rater"), F.col(value).cast("double").alias("value")).dropna()
    pairs = rows.groupBy("unit", "rater").agg(F.count("value").alias("n"), F.sum("value").alias("total")).checkpoint()
    # Held in the order in which every step reads them, so a step shuffles no pairs; lost parts come from the checkpoint.
    pairs = pairs.repartition("unit").sortWithinPartitions("unit").persist()
    same_unit = Window.partitionBy("unit")
    of_unit = lambda x: F.sum(x).over(same_unit) / F.sum("n").over(same_unit)

    # What each rater's values add up to beyond the means of the units.
    beyond = pairs.withColumn("rest", F.col("total") - F.col("n") * of_unit(F.col("total")))
    state = beyond.groupBy("rater").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("rest").alias("rest"), F.lit(0.0).alias("effect")
    )
    state = state.withColumn("step", F.col("rest") / F.col("n")).checkpoint()
    size = first = state.agg(F.sum(F.col("rest") * F.col("step"))).first()[0] or 0.0
    scale = state.agg(F.sum(F.col("total") * F.col("total") / F.col("n"))).first()[0] or 0.0
    while size > max(first * precision**2, scale * 1e-28):
        moved = pairs.join(checked_broadcast(state.select("rater", "step")), "rater")
        moved = moved.withColumn("change", F.col("n") * (F.col("step") - of_unit(F.col("n") * F.col("step"))))
        state = state.join(moved.groupBy("rater").agg(F.sum("change").alias("change")), "rater").checkpoint()
        size, along, cross, square = state.agg(
            F.sum(F.col("rest") * F.col("rest") / F.col("n")),
            F.sum(F.col("step") * F.col("change")),
            F.sum(F.col("rest") * F.col("change") / F.col("n")),
            F.sum(F.col("change") * F.col("change") / F.col("n")),
        ).first()
        far = size / along
        left = max(size - 2 * far * cross + far * far * square, 0.0)
        rest = F.col("rest") - far * F.col("change")
        state = state.select(
            "rater",
            "n",
            "total",
            rest.alias("rest"),
            (F.col("effect") + far * F.col("step")).alias("effect"),
            (rest / F.col("n") + left / size * F.col("step")).alias("step"),
        )
        size = left

    links = pairs.select("rater", F.min("rater").over(same_unit).alias("first"))
    parts = connected_components(links, "rater", "first").select(F.col("node").alias("rater"), "component")
    found = state.join(parts, "rater", "left").withColumn("component", F.coalesce("component", "rater")).checkpoint()
    pairs.unpersist()
    shifts = found.groupBy("component").agg(
        (F.sum(F.col("total") - F.col("n") * F.col("effect")) / F.sum("n")).alias("shift")
    )
    return found.join(shifts, "component").select(
        F.col("rater").alias(rater),
        "n",
        (F.col("total") / F.col("n")).alias("mean"),
        (F.col("effect") + F.col("shift")).alias("effect"),
        "component",
    )
