"""Table cleaning: filling from related rows, recoding, duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import fold_key
from tablelens.operators.ranking import prefix_sum
from tablelens.operators.sizing import checked_broadcast


def fill_from_siblings(
    df: DataFrame, key: str, value: str, order_id: str, *, fold: bool = True
) -> DataFrame:
    """Fill NULL ``value`` from another row with the same ``key``.

    The donor is the row with the lowest ``order_id`` among rows of the key
    whose ``value`` is not NULL (raw values only, never values filled here).
    With ``fold`` keys compare ignoring case and trailing spaces; a NULL key
    matches nothing. Row count and non-NULL values are unchanged.

    Only the keys that need a donor are shuffled widely: candidate donors
    are first narrowed (semi join) to keys that have a row lacking the
    value, then reduced to one row per key with a map-side partial
    aggregate; rows that already hold a value pass straight through.
    """
    k = fold_key(key) if fold else F.col(key)
    missing = df.where(F.col(value).isNull()).withColumn("_key", k)
    needed = checked_broadcast(
        missing.select("_key").where(F.col("_key").isNotNull()).distinct()
    )
    donors = (
        df.where(F.col(value).isNotNull())
        .select(k.alias("_key"), F.col(order_id), F.col(value))
        .join(needed, "_key", "left_semi")
        .groupBy("_key")
        .agg(F.min(F.struct(F.col(order_id), F.col(value))).alias("_donor"))
    )
    have = df.where(F.col(value).isNotNull())
    filled = (
        missing.join(donors, "_key", "left")
        .withColumn(value, F.col(f"_donor.{value}"))
        .select(*df.columns)
    )
    return have.unionByName(filled)


def sibling_candidates(
    df: DataFrame, key: str, value: str, row_id: str, *, fold: bool = True
) -> DataFrame:
    """Every (row lacking ``value``, other row of its key) pair with the
    value it could take: a_<row_id>, <key>, b_<row_id>, b_<key>,
    b_<value>, fill_value.

    The output is defined as these pairs, so it grows with
    (rows lacking the value) x (rows of their key).
    """
    k = fold_key(key) if fold else F.col(key)
    a = df.where(F.col(value).isNull()).select(
        F.col(row_id).alias(f"a_{row_id}"),
        F.col(key),
        F.col(value).alias("_a_value"),
        k.alias("_key"),
    )
    b = df.select(
        F.col(row_id).alias(f"b_{row_id}"),
        F.col(key).alias(f"b_{key}"),
        F.col(value).alias(f"b_{value}"),
        k.alias("_bkey"),
    )
    pairs = a.join(
        b, (a["_key"] == b["_bkey"]) & (a[f"a_{row_id}"] != b[f"b_{row_id}"])
    )
    return pairs.select(
        f"a_{row_id}",
        key,
        f"b_{row_id}",
        f"b_{key}",
        f"b_{value}",
        F.coalesce("_a_value", f"b_{value}").alias("fill_value"),
    )


def recode(c: str, mapping: dict[str, str], *, fold: bool = True) -> Column:
    """Replace values found in ``mapping``; other values, NULL included, stay.

    With ``fold`` the lookup ignores case and trailing spaces.
    """
    src = fold_key(c) if fold else F.col(c)
    expr = None
    for old, new in mapping.items():
        probe = old.lower().rstrip(" ") if fold else old
        cond = src == F.lit(probe)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return expr.otherwise(F.col(c)) if expr is not None else F.col(c)


def value_counts(df: DataFrame, c: str, *, fold: bool = True, output: str = "n") -> DataFrame:
    """Count non-NULL values of ``c`` per spelling group.

    With ``fold`` spellings equal ignoring case and trailing spaces form one
    group labelled by its smallest spelling; NULL is its own group with 0.
    """
    key = fold_key(c) if fold else F.col(c)
    return df.groupBy(key.alias("_key")).agg(
        F.min(c).alias(c), F.count(c).alias(output)
    ).drop("_key")


def _group_keys(keys: list[str], fold_cols: set[str]) -> list[Column]:
    return [
        (fold_key(k) if k in fold_cols else F.col(k)).alias(f"_g{i}")
        for i, k in enumerate(keys)
    ]


# Largest number of copies of one row that a single task expands.
_COPIES_PER_TASK = 100_000


def duplicate_rows(
    df: DataFrame,
    keys: list[str],
    order_id: str,
    *,
    fold_cols: set[str] | None = None,
    output: str = "row_num",
) -> DataFrame:
    """Rows numbered 2, 3, ... within groups of equal ``keys``, by ``order_id``.

    Row 1 of each group (lowest ``order_id``) is left out; the result lists
    the extra copies with their number. NULL keys equal each other, and
    columns in ``fold_cols`` compare ignoring case and trailing spaces.
    Rows sharing ``order_id`` must be identical copies; they take
    consecutive numbers.

    Numbering runs on a narrow (group, id, count) table through
    :func:`prefix_sum`, which spreads even a very large group over tasks.
    Full rows are fetched only for the (group, id) entries that produce
    output, usually few, so the wide table is not shuffled; the copies of
    one id are expanded back in blocks spread over tasks.
    """
    fold_cols = fold_cols or set()
    gkeys = _group_keys(keys, fold_cols)
    gnames = [f"_g{i}" for i in range(len(keys))]
    # Number a narrow table: one row per (group, id) with its copy count.
    per_id = (
        df.select(*gkeys, F.col(order_id).alias("_id"))
        .groupBy(*gnames, "_id")
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    ranked = prefix_sum(per_id, ["_id"], "_cnt", gnames, output="_before")
    # Only entries that produce a row numbered above 1 need their full rows.
    wanted = checked_broadcast(
        ranked.where(F.col("_before") + F.col("_cnt") > 1).select(
            *[F.col(g).alias(f"_w{g}") for g in gnames], F.col("_id").alias("_wid"), "_before", "_cnt"
        )
    )
    full = df.select(*gkeys, F.col(order_id).alias("_id"), F.struct(*[F.col(c) for c in df.columns]).alias("_row"))
    cond = full["_id"].eqNullSafe(wanted["_wid"])
    for g in gnames:
        cond = cond & full[g].eqNullSafe(wanted[f"_w{g}"])
    numbered = (
        full.join(wanted, cond)
        .groupBy(*gnames, "_id")
        .agg(F.any_value("_row").alias("_row"), F.first("_before").alias("_before"), F.first("_cnt").alias("_cnt"))
    )
    # Number the copies of one id in blocks of at most _COPIES_PER_TASK rows;
    # the block rows (duplicates only, so few) are spread over tasks before
    # expanding, so an id copied very many times is not expanded by one task.
    blocks = (
        numbered.select(
            "_row",
            "_id",
            "_before",
            "_cnt",
            F.explode(
                F.sequence(F.lit(0), F.floor((F.col("_cnt") - 1) / _COPIES_PER_TASK))
            ).alias("_block"),
        )
        .repartition("_id", "_before", "_block")
        .select(
            "_row",
            (F.col("_before") + F.col("_block") * _COPIES_PER_TASK).alias("_from"),
            F.least(
                F.lit(_COPIES_PER_TASK), F.col("_cnt") - F.col("_block") * _COPIES_PER_TASK
            ).alias("_len"),
        )
    )
    expanded = blocks.withColumn(
        output, F.explode(F.sequence(F.col("_from") + 1, F.col("_from") + F.col("_len")))
    )
    return expanded.where(F.col(output) > 1).select(
        *[F.col(f"_row.{c}").alias(c) for c in df.columns],
        F.col(output).cast("int").alias(output),
    )


def keep_first(
    df: DataFrame, keys: list[str | Column], order_id: str
) -> DataFrame:
    """One row per group of equal ``keys``: the one with the lowest ``order_id``.

    ``keys`` may be expressions (for example folded text); NULLs equal each
    other. Groups of several rows are found by their keys alone. They are
    usually few, so all other rows pass without being shuffled or sorted; the
    rest is reduced map-side, so a large group of copies never reaches one
    task whole.
    """
    keyed = df.withColumn("_key", F.struct(*[F.col(k) if isinstance(k, str) else k for k in keys]))
    repeated = checked_broadcast(
        keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key")
    )
    others = [c for c in df.columns if c != order_id]
    first = F.min(F.struct(F.col(order_id), *[F.col(c) for c in others])).alias("_row")
    best = keyed.join(repeated, "_key", "left_semi").groupBy("_key").agg(first)
    single = keyed.join(repeated, "_key", "left_anti").select(*df.columns)
    return single.unionByName(best.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns]))


def drop_duplicate_rows(
    df: DataFrame, ignore: list[str] | None = None, keep_min: str | None = None
) -> DataFrame:
    """Remove rows equal in every column except those in ``ignore``.

    With ``keep_min`` the surviving copy carries the lowest value of that
    column (for example the first row number); NULL equals NULL.
    """
    ignore = ignore or []
    cols = [c for c in df.columns if c not in ignore]
    if keep_min is None:
        return df.dropDuplicates(cols)
    kept = df.groupBy(*cols).agg(F.min(keep_min).alias(keep_min))
    return kept.select(*df.columns)
