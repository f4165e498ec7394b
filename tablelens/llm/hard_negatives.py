"""Hard negatives: rows of another class that score nearly as high as a positive.

For an anchor, the positives are the best-scoring rows of its own class. Each
positive accepts negatives between two percentages of its own score, so the
windows of one anchor overlap. They are answered together:

1. The upper limits of the windows, from the highest down, divide all scores
   into disjoint slots. A row of another class falls into one slot, and each
   block of rows keeps only the best few of every slot.
2. The best below some limit are those of its slot, then those of the slots
   further down. So one short list per anchor, read from a positive's slot
   on, holds the answer for every positive.

Anchors and vectors are held in blocks, and a pair of blocks is a unit of work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.threshold_search import usable
from tablelens.sources.store import work_root

#: Rows of a block of vectors, and of anchors.
BLOCK, ANCHORS = 8192, 1024


class Block:
    """The rows of a block in order of id, one for each id."""

    def __init__(self, rows: pa.StructArray):
        column = lambda name: rows.field(name)
        ids = column("id").to_numpy()
        one = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
        self.ids, self.labels = ids[one], column("label").to_numpy()[one]
        self.vectors = column("vector").flatten().to_numpy().reshape(len(ids), -1)[one]
        if "scores" in rows.type.names:
            lists = column("scores").to_pylist()
            self.scores = [np.array(lists[i]) for i in one]


def best(rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their rows, best first, ties by smaller row."""
    if len(rows) > k:
        cut = np.partition(scores, len(scores) - k)[len(scores) - k]
        rows, scores = rows[scores >= cut], scores[scores >= cut]
    order = np.argsort(-scores, kind="stable")[:k]
    return rows[order], scores[order]


def slots(scores: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The slot of each score: the number of the lowest of the falling ``limits``
    that it does not exceed; -1 above all of them."""
    return len(limits) - 1 - np.searchsorted(limits[::-1], scores, "left")


def _blocks(rows: DataFrame, size: int, *columns: str) -> tuple[DataFrame, int]:
    """One row per block: (dim, block, rows), rows being an array in order of id;
    and the number of blocks, which are counted from 0."""
    count = max(1, math.ceil(rows.count() / size))
    blocks = rows.groupBy("dim", F.pmod(F.xxhash64("id"), F.lit(count)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("id", "label", "vector", *columns))).alias("rows")
    )
    return blocks, count


def _search(
    held: DataFrame, count: int, anchors: DataFrame, choose: Callable[..., Iterator[tuple[int, np.ndarray, np.ndarray]]]
) -> DataFrame:
    """(anchor, dim, slot, id, score) of what ``choose`` finds for every anchor in every block of vectors."""
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))
    repeated = anchors.select("dim", F.explode(numbers).alias("block"), F.col("rows").alias("anchors"))
    pairs = held.repartition(count, "dim", "block").join(repeated.repartition(count, "dim", "block"), ["dim", "block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, rows, asked in zip(*batch.columns):
                block, wanted = Block(rows.values), Block(asked.values)
                found = []
                for first in range(0, len(wanted.ids), 128):
                    products = wanted.vectors[first : first + 128] @ block.vectors.T
                    for i, scores in enumerate(products, first):
                        found += ((wanted.ids[i], slot, block.ids[at], s) for slot, at, s in choose(block, wanted, i, scores))
                if found:
                    anchor, slot, ids, scores = zip(*found)
                    sizes = [len(x) for x in ids]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(anchor, sizes)),
                            pa.array(np.full(sum(sizes), dim.as_py(), np.int32)),
                            pa.array(np.repeat(slot, sizes).astype(np.int32)),
                            pa.array(np.concatenate(ids)),
                            pa.array(np.concatenate(scores)),
                        ],
                        ["anchor", "dim", "slot", "id", "score"],
                    )

    return pairs.select("dim", "rows", "anchors").mapInArrow(run, "anchor long, dim int, slot int, id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """(anchor, dim, ranked): the ``k`` best of every slot, best first."""
    order = Window.partitionBy("anchor", "dim", "slot").orderBy(F.desc("score"), "id")
    kept = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    entry = F.struct((-F.col("score")).alias("below"), "id", "slot", "score")
    return kept.groupBy("anchor", "dim").agg(F.sort_array(F.collect_list(entry)).alias("ranked"))


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its positives.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score (double). A score is the inner product with the anchor;
    higher ones come first, ties by smaller id. An anchor's positives are the
    first ``positives`` other rows of its label. Negatives are the first rows
    of another label with at least ``low`` and at most ``high`` percent of the
    positive's score; a positive below zero has none. Pairs without negatives
    give no row.

    Both frames have an integer id, an integer label and an array of numbers.
    Rows with a NULL id or label, or whose vector is NULL, empty or not finite
    throughout, take no part. Of rows with one id and vector length, only the
    first by label, then vector, counts. Vectors are compared with anchors of
    their own length only. Scores of whole-number vectors are exact.
    """
    work_root(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        ids, labels = F.col(id_col).cast("long"), F.col(label_col).cast("long")
        rows = df.select(ids.alias("id"), labels.alias("label"), vector.alias("vector"), F.size(vector).alias("dim"))
        return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))

    def same_label(block: Block, wanted: Block, i: int, scores: np.ndarray):
        rows = np.flatnonzero((block.labels == wanted.labels[i]) & (block.ids != wanted.ids[i]))
        yield 0, *best(rows, scores[rows], positives)

    def other_label(block: Block, wanted: Block, i: int, scores: np.ndarray):
        limits, floor = high * wanted.scores[i], low * wanted.scores[i][-1]
        percent = 100 * scores
        rows = np.flatnonzero((block.labels != wanted.labels[i]) & (percent <= limits[0]) & (percent >= floor))
        slot = slots(percent[rows], limits)
        for j in np.unique(slot).tolist():
            yield j, *best(rows[slot == j], scores[rows[slot == j]], negatives)

    blocks, count = _blocks(clean(vectors), BLOCK)
    held, asked = blocks.checkpoint(), clean(anchors)
    near = _ranked(_search(held, count, _blocks(asked, ANCHORS)[0], same_label), positives).checkpoint()
    scored = near.select(F.col("anchor").alias("id"), "dim", F.col("ranked.score").alias("scores"))
    limited = _blocks(asked.join(scored, ["id", "dim"]), ANCHORS, "scores")[0]
    far = _ranked(_search(held, count, limited, other_label), negatives)

    pairs = near.select("anchor", "dim", F.posexplode("ranked").alias("place", "positive")).join(
        far.withColumnRenamed("ranked", "others"), ["anchor", "dim"]
    )
    inside = lambda x: (x["slot"] >= F.col("place")) & (100 * x["score"] >= low * F.col("positive.score"))
    chosen = pairs.select("anchor", "positive", F.slice(F.filter("others", inside), 1, negatives).alias("chosen"))
    return chosen.select("anchor", "positive", F.posexplode("chosen").alias("at", "negative")).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive.id").alias("positive_id"),
        (F.col("at") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
