"""Removal of long passages that occur more than once in a collection.

A byte is removed if it lies in a string of ``min_bytes`` bytes that also
starts anywhere else in the collection. Such strings are neighbours in the
sorted order of all suffixes. The order is built column by column: each
round puts one more symbol in front of every text, moves the texts into the
order of their longer suffixes, as the Burrows-Wheeler transform does, and
brings the common prefixes of neighbours up to date. Columns are read one
after the other from a file, so memory holds one number per text.

To do this over any number of documents, of any length, in separate tasks:

1. In every string of ``min_bytes`` bytes, the stretch of ``CORE`` bytes (or
   a third of the string, if that is less) with the smallest hash is its anchor. Equal strings have equal anchors in
   the same place, and nearby strings of a text share one, so a text falls
   into short runs of starts with one anchor each.
2. Runs whose anchor occurs once cannot repeat. The texts of the others are
   cut out and brought together by anchor.
3. Lined up at their anchors, equal strings start in the same column. The
   rounds are bounded by the run's length, not the document's.

Equal documents are one text with a count. Where a very common passage puts
more than ``CROWD`` different texts under one anchor, their strings are
counted by 128-bit hashes instead, which Spark can spread and pre-aggregate.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.llm.frequent_keys import join_lookup
from tablelens.sources.store import work_root

CORE = 128
CROWD = 2000
#: Texts that are put in order together, whole anchors at a time.
_TOGETHER = 8192
_PART = 1 << 23
_PAD = 256
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ x >> np.uint64(32)
    x *= _ODD[0]
    x ^= x >> np.uint64(29)
    return x


def window_hashes(data: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from every position that has so many.

    Hashes of doubled lengths are joined according to the bits of ``size``.
    """
    whole = len(data) - size + 1
    current, length = _mixed((data.astype(np.uint64) + np.uint64(seed + 1)) * _ODD[1]), 1
    result, done = np.zeros(whole, np.uint64), 0
    while True:
        if size & length:
            result = _mixed(result * _ODD[2] + current[done : done + whole])
            done += length
        if done == size:
            return result
        current = _mixed(current[:-length] * _ODD[2] + current[length:])
        length *= 2


def _core(min_bytes: int) -> int:
    """Length of an anchor."""
    return min(CORE, min_bytes // 3)


def anchored_runs(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """(key, first, last, anchor) of the runs of starts that share an anchor.

    ``first`` to ``last`` are the starts, ``anchor`` is the place of the
    anchor and ``key`` its hash. Of equally small hashes the first counts.
    """
    parts: list[tuple[np.ndarray, ...]] = []
    core = _core(min_bytes)
    window, place = min_bytes - core + 1, np.uint64((1 << 24) - 1)
    for begin in range(0, len(data) - min_bytes + 1, _PART):
        hashes = window_hashes(data[begin : begin + _PART + min_bytes - 1], core)
        low, size = hashes & ~place | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * size <= window:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        if size < window:
            low = np.minimum(low[: len(low) - (window - size)], low[window - size :])
        anchor = (low & place).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        last = np.concatenate([first[1:], [len(anchor)]]) - 1
        parts.append((hashes[anchor[first]].view(np.int64), first + begin, last + begin, anchor[first] + begin))
    if not parts:
        return (np.empty(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*parts))


def repeated_starts(symbols: np.ndarray, min_bytes: int) -> np.ndarray:
    """Which texts have another with the same ``min_bytes`` symbols from a column on?

    ``symbols`` has a row per text, all of one width. Returns a matrix of
    truth values for the columns from which so many symbols follow.
    """
    texts, width = symbols.shape
    starts = width - min_bytes + 1
    found = np.zeros((starts, texts), bool)
    order = np.arange(texts)
    common = np.zeros(texts + 1, np.int32)  # of each text and the one before it in order
    with tempfile.TemporaryFile() as columns:
        np.ascontiguousarray(symbols.T[::-1]).tofile(columns)
        columns.seek(0)
        for column in range(width - 1, -1, -1):
            new = np.fromfile(columns, symbols.dtype, texts)[order]
            step = np.argsort(new, kind="stable")
            # Neighbours with one new symbol share it and what all between them shared before.
            least = np.minimum.reduceat(common, step + 1)[:-1]
            new = new[step]
            common[1:texts] = np.where(new[1:] == new[:-1], least + 1, 0)
            common[0] = common[texts] = 0
            order = order[step]
            if column < starts:
                long = common >= min_bytes
                found[column, order] = long[:-1] | long[1:]
    return found.T


def _covered(flags: np.ndarray, begin: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """(row, first byte, end) of what the flagged starts cover; column 0 is at ``begin``."""
    edge = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edge == 1)
    return row, begin[row] + first, begin[row] + np.nonzero(edge == -1)[1] - 1 + min_bytes


def _compare(min_bytes: int):
    """Arrow function: rows sorted by key -> stretches (text, begin, end) that occur elsewhere."""
    reach = min_bytes - _core(min_bytes)  # how far before its anchor a string can start

    def batch(text, begin, end) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (text, begin, end)], ["text_no", "begin", "end"])

    def compare(rows: pa.Table) -> pa.RecordBatch:
        _, text, copies, first, last, anchor = (rows.column(i).to_numpy() for i in range(6))
        symbols = np.full((len(text), reach + min_bytes), _PAD, np.uint16)
        for i, piece in enumerate(rows.column(6)):
            at = reach - anchor[i] + first[i]
            piece = np.frombuffer(piece.as_buffer(), np.uint8)
            symbols[i, at : at + len(piece)] = piece
        column = np.arange(reach + 1) + (anchor - reach)[:, None]
        flags = repeated_starts(symbols, min_bytes) | (copies > 1)[:, None]
        flags &= (column >= first[:, None]) & (column <= last[:, None])
        row, begin, end = _covered(flags, anchor - reach, min_bytes)
        return batch(text[row], begin, end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for x in batches:
            held.append(x)
            size += x.num_rows
            if size >= _TOGETHER:
                rows = pa.Table.from_batches(held)
                key = rows.column(0).to_numpy()
                whole = int(np.searchsorted(key, key[-1]))
                if whole:
                    yield compare(rows.slice(0, whole))
                held, size = rows.slice(whole).to_batches(), len(key) - whole
        if size:
            yield compare(pa.Table.from_batches(held))

    return run


def _hashed(parts: DataFrame, min_bytes: int, step: int) -> DataFrame:
    """``parts`` cut so that none has over ``step`` starts, with a hash of all bytes that these cover.

    Cuts lie at the same distances from the anchor in every text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            rows = []
            for text, copies, first, last, anchor, piece in zip(*(c.to_pylist() for c in x.columns)):
                while first <= last:
                    end = min(last, anchor - (anchor - first) // step * step)
                    data, piece = piece[: end - first + min_bytes], piece[end - first + 1 :]
                    rows.append((text, copies, first, end, anchor, data, xxhash.xxh3_128_digest(data)))
                    first = end + 1
            for i in range(0, len(rows), 10_000):
                columns = zip(*rows[i : i + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    longs = ("text_no", "copies", "first", "last", "anchor")
    schema = pa.schema([*((n, pa.int64()) for n in longs), ("piece", pa.binary()), ("hash", pa.binary())])
    return parts.select(*longs, "piece").mapInArrow(run, ", ".join(f"{n} long" for n in longs) + ", piece binary, hash binary")


def _crowded(snippets: DataFrame, min_bytes: int) -> DataFrame:
    """(text_no, spans): the same stretches for texts under crowded anchors, by counting hashed strings.

    Most of such texts are equal over long parts, which are counted as a
    whole. Single strings are only counted in parts that occur once, against
    one copy of the others.
    """
    parts = (
        _hashed(snippets, min_bytes, 32)
        .groupBy("hash", "text_no")
        .agg(
            F.sum("copies").alias("copies"),
            F.collect_list(F.struct("first", "last", "anchor")).alias("places"),
            F.any_value("piece").alias("piece"),
        )
    )
    known = parts.groupBy("hash").agg(F.sum("copies").alias("n"), F.min("text_no").alias("kept"))
    parts = parts.join(known, "hash")
    one_each = parts.where("text_no = kept").select("text_no", F.col("n").alias("copies"), F.col("places")[0].alias("p"), "piece")
    strings = _hashed(one_each.select("text_no", "copies", "p.*", "piece"), min_bytes, 1)
    often = strings.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1").select("hash")
    single = strings.where("copies = 1").join(often, "hash")
    stretch = lambda x: F.struct(x["first"].alias("begin"), (x["last"] + min_bytes).alias("end"))
    return parts.where("n > 1").select("text_no", F.transform("places", stretch).alias("spans")).union(
        single.select("text_no", F.array(stretch(F.struct("first", "last"))))
    )


def _as_text(docs: DataFrame, text_col: str) -> Column:
    return F.coalesce(docs[text_col].cast("string"), F.lit(""))


def remove_repeated(docs: DataFrame, text_col: str = "text", *, min_bytes: int = 400) -> DataFrame:
    """``docs`` with the struct column ``repeats`` in place of its texts, without repeated passages.

    The struct has n_bytes, n_removed and n_spans (longs; spans are maximal
    removed runs) and ``kept`` (binary, the remaining UTF-8 bytes joined). All
    strings are judged on the texts as given. NULL texts count as empty;
    texts shorter than ``min_bytes`` keep everything. Rows with equal texts
    count as different documents, so repeated rows remove each other. All
    rows and columns stay. ``min_bytes`` may be as low as 128.
    """
    if min_bytes < CORE:
        raise ValueError(f"min_bytes must be at least {CORE}")
    work_root(docs.sparkSession)
    text = _as_text(docs, text_col)
    texts = docs.select(F.unhex(F.md5(text)).alias("digest"), text.cast("binary").alias("data"))
    runs_type = "keys array<long>, firsts array<int>, lasts array<int>, anchors array<int>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            found = [anchored_runs(np.frombuffer(d.as_buffer(), np.uint8), min_bytes) for d in x.column(1)]
            ends = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]).astype(np.int32))
            lists = [
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c).astype(kind)))
                for c, kind in zip(zip(*found), (np.int64, np.int32, np.int32, np.int32))
            ]
            yield pa.RecordBatch.from_arrays([x.column(0), *lists], ["digest", "keys", "firsts", "lasts", "anchors"])

    long_texts = texts.where(F.octet_length("data") >= min_bytes)
    numbered = (
        long_texts.mapInArrow(find, f"digest binary, {runs_type}")
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("copies"), *(F.any_value(c).alias(c) for c in ("keys", "firsts", "lasts", "anchors")))
        .withColumn("text_no", F.monotonically_increasing_id())
        .checkpoint()
    )
    runs = numbered.select(
        "text_no", "copies", F.inline(F.arrays_zip("keys", "firsts", "lasts", "anchors"))
    ).withColumnRenamed("keys", "key")
    shared = (
        runs.groupBy("key").agg(F.sum("copies").alias("n"), F.count("copies").alias("under_key")).where("n > 1").drop("n").checkpoint()
    )
    wanted = (
        join_lookup(runs, shared.withColumn("size", F.col("under_key")), "key", "size")
        .groupBy("text_no", "copies")
        .agg(F.collect_list(F.struct("key", "under_key", "firsts", "lasts", "anchors")).alias("runs"))
        .join(numbered.select("text_no", "digest"), "text_no")
    )
    unique = texts.groupBy("digest").agg(F.any_value("data").alias("data"))
    snippets = (
        unique.join(wanted, "digest")
        .select("text_no", "copies", "data", F.explode("runs").alias("r"))
        .select(
            "r.key", "text_no", "copies", F.col("r.firsts").cast("long").alias("first"), F.col("r.lasts").cast("long").alias("last"),
            F.col("r.anchors").cast("long").alias("anchor"),
            F.substring("data", F.col("r.firsts") + 1, F.col("r.lasts") - F.col("r.firsts") + min_bytes).alias("piece"),
            "r.under_key",
        )
    )
    stretch = "text_no long, begin long, end long"
    few = (
        snippets.where(F.col("under_key") <= CROWD).drop("under_key")
        .repartition("key").sortWithinPartitions("key").mapInArrow(_compare(min_bytes), stretch)
        .select("text_no", F.array(F.struct("begin", "end")).alias("spans"))
    )
    crowds = shared.where(F.col("under_key") > CROWD)
    found = few if crowds.isEmpty() else few.union(_crowded(snippets.where(F.col("under_key") > CROWD), min_bytes))
    spans = (
        found.groupBy("text_no")
        .agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"))
        .join(numbered.select("text_no", "digest"), "text_no")
        .select("digest", "spans")
    )

    @F.arrow_udf(_REPEATS)
    def cut(data: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(data, spans):
            text = text.as_py()
            kept, at, n = [], 0, 0
            end = -1
            for span in found.as_py() or ():
                if span["begin"] > end:
                    if end >= 0:
                        n += 1
                        at = end
                    kept.append(text[at : span["begin"]])
                end = max(end, span["end"])
            if end >= 0:
                n, at = n + 1, end
            kept.append(text[at:])
            rest = b"".join(kept)
            rows.append({"n_bytes": len(text), "n_removed": len(text) - len(rest), "n_spans": n, "kept": rest})
        return pa.array(rows, _REPEATS_ARROW)

    cleaned = unique.join(spans, "digest", "left").select(F.col("digest").alias("_digest"), cut("data", "spans").alias("repeats"))
    marked = docs.withColumn("_text_digest", F.unhex(F.md5(text))).drop(*([text_col] if text_col != "_text_digest" else []))
    return marked.join(cleaned, marked["_text_digest"] == cleaned["_digest"]).drop("_text_digest", "_digest")


def without_repeats(docs: DataFrame, text_col: str = "text", *, min_bytes: int = 400) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text_col``.

    All rows and columns stay; a text that is repeated as a whole becomes
    ''. A character of which only some bytes are repeated goes with them.
    """

    @F.arrow_udf("string")
    def characters(kept: pa.Array) -> pa.Array:
        return pa.array([x.as_py().decode("utf-8", "ignore") for x in kept], pa.string())

    cut = remove_repeated(docs, text_col, min_bytes=min_bytes)
    return cut.withColumn(text_col, characters("repeats.kept")).select(docs.columns)


_REPEATS = T.StructType(
    [*(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())]
)
_REPEATS_ARROW = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
