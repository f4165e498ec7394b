"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint condenses a text to 64 bits so that texts sharing most word
shingles differ in few bits. To find all fingerprints within
``max_distance`` (up to 4) bits of each other without comparing every pair:

1. The 64 bits are cut into three segments. If at most four bits differ,
   leaving out the segment with most differences leaves two segments that
   differ in at most two bits together.
2. The binary Golay code [23, 12] puts every 23-bit word within three bits
   of exactly one codeword. Decoding a segment and each word one bit away
   from it gives one to six codeword numbers; two segments at most two bits
   apart have a word in the middle, and so share a number.
3. The numbers of two segments make a key. Fingerprints that share a key
   are compared, and linked if they are close enough.

Equal fingerprints are one node, so a large group of copies costs one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components, star_links
from tablelens.llm.frequent_keys import join_lookup
from tablelens.sources.store import work_root

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
#: Fingerprints under one key that are still compared within one task.
CROWD = 4096


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of the lower-cased word shingles of ``text``.

    A bit is set if more than half of the shingles' XXH64 hashes have it,
    repeated shingles counted each time. A text with fewer words than a
    shingle has one shingle, all its words; one without words gets 0.
    """
    words = _WORD.findall((text or "").encode("utf-8", "replace").translate(_LOWER))
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else iter([words])
    votes, total = np.zeros(64, np.int64), 0
    while True:
        hashes = np.fromiter((digest(b" ".join(r), seed) for r in islice(runs, 65536)), "<u8")
        if not len(hashes):
            break
        total += len(hashes)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 4
) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint's 64 bits as a signed long."""
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["id", "fingerprint"])

    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, fingerprint long")


@cache
def _remainder_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders by the generator of the low 12 and the high 11 bits of a
    word, and the error pattern of at most three bits behind each remainder."""
    one = []
    for i in range(23):
        r = 1 << i
        for shift in range(i - 11, -1, -1):
            if r >> (shift + 11) & 1:
                r ^= _GENERATOR << shift
        one.append(r)
    fold = lambda bits: np.array(
        [np.bitwise_xor.reduce([0, *(b for i, b in enumerate(bits) if v >> i & 1)]) for v in range(1 << len(bits))],
        np.uint32,
    )
    errors = np.zeros(2048, np.uint32)
    for i in range(23):
        for j in range(i, 23):
            for k in range(j, 23):
                word = {i} ^ {j} ^ {k}
                errors[int(np.bitwise_xor.reduce([0, *(one[b] for b in word)]))] = sum(1 << b for b in word)
    for i in range(23):
        for j in range(i + 1, 23):
            errors[one[i] ^ one[j]] = 1 << i | 1 << j
    return fold(one[:12]), fold(one[12:]), errors


def codeword_numbers(segment: np.ndarray, width: int) -> np.ndarray:
    """Codeword numbers of each segment and of the words one bit away from
    it: a (rows, width + 1) array, sorted, repeats replaced by -1."""
    low, high, errors = _remainder_tables()
    flips = np.array([0, *(1 << i for i in range(width))], np.uint32)
    words = segment.astype(np.uint32)[:, None] ^ flips
    nearest = words ^ errors[low[words & 0xFFF] ^ high[words >> 12]]
    numbers = np.sort((nearest >> 11).astype(np.int32), axis=1)
    numbers[:, 1:][numbers[:, 1:] == numbers[:, :-1]] = -1
    return numbers


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints as (row, key); any two fingerprints at
    most four bits apart share one."""
    numbers = [
        codeword_numbers((prints >> np.uint64(first)) & np.uint64((1 << width) - 1), width)
        for first, width in _SEGMENTS
    ]
    rows, keys = [], []
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        left, right = (np.nonzero(numbers[x] >= 0) for x in (a, b))
        per_row = np.bincount(right[0], minlength=len(prints))
        first = np.cumsum(per_row) - per_row
        times = per_row[left[0]]
        row = np.repeat(left[0], times)
        step = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        rows.append(row)
        other = numbers[b][right][first[row] + step]
        keys.append(pair << 24 | np.repeat(numbers[a][left], times) << 12 | other)
    return np.concatenate(rows), np.concatenate(keys).astype(np.int64)


def _close_pairs(key: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows of equal (sorted) key at most ``distance`` bits apart."""
    found_a, found_b, held = [bits[:0]], [bits[:0]], 0
    at, gap = np.arange(len(key) - 1), 1
    while len(at):
        at = at[at + gap < len(key)]
        at = at[key[at] == key[at + gap]]
        near = at[np.bitwise_count(bits[at] ^ bits[at + gap]) <= distance]
        found_a.append(bits[near])
        found_b.append(bits[near + gap])
        held += len(near)
        if held > 1_000_000:
            a, b = star_links(np.concatenate(found_a), np.concatenate(found_b))
            found_a, found_b, held = [a], [b], 0
        gap += 1
    return star_links(np.concatenate(found_a), np.concatenate(found_b))


def _compare(distance: int, crowd: int | None):
    """Arrow function over (key, fingerprint) rows sorted by key. Gives links
    (a, b); the rows of a key with over ``crowd`` rows come back as they are,
    as (fingerprint, NULL, key)."""

    def batch(a, b, key=None) -> pa.RecordBatch:
        key = pa.nulls(len(a), pa.int64()) if key is None else pa.array(key)
        b = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), b, key], ["a", "b", "key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, bits, crowded = np.empty(0, np.int64), np.empty(0, np.uint64), None
        for x in batches:
            key = np.concatenate([key, x.column(0).to_numpy()])
            bits = np.concatenate([bits, x.column(1).to_numpy().view(np.uint64)])
            if crowded is not None:
                n = np.searchsorted(key, crowded, "right")
                yield batch(bits[:n], None, key[:n])
                key, bits = key[n:], bits[n:]
            if not len(key):
                continue
            crowded, n = None, np.searchsorted(key, key[-1])  # the last key may go on
            if n:
                yield from whole(key[:n], bits[:n])
                key, bits = key[n:], bits[n:]
            if crowd and len(key) > crowd:
                crowded = key[0]
                yield batch(bits, None, key)
                key, bits = key[:0], bits[:0]
        if len(key):
            yield from whole(key, bits)

    def whole(key: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        if crowd:
            _, at, n = np.unique(key, return_inverse=True, return_counts=True)
            many = n[at] > crowd
            if many.any():
                yield batch(bits[many], None, key[many])
                key, bits = key[~many], bits[~many]
        yield batch(*_close_pairs(key, bits, distance))

    return run


def close_fingerprints(prints: DataFrame, column: str = "fingerprint", *, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance``.

    Two fingerprints are connected through the links exactly if a chain of
    steps of at most ``max_distance`` bits joins them; within a dense group
    one link a member is enough, so not every pair is returned.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("the keys find fingerprints at most 4 bits apart")
    work_root(prints.sparkSession)
    distinct = prints.select(F.col(column).alias("bits")).where("bits IS NOT NULL").distinct()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            bits = x.column(0).to_numpy()
            for i in range(0, len(bits), 2048):
                part = bits[i : i + 2048]
                row, key = segment_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[row])], ["key", "bits"])

    schema = "a long, b long, key long"
    first = (
        distinct.mapInArrow(keyed, "key long, bits long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_compare(max_distance, CROWD), schema)
        .checkpoint()
    )
    links, crowds = first.where("key IS NULL").select("a", "b"), first.where("key IS NOT NULL")
    if crowds.isEmpty():
        return links.distinct()
    # Crowded keys: cut their rows into blocks and compare each pair of blocks in a task.
    blocks = crowds.groupBy("key").agg(F.ceil(F.count("a") / (CROWD / 2)).alias("n"))
    spread = (
        crowds.join(blocks, "key")
        .withColumn("own", F.pmod(F.xxhash64("a"), F.col("n")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "a")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_compare(max_distance, None), schema)
    )
    return links.union(spread.select("a", "b")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """(``id_col``, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``max_distance`` bits apart, the row's own included. Texts that are NULL
    or without words have fingerprint 0 and are linked like any other. Rows
    with a NULL id keep their fingerprint and take part in linking; a group
    with no other id has a NULL component. Repeated ids give repeated rows.
    An empty table gives an empty result; other columns are not read.
    """
    work_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle=shingle).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size"))
    links = close_fingerprints(prints, max_distance=max_distance)
    groups = connected_components(links, "a", "b").checkpoint()
    heads = (
        groups.join(firsts, groups["node"] == firsts["fingerprint"])
        .groupBy("component")
        .agg(F.min("first").alias("head"))
    )
    heads = groups.join(heads, "component").select(F.col("node").alias("fingerprint"), "head")
    of_print = firsts.join(heads, "fingerprint", "left").select(
        "fingerprint", "size", F.coalesce("head", "first").alias("component_id")
    )
    return join_lookup(prints, of_print.checkpoint(), "fingerprint", "size").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest id.

    Of rows that share this id one stays. A row with a NULL id stays only if
    no row of its group has an id. Columns and their order stay as they are.
    """
    # Rows are numbered in a stored copy, since a second read could number them differently.
    work_root(docs.sparkSession)
    number = "_".join(["row", *docs.columns])  # a name that no column has
    stored = docs.withColumn(number, F.monotonically_increasing_id()).checkpoint()
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(number).alias("row"))
    rows = stored.select(place.alias("place"), F.col(text_col).alias("text"))
    groups = near_duplicates(rows, "place", "text", shingle=shingle, max_distance=max_distance)
    extra = groups.where(F.col("place") != F.col("component_id")).select(F.col("place.row").alias(number))
    return stored.join(extra, number, "left_anti").select(docs.columns)
