"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole. The
remaining pieces are packed by the sum-of-squares rule: among the open
sequences with room, a piece goes where the squared numbers of open
sequences per gap size become smallest, which keeps gaps of all sizes at
hand. Pieces come in order of decreasing length, and a new sequence is only
opened if no open one has room.

Only lengths matter for packing, so texts stay where they are read: a small
row per piece is shuffled, in groups of about ``GROUP`` pieces. Each group
leaves at most a few sequences unfilled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.llm.token_bytes import text_encoder
from tablelens.sources.store import work_root

GROUP = 100_000


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece; sequences are numbered from 0."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_at = np.zeros(capacity + 1, np.int64)  # open sequences by tokens held
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in order.tolist():
        size = int(lengths[i])
        room = open_at[: capacity - size + 1]
        if room.any():
            # What the sum of squares grows by, halved; a filled sequence counts no more.
            growth = np.where(room > 0, open_at[size:] - room + 1.0, np.inf)
            growth[-1] -= 0.5 if room[-1] else 0
            held = len(growth) - 1 - int(np.argmin(growth[::-1]))
            open_at[held] -= 1
            into = members[held].pop()
        else:
            held, into = 0, opened
            opened += 1
        sequence[i], offset[i] = into, held
        if held + size < capacity:
            open_at[held + size] += 1
            members[held + size].append(into)
    return sequence, offset


def cut_documents(
    docs: DataFrame,
    definition: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document:
    (``id_col``, piece, start, length, ids_crc32[, ids]).

    Each document ends with ``end_id``. Only the first piece of a longer one
    is shorter than ``capacity``. ``ids`` is an array<int>; ids_crc32 is the
    unsigned CRC-32 of the piece's ids as little-endian 32-bit integers.
    """
    last = np.array([end_id], "<u4").tobytes()
    narrow = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    fields = [
        T.StructField(id_col, narrow.schema[id_col].dataType),
        *(T.StructField(n, T.LongType()) for n in ("piece", "start", "length", "ids_crc32")),
        *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else []),
    ]
    fields[1] = T.StructField("piece", T.IntegerType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition).encode
        for batch in batches:
            rows, parts = [], []
            for at, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + last
                total = len(ids) // 4
                first = total % capacity or capacity
                starts = [0, *range(first, total, capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], total])):
                    part = ids[4 * start : 4 * end]
                    rows.append((at, piece, start, end - start, zlib.crc32(part)))
                    if with_ids:
                        parts.append(np.frombuffer(part, "<i4"))
            at, piece, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, rest)]
            if with_ids:
                columns.append(pa.array(parts, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return narrow.mapInArrow(run, T.StructType(fields))


def pack_pieces(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset (both long).

    ``pieces`` needs a ``length`` from 1 to ``capacity``. Pieces with one
    sequence_id follow each other without gaps from offset 0. A full piece
    is a sequence by itself.
    """
    work_root(pieces.sparkSession)
    stored = pieces.checkpoint()
    short = stored.where(F.col("length") < capacity)
    groups = max(1, round(short.count() / GROUP))
    schema = T.StructType([*stored.schema.fields, *(T.StructField(n, T.LongType()) for n in ("_in_group", "offset"))])

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows["_in_group"], rows["offset"] = sum_of_squares(rows["length"].to_numpy(), capacity)
        return rows

    packed = (
        short.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        .groupBy("_group")
        .applyInPandas(lambda key, rows: pack(rows).assign(_group=key[0]), schema.add("_group", T.LongType()))
        .withColumn("sequence_id", F.col("_group") + groups * F.col("_in_group"))
    )
    # Full pieces are numbered below zero, where they are: no two share a number.
    full = stored.where(F.col("length") >= capacity).select(
        *stored.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.select(full.columns).unionByName(full)


def pack_documents(
    docs: DataFrame,
    definition: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Every document of ``docs`` cut, tokenized and placed in sequences.

    Returns the columns of :func:`cut_documents` with sequence_id and
    offset. NULL and empty texts are one end token. Rows with a NULL or
    repeated id are packed like any other; an empty table gives no rows.
    """
    pieces = cut_documents(docs, definition, id_col, text_col, capacity=capacity, end_id=end_id, with_ids=with_ids)
    return pack_pieces(pieces, capacity=capacity)


def training_sequences(
    docs: DataFrame,
    definition: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """The sequences themselves: (sequence_id, doc_ids, lengths, ids).

    ``ids`` are the token ids of all pieces in a sequence, one after the
    other; ``doc_ids`` and ``lengths`` tell whose they are and how many each
    has. Rows are treated as in :func:`pack_documents`.
    """
    work_root(docs.sparkSession)
    pieces = cut_documents(docs, definition, id_col, text_col, capacity=capacity, end_id=end_id, with_ids=True)
    pieces = pieces.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    # Packing needs the lengths only; the tokens go straight to their sequence.
    places = pack_pieces(pieces.select("number", "length"), capacity=capacity).drop("length")
    parts = F.sort_array(F.collect_list(F.struct("offset", F.col(id_col).alias("doc"), "length", "ids")))
    packed = pieces.join(places, "number").groupBy("sequence_id").agg(parts.alias("parts"))
    return packed.select(
        "sequence_id", F.col("parts.doc").alias("doc_ids"), F.col("parts.length").alias("lengths"), F.flatten("parts.ids").alias("ids")
    )
