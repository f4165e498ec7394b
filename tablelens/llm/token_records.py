"""Binary files of token ids for training, readable in order or shuffled.

A file is a run of records, one per document, each framed as::

    length of the data    8 bytes
    masked CRC-32C of the length bytes    4 bytes
    data
    masked CRC-32C of the data    4 bytes

all little-endian; this is the framing of TFRecord files. The data are the
document's token ids as unsigned integers of ``width`` bytes. Offsets are
kept apart, in the Parquet table ``index`` beside the files, so that a
reader can fetch any document with one range read and shuffle by shuffling
the small index.

Each task writes a file under a name of its own and reports it in the
index, which Spark commits as a whole: files of failed or repeated task
attempts are never referred to.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.llm.token_bytes import text_encoder

_CASTAGNOLI = 0x82F63B78
_BLOCK = 1024
#: Bytes fetched at once when neighbouring records are read, and bytes of records for a task.
_READ, _TASK = 16 << 20, 64 << 20


@cache
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """Effect of a byte 1 to 4 places back, and of each byte of a checksum a block back."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(_CASTAGNOLI), one >> 1)
    places = [one]
    for _ in range(3):
        places.append(places[-1] >> 8 ^ one[places[-1] & 0xFF])
    block = []
    for shift in (0, 8, 16, 24):
        crc = np.arange(256, dtype=np.uint32) << np.uint32(shift)
        for _ in range(_BLOCK):
            crc = crc >> 8 ^ one[crc & 0xFF]
        block.append(crc)
    return np.array(places), np.array(block)


def masked_crcs(parts: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of each byte string, all computed side by side.

    The strings are cut into blocks from their ends; zeros before the first
    byte don't change a checksum that starts from 0, so blocks have one size.
    That it starts from all ones is the same as four inverted first bytes.
    """
    places, block = _crc_tables()
    sizes = np.array([len(p) for p in parts], np.int64)
    width = min(_BLOCK, int(-(-max(sizes.max(initial=0), 4) // 4) * 4))
    blocks = np.maximum(-(-sizes // width), 1)
    ends = np.cumsum(blocks)
    data = np.zeros(int(ends[-1]) * width if len(parts) else 0, np.uint8)
    for part, size, end in zip(parts, sizes.tolist(), (ends * width).tolist()):
        data[end - size : end] = np.frombuffer(part, np.uint8)
        if size >= 4:
            data[end - size : end - size + 4] ^= 0xFF
    words = np.ascontiguousarray(data.view("<u4").reshape(-1, width // 4).T)
    crc = np.zeros(words.shape[1] if len(parts) else 0, np.uint32)
    for word in words:
        crc ^= word
        crc = places[3][crc & 0xFF] ^ places[2][crc >> 8 & 0xFF] ^ places[1][crc >> 16 & 0xFF] ^ places[0][crc >> 24]
    back = lambda c: block[0][c & 0xFF] ^ block[1][c >> 8 & 0xFF] ^ block[2][c >> 16 & 0xFF] ^ block[3][c >> 24]
    total = np.zeros(len(parts), np.uint32)
    for step in range(int(blocks.max(initial=0))):
        on = blocks > step
        total[on] = back(total[on]) ^ crc[(ends - blocks)[on] + step]
    for i in np.flatnonzero(sizes < 4):
        short = np.uint32(0xFFFFFFFF)
        for byte in parts[i]:
            short = short >> 8 ^ places[0][(short ^ byte) & 0xFF]
        total[i] = short
    total = ~total
    return (total >> 15 | total << 17) + np.uint32(0xA282EAD8)


def _frames(parts: list[bytes]) -> list[bytes]:
    lengths = [len(p).to_bytes(8, "little") for p in parts]
    first, last = masked_crcs(lengths).astype("<u4"), masked_crcs(parts).astype("<u4")
    return [n + a.tobytes() + p + b.tobytes() for n, a, p, b in zip(lengths, first, parts, last)]


def write_token_records(
    docs: DataFrame,
    path: str,
    definition: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    end_id: int = 2,
    width: int = 2,
) -> None:
    """Tokenize ``docs`` and write them below ``path`` in ascending id order.

    ``end_id`` is appended to every document. ``width`` is 2 or 4 bytes an
    id; an id that doesn't fit is an error. ``path`` must be on storage that
    all executors share, and new. NULL texts count as empty; NULL ids come
    first, and repeated ids give a record each.
    """
    target = path.rstrip("/")
    ordered = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .select("id", "text", F.spark_partition_id().alias("part"))
    )
    last = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, store, out, name = text_encoder(definition).encode, None, None, None
        at = before = 0
        for batch in batches:
            if out is None and batch.num_rows:
                store, folder = fs.FileSystem.from_uri(f"{target}/records")
                store.create_dir(folder, recursive=True)
                name = f"{batch.column(2)[0].as_py():06d}-{uuid.uuid4().hex}.tokens"
                out = store.open_output_stream(f"{folder}/{name}")
            for i in range(0, batch.num_rows, 1000):
                rows = batch.slice(i, 1000)
                ids = [np.frombuffer(encode(t.as_py() or "") + last, "<u4") for t in rows.column(1)]
                if max(int(x.max()) for x in ids) >= 1 << 8 * width:
                    raise ValueError(f"token ids need more than {width} bytes")
                framed = _frames([x.astype(f"<u{width}").tobytes() for x in ids])
                out.write(b"".join(framed))
                sizes, tokens = (np.array([*map(len, x)], np.int64) for x in (framed, ids))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        rows.column(2),
                        pa.array([name] * len(ids)),
                        pa.array(at + np.cumsum(sizes) - sizes),
                        pa.array(sizes),
                        pa.array(before + np.cumsum(tokens) - tokens),
                        pa.array(tokens),
                    ],
                    ["id", "part", "file", "offset", "size", "before", "n_tokens"],
                )
                at, before = at + int(sizes.sum()), before + int(tokens.sum())
        if out is not None:
            out.close()

    kind = ordered.schema["id"].dataType.simpleString()
    index = ordered.mapInArrow(
        run, f"id {kind}, part int, file string, offset long, size long, before long, n_tokens long"
    )
    index.write.parquet(f"{target}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: id, file, offset, size, n_tokens and ``start``, the tokens of all records before it.

    Rows are dealt out by their place in the files, enough for a task each:
    the index is small, but what it leads to is not.
    """
    index = spark.read.parquet(f"{path.rstrip('/')}/index")
    # One row per file.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("_held"))
    total = index.agg(F.sum("size")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // _TASK))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_earlier"))
    return index.join(files, "part").select(
        "id", "file", "offset", "size", "n_tokens", (F.col("_earlier") + F.col("before")).alias("start")
    ).repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")


def read_token_records(index: DataFrame, path: str, *, width: int = 2) -> DataFrame:
    """(id, start, ids) of the records that ``index`` lists, in its order.

    ``index`` holds all or some rows of :func:`read_index`, in any order.
    ``ids`` is binary: little-endian unsigned 32-bit integers. A record
    whose frame or checksum is wrong is an error.
    """
    target = path.rstrip("/")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(f"{target}/records")
        for batch in batches:
            _, _, file, offset, size = (c.to_pylist() for c in batch.columns)
            i = 0
            while i < len(file):
                end, stop = i + 1, offset[i] + size[i]
                while end < len(file) and file[end] == file[i] and offset[end] == stop and stop - offset[i] < _READ:
                    stop += size[end]
                    end += 1
                with store.open_input_file(f"{folder}/{file[i]}") as source:
                    data = memoryview(source.read_at(stop - offset[i], offset[i]))
                records = [bytes(data[offset[k] - offset[i] :][: size[k]]) for k in range(i, end)]
                bodies = [r[12:-4] for r in records]
                if records != _frames(bodies):
                    raise ValueError(f"{file[i]} is damaged between bytes {offset[i]} and {stop}")
                ids = pa.array([np.frombuffer(b, f"<u{width}").astype("<u4").tobytes() for b in bodies], pa.binary())
                yield pa.RecordBatch.from_arrays([c.slice(i, end - i) for c in batch.columns[:2]] + [ids], ["id", "start", "ids"])
                i = end

    narrow = index.select("id", "start", "file", "offset", "size")
    schema = T.StructType([*narrow.schema.fields[:2], T.StructField("ids", T.BinaryType())])
    return narrow.mapInArrow(run, schema)
