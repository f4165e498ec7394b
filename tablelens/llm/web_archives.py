"""Web pages in WARC records inside ZIP packages, written and read by range.

A package is an uncompressed ZIP file holding ``archive/pages.warc.gz``, a
run of separately gzipped WARC records, and ``indexes/index.cdxj``, a line
per record with its place. Because members are stored as they are, a reader
needs the package's directory, the index and then only the bytes of the
records it wants; nothing is extracted.

Each writing task makes a package of its own and reports its name in the
Parquet table ``manifest``, which Spark commits as a whole, so packages of
failed or repeated task attempts are never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:x-page:"
_READ = 16 << 20


def _record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzipped WARC record; with ``refers_to`` a revisit, which has the
    HTTP head of the page but not its payload."""
    name = f"{_PAGE}{page}" if page is not None else f"urn:uuid:{uuid.uuid4()}"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else name}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <{_PAGE}{refers_to}>"]
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def revisits(pages: DataFrame, *, min_bytes: int = 1000) -> DataFrame:
    """(page_id, sum, refers_to) of pages whose payload another page has as well.

    Of equal payloads of at least ``min_bytes`` bytes, that of the largest
    page_id is stored and the others refer to it. ``sum`` is the payload's
    SHA-256, which tells apart rows that share a page_id.
    """
    sums = pages.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha2("html", 256).alias("sum"))
    largest = sums.groupBy("sum").agg(F.max("page_id").alias("refers_to"), F.count("page_id").alias("n"))
    return (
        sums.join(largest.where("n > 1"), "sum")
        .where("page_id != refers_to")
        .select("page_id", "sum", "refers_to")
        .distinct()
    )


def write_archives(
    pages: DataFrame, path: str, *, min_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write a WARC record for every row of ``pages`` (page_id, url, html) below ``path``.

    ``path`` must be new and on storage that all executors share. A NULL
    html is an empty payload; a NULL url is replaced by the record's name;
    rows with a NULL page_id are written as responses. Repeated rows give a
    record each. Other columns are not read.
    """
    target = path.rstrip("/")
    own = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    again = revisits(own, min_bytes=min_bytes)
    summed = own.withColumn("sum", F.sha2("html", 256))
    rows = summed.join(again, ["page_id", "sum"], "left").select("page_id", "url", "html", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, lines, at, name = None, [], 0, f"{uuid.uuid4().hex}.wacz"
        for batch in batches:
            for page, url, html, refers_to in zip(*batch.columns):
                if package is None:
                    store, folder = fs.FileSystem.from_uri(f"{target}/packages")
                    store.create_dir(folder, recursive=True)
                    out = store.open_output_stream(f"{folder}/{name}")
                    package = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
                    member = package.open(RECORDS, "w", force_zip64=True)
                payload = (html.as_py() or "").encode("utf-8")
                record = _record(page.as_py(), url.as_py(), payload, refers_to.as_py(), date)
                member.write(record)
                lines.append(json.dumps({"offset": at, "length": len(record), "filename": RECORDS}))
                at += len(record)
        if package is not None:
            member.close()
            package.writestr(INDEX, "".join(f"page {date} {line}\n" for line in lines))
            package.close()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{target}/packages/{name}"]), pa.array([len(lines)])], ["path", "records"])

    rows.mapInArrow(run, "path string, records long").write.parquet(f"{target}/manifest")


def list_packages(spark: SparkSession, path: str) -> DataFrame:
    """(path, records) of the packages written below ``path``."""
    return spark.read.parquet(f"{path.rstrip('/')}/manifest")


def package_members(source: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Name -> (first byte, size) of the stored members of a ZIP file.

    Reads the end of the file and the central directory, with their ZIP64
    forms where sizes or offsets need them. A compressed member is an error.
    """
    size = source.size()
    tail = source.read_at(min(size, 65557 + 20), max(0, size - 65557 - 20))
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail[end - 20 : end - 16] == b"PK\6\7":
        (place,) = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<QQ", source.read_at(56, place), 40)
    directory, at, members = source.read_at(length, start), 0, {}
    while at < length:
        method, packed, full, n_name, n_extra, n_note, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 :][:n_name].decode("utf-8")
        extra = directory[at + 46 + n_name :][:n_extra]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only for fields that are full
                large = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                full, packed, offset = (next(large) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            extra = extra[4 + width :]
        if method:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        n_name_here, n_extra_here = struct.unpack("<HH", source.read_at(4, offset + 26))
        members[name] = offset + 30 + n_name_here + n_extra_here, full
        at += 46 + n_name + n_extra + n_note
    return members


def _open(path: str) -> pa.NativeFile:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def record_places(packages: DataFrame) -> DataFrame:
    """(path, offset, length) of every record that the packages' indexes list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with _open(path) as source:
                members = package_members(source)
                for name in [n for n in members if n.startswith("indexes/") and n.endswith(".cdxj")]:
                    text = source.read_at(members[name][1], members[name][0]).decode()
                    found = [json.loads(line[line.index("{") :]) for line in text.splitlines()]
                    places = [members[x["filename"]][0] + int(x["offset"]) for x in found]
                    sizes = [int(x["length"]) for x in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(found), pa.string()), pa.array(places, pa.int64()), pa.array(sizes, pa.int64())],
                        ["path", "offset", "length"],
                    )

    return packages.select("path").mapInArrow(run, "path string, offset long, length long")


def _parse(packed: bytes) -> tuple:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of a gzipped record."""
    head, _, block = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    kind = fields["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    number = lambda name: int(x[len(_PAGE) :]) if (x := fields.get(name, "").strip("<>")).startswith(_PAGE) else None
    size = int(sizes[0]) if sizes else len(payload)
    return (
        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, number("WARC-Refers-To"), size, digest.hex(),
        payload if kind == "response" else None,
    )


def read_records(places: DataFrame) -> DataFrame:
    """The WARC records at ``places`` (all or some rows of :func:`record_places`).

    Returns page_id, url, record_type (response or revisit), refers_to (the
    page_id a revisit points to), payload_bytes and payload_digest (SHA-1 in
    hex) of the full payload, and payload (binary, NULL for revisits).
    Neighbouring records are fetched together; responses are checked
    against their digest.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, offset, length = (c.to_pylist() for c in batch.columns)
            i = 0
            while i < len(path):
                end, stop = i + 1, offset[i] + length[i]
                while end < len(path) and path[end] == path[i] and offset[end] == stop and stop - offset[i] < _READ:
                    stop += length[end]
                    end += 1
                with _open(path[i]) as source:
                    data = memoryview(source.read_at(stop - offset[i], offset[i]))
                for k in range(i, end, 256):
                    found = [_parse(data[offset[j] - offset[i] :][: length[j]]) for j in range(k, min(k + 256, end))]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                i = end

    return places.select("path", "offset", "length").mapInArrow(
        run,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
        "payload_digest string, payload binary",
    )
