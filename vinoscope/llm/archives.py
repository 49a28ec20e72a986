"""Web archives: WARC records in ZIP packages, read in place.

A package is a ZIP file with two stored members: ``archive/data.warc.gz``, in which each
record is a gzip member of its own, and ``indexes/index.cdx``, one line of offset and length
per record. The reader takes the places of both from the ZIP directory (ZIP64 included)
and fetches record ranges from the package as it lies in storage; nothing is unpacked.
Files are reached through Arrow's file systems, so packages may lie in any storage
that Arrow knows, under the same URIs that Spark uses.
"""

from __future__ import annotations

import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinoscope.session import materialize, ship_library

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Payloads of fewer bytes are always stored.
LEAST_REVISIT = 100
#: Compressed bytes after which a new package begins, and bytes that one range read fetches, about.
PACKAGE, RANGE = 64 << 20, 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:page:"


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record, gzip-compressed; a revisit holds the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{ID}{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        fields["WARC-Target-URI"] = "".join(url.splitlines())
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> dict:
    """Fields of one compressed record. ``payload`` is None for a revisit; ``payload_bytes`` is that of the page in both."""
    record = zlib.decompress(packed, 31)
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    lengths = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    number = lambda name: int(v) if (v := fields.get(name, "").strip("<>").removeprefix(ID)) else None
    kind = fields["WARC-Type"]
    return {"page_id": number("WARC-Record-ID"), "record_type": kind, "url": fields.get("WARC-Target-URI"),
            "refers_to": number("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": int(lengths[0]) if lengths else len(payload), "payload": payload if kind == "response" else None}


def write_package(uri: str, records: Iterator[bytes]) -> int:
    """Write records to one package until it is full or they end; returns how many were written."""
    storage, path = _storage(uri)
    index, at = [], 0
    with storage.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(RECORDS, "w", force_zip64=True) as member:
            for record in records:
                member.write(record)
                index.append(f"{at} {len(record)}\n")
                at += len(record)
                if at >= PACKAGE:
                    break
        package.writestr(INDEX, "".join(index))
    return len(index)


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and length of each uncompressed member's data, from the directory at the end of a ZIP file."""
    def read(at: int, size: int) -> bytes:
        file.seek(at)
        return file.read(size)

    length = file.size()
    tail_at = max(0, length - 65_557)  # the end record and the longest comment
    tail = read(tail_at, length - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    size, start = struct.unpack_from("<LL", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        directory64 = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        size, start = struct.unpack_from("<QQ", directory64, 40)
    directory, at, members = read(start, size), 0, {}
    while at < len(directory):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, unpacked, name_size, extra_size, comment_size = struct.unpack_from("<LLHHH", directory, at + 20)
        header, = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, i = directory[at + 46 + name_size:at + 46 + name_size + extra_size], 0
        while i + 4 <= len(extra):
            kind, field_size = struct.unpack_from("<HH", extra, i)
            if kind == 1:  # 64-bit values, only of the fields that are full
                wide = iter(struct.unpack_from(f"<{field_size // 8}Q", extra, i + 4))
                unpacked, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (unpacked, packed, header))
            i += 4 + field_size
        if method == 0:
            local = struct.unpack("<HH", read(header + 26, 4))
            members[name] = (header + 30 + sum(local), packed)
        at += 46 + name_size + extra_size + comment_size
    return members


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one WARC record per page to packages in ``folder``; returns their ``package`` URIs and ``records``.

    Of pages whose payloads are equal and have at least ``LEAST_REVISIT`` bytes, the one with the
    smallest identifier is stored and the others refer to it. NULL payloads are empty; pages without
    an identifier are always stored, and so are all rows that repeat the stored page's. A task that runs
    twice writes new packages, and only those of the run that counts are returned.
    """
    ship_library()
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = (rows.filter(F.octet_length("payload") >= LEAST_REVISIT).groupBy(F.col("digest").alias("same"))
                .agg(F.min("id").alias("stored"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    refers_to = F.when(F.col("id") != F.col("stored"), F.col("stored")).alias("refers_to")
    marked = rows.join(repeated, F.col("digest") == F.col("same"), "left").select("id", "url", "payload", "digest", refers_to)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (warc_record(*(v.as_py() for v in row), date) for batch in batches for row in zip(*(
            batch[c] for c in ("id", "url", "payload", "digest", "refers_to"))))
        for first in records:
            uri = f"{folder}/{uuid.uuid4().hex}.zip"
            # Unlike a generator with "yield from", a chain leaves the other records open when a full package drops it.
            n = write_package(uri, chain([first], records))
            yield pa.RecordBatch.from_pydict({"package": [uri], "records": pa.array([n], pa.int64())})

    storage, path = _storage(folder)
    storage.create_dir(path, recursive=True)
    return materialize(marked.mapInArrow(write, "package string, records long"))


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages named in the column ``package``.

    Columns: ``page_id``, ``record_type``, ``url``, ``refers_to``, ``payload_digest``, ``payload_bytes``, ``payload``
    (NULL for revisits). One pass reads the directories and indexes and lists ranges of
    records; the ranges are dealt to all tasks, which fetch just those bytes.
    """
    ship_library()

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (u.as_py() for batch in batches for u in batch["package"]):
            storage, path = _storage(uri)
            with storage.open_input_file(path) as file:
                members = stored_members(file)
                start, size = members[INDEX]
                file.seek(start)
                places = [tuple(map(int, line.split())) for line in file.read(size).splitlines()]
            base, found, sizes = members[RECORDS][0], [], []
            for at, length in places:
                if not sizes or sum(sizes[-1]) >= RANGE or len(sizes[-1]) >= 1000:
                    found.append(base + at)
                    sizes.append([])
                sizes[-1].append(length)
            yield pa.RecordBatch.from_pydict({"package": [uri] * len(found), "start": pa.array(found, pa.int64()),
                                              "lengths": pa.array(sizes, pa.list_(pa.int64()))})

    fields = {"page_id": pa.int64(), "record_type": pa.string(), "url": pa.string(), "refers_to": pa.int64(),
              "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            storage, path = _storage(row["package"])
            with storage.open_input_file(path) as file:
                file.seek(row["start"])
                # One request for all: the records of a range stand one behind the other.
                data, ends = file.read(sum(row["lengths"])), list(accumulate(row["lengths"]))
                read = [parse_record(data[end - length:end]) for length, end in zip(row["lengths"], ends)]
            yield pa.RecordBatch.from_pydict({c: pa.array([r[c] for r in read], t) for c, t in fields.items()})

    listed = packages.select("package").mapInArrow(ranges, "package string, start long, lengths array<long>")
    return listed.repartition("package", "start").mapInArrow(
        fetch, "page_id long, record_type string, url string, refers_to long, payload_digest string, payload_bytes long, payload binary")
