"""Web archives (WARC 1.1, one gzip member per record) with an index for random access.

Each task writes one archive file and returns an index row per record: file, offset, length, URL
and digest. The index is stored before anything is read, and names only files of tasks that
succeeded; a retried task writes a new file. Reading sorts the wanted records by place and
fetches neighbours with one byte-range read.

Pages whose payload equals that of a page with a smaller id are stored as revisits of it. Null
payloads count as empty. Pages without an id are always stored in full.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.texts import blocks, map_texts

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
INDEX = "page_id bigint, url string, payload_digest string, archive string, offset bigint, length bigint"
READ = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"
NEAR = 64 * 1024
MOST = 8 * 1024 * 1024


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def record(page_id: int | None, url: str | None, payload: bytes, own: str, refers_to: int | None, time: str) -> bytes:
    name = f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name, "WARC-Date": time,
               "WARC-Target-URI": "".join((url or "").split()) or None, "WARC-Payload-Digest": f"sha1:{own}",
               "Content-Type": "application/http;msgtype=response"}
    head = HTTP % len(payload)
    if refers_to is None:
        return member(headers, head + payload)
    return member(headers | {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}, head)


def revisits(pages: DataFrame) -> DataFrame:
    """The pages that repeat another's payload: ``page_id`` and its ``again`` (digest, first page) pairs."""
    own = map_texts(pages.where("page_id is not null"), "html", [("payload_digest", "string")],
                    lambda: lambda texts: [[digest(t.encode("utf-8", "replace")) for t in texts]], keep=["page_id"])
    first = own.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    return (own.join(first, "payload_digest").where("page_id > first")
            .groupBy("page_id").agg(F.collect_set(F.struct("payload_digest", "first")).alias("again")))


def write_archives(pages: DataFrame, folder: str, time: dt.datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``folder``; returns the stored index."""
    spark = pages.sparkSession
    stamp = (time or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(f"{folder}/archives")
        files.create_dir(top, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{top}/{name}", compression=None) as out:
            place = out.write(member({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": stamp,
                                      "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
            for block in blocks(batches, "html"):
                rows = []
                for row in block.to_pylist():
                    payload = (row["html"] or "").encode("utf-8", "replace")
                    own = digest(payload)
                    refers_to = next((x["first"] for x in row["again"] or () if x["payload_digest"] == own), None)
                    data = record(row["page_id"], row["url"], payload, own, refers_to, stamp)
                    out.write(data)
                    rows.append((row["page_id"], row["url"], own, name, place, len(data)))
                    place += len(data)
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
                    zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                    names=["page_id", "url", "payload_digest", "archive", "offset", "length"])

    (pages.select("page_id", "url", "html").join(revisits(pages), "page_id", "left").mapInArrow(run, INDEX)
     .write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index")


def parse(data: bytes) -> tuple[int | None, int, str, str, int | None, bytes | None]:
    """The columns of READ from one record."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(name[10:-1]) if name and name.startswith("<urn:page:") else None
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    whole = int(http.rpartition(b"Content-Length: ")[2])
    full = fields["WARC-Type"] == "response"
    own = digest(payload) if full else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if full and (len(payload) != whole or f"sha1:{own}" != fields["WARC-Payload-Digest"]):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (number(fields["WARC-Record-ID"]), whole, own, fields["WARC-Type"], number(fields.get("WARC-Refers-To")), payload if full else None)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` selects, read back from the archives below ``folder``.

    Records at most 64 KiB apart are fetched together, up to 8 MiB a read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(f"{folder}/archives")
        opened, source = None, None
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))))
            start = 0
            while start < len(places):
                archive, begin, length = places[start]
                stop, end = start + 1, begin + length
                while stop < len(places) and places[stop][0] == archive and places[stop][1] - end <= NEAR and places[stop][1] - begin < MOST:
                    end = max(end, places[stop][1] + places[stop][2])
                    stop += 1
                if archive != opened:
                    opened, source = archive, files.open_input_file(f"{top}/{archive}")
                data = source.read_at(end - begin, begin)
                rows = [parse(data[at - begin:at - begin + size]) for _, at, size in places[start:stop]]
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()))],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                start = stop

    stretch = F.floor(F.col("offset") / (4 * MOST))
    return (index.select("archive", "offset", "length").repartition("archive", stretch)
            .sortWithinPartitions("archive", "offset").mapInArrow(run, READ))
