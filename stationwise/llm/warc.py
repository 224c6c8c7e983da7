"""Web archives: compressed WARC files with an index, and ranged reads of selected records.

Each task writes archive files of its own and returns an index row per record.
The index is written at once, so it names exactly the files of the tasks that
succeeded; a file left by a lost task is never read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.config import fresh_folder
from stationwise.llm.common import read_table, staged

LEAST_REVISIT = 1000
ARCHIVE_BYTES = 256 << 20
READ_GAP = 64 << 10
READ_BYTES = 8 << 20
INDEX = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
         "archive string, offset long, length long")
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


def large_digest(payload: Column, least_bytes: int) -> Column:
    """SHA-1 of a payload that is worth a revisit record; NULL for smaller ones."""
    return F.when(F.length(payload) >= least_bytes, F.sha1(payload))


def record_roles(pages: DataFrame, least_bytes: int = LEAST_REVISIT) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of payloads of ``least_bytes`` or more that repeat another page's."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    large = staged(pages.select("page_id", large_digest(payload, least_bytes).alias("digest")).filter("digest IS NOT NULL"), "payload_digests")
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return large.join(repeated, "digest").filter("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def _record(page_id: int | None, url: str, refers_to: int | None, payload: bytes, digest: str) -> bytes:
    """A WARC 1.1 record of an HTTP response; a revisit has no payload and names the record that holds it."""
    kind = "response" if refers_to is None else "revisit"
    # A URL is one header line, so control characters in it are written as escapes.
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    answer = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}", "", ""]
    body = "\r\n".join(answer).encode() + (payload if kind == "response" else b"")
    # A page may be archived with several payloads, so the digest is part of a record's name.
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}:{digest}>", f"WARC-Target-URI: {address}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{refers_to}:{digest}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per page to compressed archives in ``folder``; returns the index.

    ``folder`` is a URI that every executor can write to. Each record is a gzip
    member of its own, so it can be read alone. A missing html is an empty
    payload, a missing url an empty address. Rows that repeat a page are written
    as often as they occur, each with its own payload; one without a page_id is
    never a revisit. Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out = "", None
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(batch.column(i) for i in range(4))):
                if out is None or out.tell() >= archive_bytes:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                page_id, refers_to, payload, address = page_id.as_py(), refers_to.as_py(), html.as_py(), url.as_py()
                digest = hashlib.sha1(payload).hexdigest()
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(_record(page_id, address, refers_to, payload, digest)) + packer.flush()
                rows.append((page_id, address, "response" if refers_to is None else "revisit", refers_to, len(payload),
                             digest, name, out.tell(), len(member)))
                out.write(member)
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(INDEX_NAMES, r)) for r in rows], INDEX_SCHEMA)
        if out is not None:
            out.close()

    html = F.coalesce("html", F.lit("")).cast("binary")
    roles = record_roles(pages).withColumnsRenamed({"page_id": "revisit_id", "digest": "revisit_digest"})
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), large_digest(html, LEAST_REVISIT).alias("digest"))
    rows = (rows.join(roles, (F.col("page_id") == F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest")), "left")
            .select("page_id", "url", "html", "refers_to"))
    return staged(rows.mapInArrow(write, INDEX), "archive_index")


INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
_KINDS = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
INDEX_SCHEMA = pa.schema([(n, _KINDS[k]) for n, k in (c.split() for c in INDEX.split(", "))])
RECORD_SCHEMA = pa.schema([(n, _KINDS[k]) for n, k in (c.split() for c in RECORD.split(", "))])


def _parse(member: bytes) -> dict:
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+):\w+>", fields.get(name, ""))) else None
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]}


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """Read the records of ``selected`` index rows from the archives in ``folder``.

    The rows are sorted by archive and offset, and neighbours less than
    ``READ_GAP`` apart share one ranged read of about ``READ_BYTES`` at most.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            rows = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            at = 0
            while at < len(rows):
                archive, start, length = rows[at]
                end, last = start + length, at + 1
                while (last < len(rows) and rows[last][0] == archive and rows[last][1] - end <= READ_GAP
                       and rows[last][1] + rows[last][2] - start <= READ_BYTES):
                    end, last = rows[last][1] + rows[last][2], last + 1
                if archive != name:
                    name, source = archive, store.open_input_file(f"{root}/{archive}")
                block = source.read_at(end - start, start)
                yield pa.RecordBatch.from_pylist([_parse(block[o - start:o - start + n]) for _, o, n in rows[at:last]], RECORD_SCHEMA)
                at = last

    # An archive's records go to several readers, each with a stretch of the file.
    stretch = F.floor(F.col("offset") / (4 * READ_BYTES)).alias("stretch")
    total = selected.agg(F.sum("length")).first()[0] or 0
    return (selected.select("archive", "offset", "length", stretch).repartition(1 + total // READ_BYTES, "archive", "stretch")
            .sortWithinPartitions("archive", "offset").drop("stretch").mapInArrow(read, RECORD))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read all archives back and describe each page's record.

    Size and digest of a response are those of the payload that was read. A
    revisit holds no payload; its size and digest come from the response it refers to.
    """
    folder = fresh_folder(spark, "web_archives")
    folder = folder if re.match(r"\w+:", folder) else f"file://{folder}"
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    measured = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest"))
    records = staged(read_records(index, folder).select(
        "page_id", "url", "record_type", "refers_to", F.length("payload").cast("long").alias("payload_bytes"),
        measured.alias("payload_digest")), "archive_records")
    whole = records.filter("record_type = 'response'")
    originals = whole.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct()
    again = records.filter("record_type = 'revisit'").drop("payload_bytes").join(originals, ["refers_to", "payload_digest"])
    return whole.unionByName(again).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
