"""Web archives: writing WARC 1.1 files, indexing them, and reading chosen records.

Records are written by Spark's text writer, whose line separator is the blank
line pair that ends a WARC record, so a task that is run again replaces its
file as in any other Spark output. An index holds file, offset, length, URL and
digest per record; readers sort the wanted entries and fetch neighbouring
records with one read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.store import new_folder, sized, stored

END = "\r\n\r\n"

#: Payloads below this many bytes are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000

#: Records up to this many bytes apart are fetched together, in reads of at most READ_BYTES.
GAP_BYTES, READ_BYTES = 64 * 1024, 8 * 1024 * 1024

INDEX = "file string, offset long, length long, record_id long, url string, record_type string, digest string, refers_to long"


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) at ``path``.

    Of rows with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one
    with the largest ``page_id`` becomes a response record and the others
    revisit records that refer to it. A null payload is written as an empty
    one; a null URL is written as the record's own id, and control characters
    and spaces in a URL are percent-encoded. Rows that repeat a ``page_id`` are
    written each. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    facts = pages.select(
        "page_id", F.octet_length(payload).alias("bytes"), F.sha1(payload).alias("digest")
    )
    groups = (
        facts.where(F.col("bytes") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.min("page_id").alias("least"))
        .where("kept > least")
        .select(F.col("digest").alias("copied"), "kept")
    )
    groups = stored(groups, "warc-copies")
    marked = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest")).join(
        sized(groups), F.col("digest") == F.col("copied"), "left"
    )
    revisit = F.col("kept").isNotNull() & (F.col("page_id") != F.col("kept"))
    url = F.col("url")
    for char, code in (("\r", "%0D"), ("\n", "%0A"), ("\t", "%09"), (" ", "%20")):
        url = F.replace(url, F.lit(char), F.lit(code))
    uri = F.coalesce(url, _urn("page_id"))
    body = F.when(revisit, F.lit("")).otherwise(F.coalesce(F.col("html"), F.lit("")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"), F.lit(END))
    block = F.concat(http, body)
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), _urn("page_id"), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(
            revisit,
            F.concat(
                F.lit(
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    "\r\nWARC-Refers-To: <"
                ),
                _urn("kept"),
                F.lit(">"),
            ),
        ),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    marked.select(F.concat(header, F.lit(END), block)).write.option("lineSep", END).text(path)


def index_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archive files at ``path``: where it lies and what it is.

    Each file is walked from header to header; payloads are skipped. A response
    record's ``refers_to`` is null.
    """
    files = spark.read.format("binaryFile").load(path).select("path").where("length > 0")
    return files.repartition(spark.sparkContext.defaultParallelism * 2, "path").mapInArrow(
        _index_files, INDEX
    )


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` rows name: their columns and the ``payload`` (binary).

    Entries are sorted by file and offset across the cluster, so each task
    reads a few contiguous stretches. A record whose payload does not match
    its digest raises an error; a revisit record has an empty payload.
    """
    names = [c.split()[0] for c in INDEX.split(", ")]
    placed = index.select(names).repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return placed.mapInArrow(_read_ranges, INDEX + ", payload binary")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to a new archive and return what reading it back gives, per page.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1, hex),
    ``record_type``, ``refers_to`` and ``url``. Revisit records take the payload
    length from the response they refer to. An empty table gives no rows.
    """
    spark = pages.sparkSession
    path = new_folder(spark, "archive")
    write_archive(pages, path)
    index = stored(index_archive(spark, path), "archive-index")
    read = stored(
        read_records(index).select(
            F.col("record_id").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.col("digest").alias("payload_digest"),
            "record_type",
            "refers_to",
            "url",
        ),
        "archive-records",
    )
    responses = read.where("record_type = 'response'")
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes")
    referred = responses.select(
        F.col("payload_digest").alias("original"), F.col("payload_bytes").alias("payload_bytes")
    ).where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).distinct()
    return responses.unionByName(
        revisits.join(referred, F.col("payload_digest") == F.col("original")).select(read.columns)
    )


def _urn(page: str) -> Column:
    """The record id of a page."""
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; Spark writes local ones as ``file:/folder``."""
    scheme, _, rest = path.partition(":/")
    return fs.FileSystem.from_uri(f"{scheme}:///{rest.lstrip('/')}" if scheme == "file" else path)


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def _page(value: str | None) -> int | None:
    number = (value or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _entry(file: str, offset: int, header: bytes) -> dict:
    fields = _fields(header)
    own, uri = fields["WARC-Record-ID"].strip("<>"), fields["WARC-Target-URI"]
    return {
        "file": file,
        "offset": offset,
        "length": len(header) + len(END) + int(fields["Content-Length"]),
        "record_id": _page(own),
        "url": None if uri == own else uri,
        "record_type": fields["WARC-Type"],
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": _page(fields.get("WARC-Refers-To")),
    }


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


_TYPES = {"string": pa.string(), "long": pa.int64()}
_INDEX_SCHEMA = pa.schema([(n, _TYPES[t]) for n, t in (c.split() for c in INDEX.split(", "))])
_RECORD_SCHEMA = _INDEX_SCHEMA.append(pa.field("payload", pa.binary()))


def _index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    end = END.encode()
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, name = _open(path)
            rows = []
            with system.open_input_file(name) as file:
                size, offset = file.size(), 0
                while offset < size:
                    head, want = b"", 4096
                    while (stop := head.find(end)) < 0:
                        head, want = file.read_at(want, offset), want * 4
                        if len(head) < want // 4 and end not in head:
                            raise ValueError(f"{path}: no record header at {offset}")
                    rows.append(_entry(path, offset, head[:stop]))
                    offset += rows[-1]["length"] + len(end)
                    if len(rows) >= 10_000:
                        yield _batch(rows, _INDEX_SCHEMA)
                        rows = []
            yield _batch(rows, _INDEX_SCHEMA)


def _stretches(rows: list[dict]) -> Iterator[list[dict]]:
    """Rows in file order, cut where the next record is far off or the read gets long."""
    start = 0
    for i, (a, b) in enumerate(pairwise(rows), 1):
        gap = b["offset"] - a["offset"] - a["length"]
        whole = b["offset"] + b["length"] - rows[start]["offset"]
        if a["file"] != b["file"] or gap > GAP_BYTES or whole > READ_BYTES:
            yield rows[start:i]
            start = i
    if rows:
        yield rows[start:]


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    end = END.encode()
    for batch in batches:
        for rows in _stretches(batch.to_pylist()):
            first, last = rows[0], rows[-1]
            system, name = _open(first["file"])
            with system.open_input_file(name) as file:
                data = file.read_at(last["offset"] + last["length"] - first["offset"], first["offset"])
            for row in rows:
                at = row["offset"] - first["offset"]
                record = data[at : at + row["length"]]
                row["payload"] = record.split(end, 2)[2]
                if row["record_type"] == "response" and hashlib.sha1(row["payload"]).hexdigest() != row["digest"]:
                    raise ValueError(f"{row['file']}: damaged record at {row['offset']}")
            yield _batch(rows, _RECORD_SCHEMA)
