"""WARC archives: a writer on Spark's text files and a reader as a PySpark data source.

``write_archives`` writes one record per row.  Payloads of at least ``REVISIT_BYTES`` bytes that
occur more than once are stored once; the other rows become ``revisit`` records that refer to the
stored one.

``WarcDataSource`` reads archives back: a partition per file, headers before content.  Predicates on
the header columns (record type, record id, target, digest, referred record) go to the reader, which
tests them on the headers and skips the content of other records without decoding it.  With option
``payload`` set to ``false`` no content is decoded.

The predicates are an option of the read, not taken from later ``where`` calls: Spark 4.1 keeps one
reader for all uses of a loaded table, so filters of one use would take rows from another.
"""

from __future__ import annotations

import gzip
import io
import json
import re
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

REVISIT_BYTES = 1000
ID_PREFIX = "urn:record:"
EMPTY_LINE = "\r\n\r\n"

# Result columns that come from headers, with the header's name.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"


def _header(name: str, value: Column) -> Column:
    """One header line; a null value gives no line, and line ends inside a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html`` with ``digest``, ``record_type`` and ``refers_to``.

    Null html counts as empty.  Of equal payloads the largest ``page_id`` is the response.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = F.octet_length("html") >= REVISIT_BYTES
    # grouped by the binary digest and joined by its text, so that both sides of the join can be split
    stored = (
        rows.where(large).groupBy(F.unhex("digest").alias("_digest")).agg(F.max("page_id").alias("_response"), F.count("*").alias("_copies"))
        .where("_copies > 1").select(F.lower(F.hex("_digest")).alias("digest"), "_response")
    )
    revisit = F.col("_response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_response"))
    return rows.join(stored, "digest", "left").select(
        "page_id", "url", "html", "digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("_response")).alias("refers_to"),
    )


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the rows of ``pages`` (``page_id, url, html``) as gzipped WARC 1.1 files below ``path``.

    Spark's own writer commits the files, so lost tasks leave no partial archives and any file
    system that Spark can write to will do.
    """
    size = F.octet_length("html")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(EMPTY_LINE))
    block = F.concat(http, F.when(F.col("record_type") == "response", F.col("html")).otherwise(""))

    def urn(name: str) -> Column:
        return F.concat(F.lit(f"<{ID_PREFIX}"), F.col(name).cast("string"), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", urn("page_id")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", urn("refers_to")),
        _header("WARC-Profile", F.when(F.col("record_type") == "revisit", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length("_block").cast("string"), F.lit(EMPTY_LINE),
        F.col("_block"),
    )
    rows = with_revisits(pages).withColumn("_block", block)
    # a record ends with two line ends: exactly what separates the rows of a text file here
    rows.select(record.alias("value")).write.option("lineSep", EMPTY_LINE).option("compression", "gzip").text(path)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


class FilePartition(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool, only: dict[str, list[str | None]]):
        if unknown := only.keys() - HEADERS.keys():
            raise ValueError(f"not header columns: {sorted(unknown)}")
        self.path, self.payload, self.only = path, payload, only

    def partitions(self) -> list[FilePartition]:
        system, root = _open(self.path)
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
        names = [f.path for f in found if f.is_file and f.size and not f.base_name.startswith(("_", "."))]
        prefix = self.path[: self.path.rindex(root)] if root in self.path else ""
        return [FilePartition(prefix + n) for n in sorted(names)]

    def wanted(self, row: dict[str, str | None]) -> bool:
        return all(row[name] in values for name, values in self.only.items())

    def read(self, partition: FilePartition) -> Iterator[tuple]:
        system, path = _open(partition.path)
        with system.open_input_file(path) as raw:
            file = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
            yield from self.records(io.BufferedReader(file, 1 << 20))

    def records(self, file: io.BufferedReader) -> Iterator[tuple]:
        while line := file.readline():
            if not line.strip():
                continue  # the empty lines after a record
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:60]!r}")
            headers = read_headers(file)
            length = int(headers["content-length"])
            row = {c: headers.get(h) for c, h in HEADERS.items()}
            for c in ("record_id", "refers_to"):
                row[c] = row[c] and row[c].strip("<>")
            if not self.wanted(row):
                file.seek(length, io.SEEK_CUR)
                continue
            size, payload = length, None
            if headers.get("content-type", "").startswith("application/http"):
                start = file.tell()
                file.readline()
                size = int(read_headers(file).get("content-length", 0))
                length -= file.tell() - start
            if self.payload and row["record_type"] != "revisit":
                payload = file.read(length)
            else:
                file.seek(length, io.SEEK_CUR)
            yield (*row.values(), size, payload)


def read_headers(file: io.BufferedReader) -> dict[str, str]:
    headers = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` after ``spark.dataSource.register(WarcDataSource)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false", json.loads(self.options.get("only", "{}")))


def read_archives(spark: SparkSession, path: str, payload: bool = True, only: dict[str, list[str | None]] | None = None) -> DataFrame:
    """Records of all archives below ``path``: header columns, ``payload_bytes`` and ``payload``.

    ``only`` lists the wanted values of header columns, such as ``{"record_type": ["response"]}``.
    ``payload_bytes`` is the size of the full payload, also for revisits, whose payload is null.
    """
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).option("only", json.dumps(only or {})).load(path)


def page_records(records: DataFrame, id_type: str = "long") -> DataFrame:
    """Per record of archived pages: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest of stored payloads are taken from the bytes read, those of revisits from their headers.
    """
    stored = F.col("payload").isNotNull()

    def page(name: str) -> Column:
        return F.when(F.col(name).startswith(ID_PREFIX), F.expr(f"substring({name}, {len(ID_PREFIX) + 1})")).cast(id_type)

    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
