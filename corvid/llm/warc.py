"""Web archives (WARC): writing, gzip normalisation, and reading by offset.

A WARC file that is one gzip stream can only be read from its start.  The
normaliser inflates each such file once, writes every record as a gzip member
of its own, and puts an index of member offsets beside the archive, so that
any record can be read by itself and large archives can be split.

Archive folders must be reachable from all tasks: a shared mount, or a store
that Arrow's file systems open (HDFS, S3, GCS).
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import scratch_path
from corvid.sources.staging import stage
from corvid.sources.tables import load_table

CRLF = "\r\n"
CHUNK = 1 << 20
# Archive bytes that one task reads back.
READ_BYTES = 8 << 20
INDEX_SUFFIX = ".offsets.tsv"


def record_text(kind: Column, record_id: Column, date: Column, uri: Column, payload: Column,
                payload_bytes: Column, digest: Column, refers_to: Column) -> Column:
    """A WARC/1.1 record of an HTTP response as text, but for its last line end.

    A revisit carries the HTTP header only; its Content-Length still states
    the size of the payload that the record it refers to holds."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
                          "Content-Length: "), payload_bytes, F.lit(CRLF * 2))
    revisit = kind == "revisit"
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(payload_bytes)
    same = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), kind,
        F.lit(f"{CRLF}WARC-Record-ID: <"), record_id,
        F.lit(f">{CRLF}WARC-Date: "), date,
        F.lit(f"{CRLF}WARC-Target-URI: "), uri,
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), digest,
        F.when(revisit, F.concat(F.lit(f"{CRLF}WARC-Profile: {same}{CRLF}WARC-Refers-To: <"),
                                 refers_to, F.lit(">"))).otherwise(""),
        F.lit(f"{CRLF}Content-Type: application/http;msgtype=response{CRLF}Content-Length: "), size,
        F.lit(CRLF * 2), http, F.when(revisit, "").otherwise(payload), F.lit(CRLF))


def write_monolithic(records: DataFrame, folder: str) -> None:
    """Write a column of record texts as WARC files of one gzip stream each."""
    records.write.option("compression", "gzip").option("lineSep", CRLF).text(folder)


class _Reader:
    """Bytes of a gzip file, inflated as they are asked for."""

    def __init__(self, source):
        self.source, self.inflate, self.ready, self.at = source, zlib.decompressobj(31), b"", 0

    def _more(self) -> bool:
        data = self.inflate.unconsumed_tail or self.inflate.unused_data
        if self.inflate.eof:
            # A further member, for files that are only partly monolithic.
            self.inflate = zlib.decompressobj(31)
        data = data or self.source.read(CHUNK)
        # At the end of the file the inflater may still hold output.
        more = self.inflate.decompress(data, CHUNK) if data else self.inflate.flush()
        if not data and not more:
            return False
        self.ready = self.ready[self.at:] + more
        self.at = 0
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Up to and including ``mark``; None at the end of the file."""
        searched = 0
        while (found := self.ready.find(mark, self.at + searched)) < 0:
            searched = max(len(self.ready) - self.at - len(mark), 0)
            if not self._more():
                if self.ready[self.at:].strip():
                    raise ValueError("the archive ends within a record")
                return None
        start, self.at = self.at, found + len(mark)
        return self.ready[start:self.at]

    def take(self, size: int) -> bytes:
        parts = []
        while size > 0:
            part = self.ready[self.at:self.at + size]
            self.at += len(part)
            size -= len(part)
            parts.append(part)
            if size and not self._more():
                raise ValueError("the archive ends within a record")
        return b"".join(parts)


def header_fields(head: bytes) -> dict[str, str]:
    """Named fields of a record or HTTP header, names in lower case."""
    lines = head.decode("utf-8", "replace").split(CRLF)[1:]
    return {name.strip().lower(): value.strip()
            for name, colon, value in (line.partition(":") for line in lines) if colon}


def normalise_file(source: str, folder: str) -> int:
    """Rewrite one archive into ``folder`` with a gzip member per record and an
    offset index beside it; returns the number of records.

    Both files are written under names of this attempt and then renamed, so a
    repeated attempt leaves the same complete files."""
    store, path = fs.FileSystem.from_uri(source)
    target_store, target = fs.FileSystem.from_uri(folder)
    final = posixpath.join(target, posixpath.basename(path))
    part = posixpath.join(target, f"_{uuid.uuid4().hex}")
    count = offset = 0
    with store.open_input_stream(path, compression=None) as raw, \
            target_store.open_output_stream(part, compression=None) as out, \
            target_store.open_output_stream(part + INDEX_SUFFIX, compression=None) as index:
        reader = _Reader(raw)
        while (head := reader.until(b"\r\n\r\n")) is not None:
            body = reader.take(int(header_fields(head)["content-length"]) + 4)
            deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
            member = deflate.compress(head) + deflate.compress(body) + deflate.flush()
            out.write(member)
            index.write(f"{posixpath.basename(path)}\t{offset}\t{len(member)}\n".encode())
            offset += len(member)
            count += 1
    target_store.move(part, final)
    target_store.move(part + INDEX_SUFFIX, final + INDEX_SUFFIX)
    return count


def normalise_archives(spark: SparkSession, source: str, folder: str) -> int:
    """Normalise every ``*.gz`` file of the folder ``source`` into ``folder``,
    a file per task step, and return the number of records."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
             .select("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [normalise_file(p.as_py(), folder) for p in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["records"])

    tasks = max(files.count(), 1)
    return files.repartition(tasks, "path").mapInArrow(run, "records bigint").agg(
        F.coalesce(F.sum("records"), F.lit(0))).first()[0]


RECORD_SCHEMA = ("record_id string, record_type string, uri string, refers_to string, "
                 "payload_bytes bigint, payload_digest string, payload binary")


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of normalised archives, read through their offset indexes.

    Size and SHA-1 of a payload are taken from the payload itself, or for a
    revisit, which has none, from its header.  Without ``payloads`` that
    column is null, which spares moving them."""
    index = (spark.read.schema("file string, place bigint, size bigint").option("sep", "\t")
             .option("pathGlobFilter", f"*{INDEX_SUFFIX}").csv(folder))
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            rows, held = [], 0
            for file, place, size in zip(*(c.to_pylist() for c in batch.columns[:3])):
                if file != name:
                    if source:
                        source.close()
                    name, source = file, store.open_input_file(posixpath.join(path, file))
                record = zlib.decompress(source.read_at(size, place), 31)
                head, _, rest = record.partition(b"\r\n\r\n")
                http, _, payload = rest[:-4].partition(b"\r\n\r\n")
                fields = header_fields(head)
                whole = fields["warc-type"] != "revisit"
                rows.append((fields["warc-record-id"].strip("<>"), fields["warc-type"],
                             fields.get("warc-target-uri"), (fields.get("warc-refers-to") or "").strip("<>") or None,
                             len(payload) if whole else int(header_fields(http)["content-length"]),
                             hashlib.sha1(payload).hexdigest() if whole
                             else fields["warc-payload-digest"].removeprefix("sha1:"),
                             payload if whole and payloads else None))
                held += len(payload) if payloads else 0
                if held >= CHUNK * 16:
                    yield _batch(rows, names)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, names)
        if source:
            source.close()

    stretch = F.floor(F.col("place") / READ_BYTES)
    total = index.agg(F.sum("size")).first()[0] or 0
    # The index is tiny beside the archives: tasks are counted by archive bytes.
    tasks = max(total // READ_BYTES + 1, spark.sparkContext.defaultParallelism)
    return (index.repartition(tasks, F.col("file"), stretch).sortWithinPartitions("file", "place")
            .mapInArrow(run, RECORD_SCHEMA))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", uri: str = "url",
                  payload: str = "html", date: str = "2024-01-01T00:00:00Z",
                  least_shared: int = 1000) -> None:
    """Write pages as monolithic WARC files, a record each.

    Of pages with equal payloads of at least ``least_shared`` bytes, the one
    with the largest id holds the payload and the others revisit it.  A null
    payload is empty; a null address is replaced by the record's own id;
    control characters and spaces in addresses are dropped.  Ids must be
    unique among pages with equal payloads."""
    body = F.coalesce(F.col(payload), F.lit(""))
    known = pages.select(F.col(id_col).alias("id"), F.col(uri).alias("uri"), body.alias("body"),
                         F.octet_length(body).alias("size"), F.sha1(body.cast("binary")).alias("digest"))
    shared = stage(known.where(F.col("size") >= least_shared).groupBy("digest")
                   .agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select(F.col("digest").alias("_digest"), "holder"), "shared-payloads")
    name = lambda c: F.concat(F.lit("urn:page:"), c.cast("string"))
    found = known.join(shared, F.col("digest") == F.col("_digest"), "left")
    kind = F.when(F.col("holder") != F.col("id"), "revisit").otherwise("response")
    address = F.coalesce(F.nullif(F.regexp_replace("uri", r"[\x00-\x20\x7F]+", ""), F.lit("")), name(F.col("id")))
    write_monolithic(found.select(record_text(
        kind, name(F.col("id")), F.lit(date), address, F.col("body"), F.col("size"), F.col("digest"),
        F.coalesce(name(F.col("holder")), F.lit("")))), folder)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the pages table, normalise the archives, and read them back."""
    raw, normal = scratch_path(spark, "warc-raw"), scratch_path(spark, "warc")
    archive_pages(load_table(spark, tables_dir, "pages"), raw)
    normalise_archives(spark, raw, normal)
    page = lambda c: F.substring_index(c, ":", -1).cast("bigint")
    return read_records(spark, normal, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
