"""WARC web archives as a Spark data source, for reading and writing.

Reading is planned from the file list: small files share a partition, large
ones have their own. Equality conditions on header columns are taken over from
the query. Each record's header is parsed first, and the block of a record
that fails them, or whose payload is not asked for, is skipped unread.

Writing gives every task its own files, which get their final names when the
whole job commits; those of failed attempts are removed.
"""

import base64
import gzip
import io
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Dict, Iterable, Iterator, List, Optional, Sequence, Tuple

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]
ARROW = pa.schema([(c, {"payload_length": pa.int64(), "payload": pa.binary()}.get(c, pa.string())) for c in COLUMNS])
HEADER_OF = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES = 128 << 20
ROLL_BYTES = 1 << 30
BATCH_BYTES = 16 << 20
# Revisits of shorter payloads would save less than their own headers take.
SMALLEST_REVISIT = 1000


def _filesystem(path: str) -> Tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def _header_value(name: str, value: Optional[str]) -> Optional[str]:
    """A header's value in the form of its column: ids without brackets, digests in hex."""
    if value is None:
        return None
    if name in ("record_id", "refers_to", "target_uri"):
        return value.strip("<>")
    if name == "payload_digest" and value.lower().startswith("sha1:") and len(value) == 37:
        return base64.b32decode(value[5:].upper()).hex()
    return value


def _headers(stream) -> Optional[Dict[str, str]]:
    """The next record's header fields; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    fields: Dict[str, str] = {}
    last = ""
    while (line := stream.readline().rstrip(b"\r\n")):
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and last:
            fields[last] += " " + text.strip()
        else:
            last, _, value = text.partition(":")
            last = last.strip().lower()
            fields[last] = value.strip()
    return fields


def _skip(stream, size: int) -> None:
    if size and stream.seekable():
        stream.seek(size, io.SEEK_CUR)
    while size and not stream.seekable():
        got = len(stream.read(min(size, 1 << 20)))
        size = size - got if got else 0


def records(stream, wanted: Dict[str, Sequence[str]], with_payload: bool = True) -> Iterator[tuple]:
    """Rows of the records whose header columns have one of the ``wanted`` values."""
    while (fields := _headers(stream)) is not None:
        size = int(fields.get("content-length", 0))
        row = {c: _header_value(c, fields.get(h)) for c, h in HEADER_OF.items()}
        if any(row[c] not in values for c, values in wanted.items()):
            _skip(stream, size)
            continue
        payload, length = None, size
        if fields.get("content-type", "").startswith("application/http"):
            # The payload begins behind the HTTP header; a revisit has no more than that header.
            while size and (line := stream.readline(size)):
                size -= len(line)
                name, _, value = line.partition(b":")
                if name.strip().lower() == b"content-length":
                    length = int(value)
                if line in (b"\r\n", b"\n"):
                    break
            if row["record_type"] != "revisit" and length > size:
                length = size
        if with_payload and row["record_type"] != "revisit":
            payload, size = stream.read(size), 0
            length = len(payload)
        _skip(stream, size)
        yield (*row.values(), length, payload)


@dataclass
class Files(InputPartition):
    paths: List[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: Dict[str, str]):
        self.path = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: Dict[str, List[str]] = {}

    def pushFilters(self, filters: List[Filter]) -> Iterable[Filter]:
        for f in filters:
            values = [f.value] if isinstance(f, EqualTo) else list(f.value) if isinstance(f, In) else None
            column = f.attribute[0] if values is not None else None
            if column in HEADER_OF:
                self.wanted[column] = [v for v in values if v in self.wanted.get(column, values)]
            else:
                yield f

    def partitions(self) -> List[Files]:
        system, path = _filesystem(self.path)
        found = system.get_file_info(pyarrow.fs.FileSelector(path, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.is_file and not f.base_name.startswith(("_", ".")))
        groups, size = [[]], 0
        for name, own in files:
            if groups[-1] and size + own > self.partition_bytes:
                groups.append([])
                size = 0
            groups[-1].append(name)
            size += own
        return [Files(g) for g in groups]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = _filesystem(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                stream = gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 16)
                for row in records(stream, self.wanted, self.with_payload):
                    rows.append(row)
                    size += len(row[-1] or b"") + 200
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: List[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), ARROW)], schema=ARROW)


def record_bytes(row: Dict) -> bytes:
    """A record with its HTTP response header; the payload is left out of revisits."""
    payload = b"" if row["record_type"] == "revisit" else row["payload"] or b""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["payload_length"]
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["date"],
        "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if row["refers_to"] else None,
        "WARC-Profile": SAME_PAYLOAD if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block) + len(payload)),
    }
    head = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields.items() if v is not None)
    return b"".join((b"WARC/1.1\r\n", head.encode("utf-8", "replace"), b"\r\n", block, payload, b"\r\n\r\n"))


@dataclass
class Written(WriterCommitMessage):
    paths: List[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: Dict[str, str]):
        self.path = options["path"]
        self.roll_bytes = int(options.get("rollBytes", ROLL_BYTES))
        self.ending = ".warc.gz" if options.get("compression", "none").lower() == "gzip" else ".warc"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = _filesystem(self.path)
        system.create_dir(path, recursive=True)
        stem = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        done, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size >= self.roll_bytes:
                    if out is not None:
                        out.close()
                    # Readers pass over names that begin with an underscore.
                    done.append(f"{path}/_{stem}-{len(done):03d}{self.ending}")
                    out, size = system.open_output_stream(done[-1], compression=None), 0
                data = record_bytes(row)
                data = gzip.compress(data, 6) if self.ending.endswith("gz") else data
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
        return Written(done)

    def _all(self, messages: List[Optional[Written]]) -> Iterator[str]:
        return (path for m in messages if m is not None for path in m.paths)

    def commit(self, messages: List[Optional[Written]]) -> None:
        system, _ = _filesystem(self.path)
        for path in self._all(messages):
            folder, _, name = path.rpartition("/")
            system.move(path, f"{folder}/{name[1:]}")

    def abort(self, messages: List[Optional[Written]]) -> None:
        system, _ = _filesystem(self.path)
        for path in self._all(messages):
            system.delete_file(path)


class WarcSource(DataSource):
    """``format("warc")``: options path, payload, partitionBytes; for writing also rollBytes and compression."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode append")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to a session, with conditions handed on to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, captured: Optional[datetime] = None) -> DataFrame:
    """A WARC record for every row of ``pages`` (page_id, url, html), equal payloads archived once.

    The payload is the html in UTF-8, empty for null. Of equal payloads of at
    least ``SMALLEST_REVISIT`` bytes the one with the largest page_id is the
    response, and the others are revisits of it. Rows repeated under that
    page_id are responses too, and rows without a page_id only ever revisit
    those that have one. Other columns are ignored.
    """
    moment = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha1("payload"), "payload_length": F.octet_length("payload").cast("long")})
    # Only payloads that occur more than once are looked up.
    first = (
        rows.filter(F.col("payload_length") >= SMALLEST_REVISIT).groupBy("payload_digest", "payload_length")
        .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1 AND first IS NOT NULL").drop("copies")
    )
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("")))
    return rows.join(first, ["payload_digest", "payload_length"], "left").select(
        name(F.col("page_id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.lit(moment).alias("date"), F.when(revisit, name(F.col("first"))).alias("refers_to"),
        "payload_digest", "payload_length", F.when(~revisit, F.col("payload")).alias("payload"),
    )


def page_number(record_id: Column) -> Column:
    """The page_id in a record id that ``page_records`` gave."""
    return F.substring_index(record_id, ":", -1).try_cast("long")
