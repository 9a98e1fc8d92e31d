"""Read and write web archive (WARC) files.

Spark has no WARC data source, so each task streams whole files on any file system that Arrow supports.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    sha1,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.warc_records import (
    RESPONSE,
    REVISIT,
    CorruptArchiveError,
    iter_gzip_members,
    gzip_record,
    format_digest,
    parse_record,
)
from starloom.operators.joins import filter_by_ids, salted_lookup_join
from starloom.session import measured, scratch
from starloom.sources.files import Folder

SUFFIX = ".warc.gz"
# The WARC profile URI for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 2**22
_VISIBLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_HEADER_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "url",
    "warc-payload-digest": "payload_digest",
    "warc-refers-to": "refers_to",
}
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_HEADER_TO_COLUMN.values(), pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI that includes a scheme."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, revisit_from_bytes: int = 0
) -> None:
    """Write a record for each (``page_id``, ``url``, ``html``) row into a new or empty folder, one archive per task.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it. The id is stored in the ``Page-ID`` header. Each archive is written
    to a temporary file and renamed when complete, so failed or retried tasks leave no partial or duplicate archive.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and url characters not allowed in a
    header are percent-encoded. A page with a null id is always a response. Duplicate rows produce duplicate
    records, and empty input produces no archive. Other columns are ignored. ``captured_at`` must be in UTC.
    """
    target = Folder(pages.sparkSession, folder)
    target.create()
    uri = target.uri
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch[i : i + 64].to_pylist()
        )
        if (first := next(rows, None)) is None:
            return
        filesystem, path = _resolve_filesystem(uri)
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        name = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            for page in chain([first], rows):
                archive.write(_build_page_record(page, date))
        filesystem.move(temp_path, f"{path}/{name}")
        yield pa.record_batch({"archive": [name]})

    with scratch(pages.sparkSession):
        deduplicated = _deduplicate_payloads(pages, revisit_from_bytes)
        deduplicated.mapInArrow(write_partition, "archive string").write.format(
            "noop"
        ).mode("append").save()
    target.publish_text("_SUCCESS", "")


def _deduplicate_payloads(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Return response rows with a ``payload``, and revisit rows with ``size``, ``sha1`` and ``original`` instead."""
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    row_key = xxhash64(pages["page_id"], pages["payload"])
    digests = measured(
        pages.where(
            isnotnull("page_id") & (length("payload") >= revisit_from_bytes)
        ).select(
            "page_id",
            "url",
            row_key.alias("row_key"),
            length("payload").alias("size"),
            unhex(sha1("payload")).alias("sha1"),
            unhex(sha2("payload", 256)).alias("sha256"),
        )
    )
    originals = digests.groupBy("sha256").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*")
    )
    duplicate_groups = originals.toDF("sha256", "original", "copies").where(
        "copies > 1"
    )
    duplicates = salted_lookup_join(
        digests, duplicate_groups, ["sha256"], size="copies", spread_by="page_id"
    )
    revisits = measured(
        duplicates.where("page_id != original.page_id").drop("sha256", "copies")
    )
    responses = filter_by_ids(pages, row_key, revisits.select("row_key"), "left_anti")
    return responses.unionByName(revisits.drop("row_key"), allowMissingColumns=True)


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"] or b""
    original = page["original"]
    digest = format_digest(page["sha1"] or hashlib.sha1(payload).digest())

    def format_target_uri(row: dict) -> str:
        return quote(row["url"] or "about:blank", safe=_VISIBLE_ASCII)

    def make_record_id(row: dict) -> str:
        name = f"{row['page_id']} {format_target_uri(row)} {date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if original:
        headers["WARC-Profile"] = IDENTICAL_PAYLOAD
        headers["WARC-Refers-To"] = make_record_id(original)
        headers["WARC-Refers-To-Target-URI"] = format_target_uri(original)
        headers["WARC-Refers-To-Date"] = date
    size = page["size"] if original else len(payload)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return gzip_record(headers, http_headers.encode() + payload)


def read_warc(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read all archives in the folder as one row per record, verifying block and payload digests.

    Each row has the ``file`` and ``offset`` of its gzip member, the main headers as columns, all ``headers``, and
    the ``payload`` without HTTP headers (null for a revisit). In ``strict`` mode an invalid record fails the job.
    Otherwise the error is reported in ``fault``, and a corrupt gzip member is the last row read from its file.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for uri in batch["path"].to_pylist()
            for row in _iter_records(uri)
        ):
            if strict and row["fault"]:
                raise ValueError(
                    f"{row['file']}, offset {row['offset']}: {row['fault']}"
                )
            rows.append(row)
            buffered_bytes += len(row["payload"] or b"") + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    return (
        reader.load(folder)
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def _iter_records(uri: str) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    ) as archive:
        try:
            for offset, member in iter_gzip_members(archive):
                headers, payload, parse_error = parse_record(member)
                row = {
                    "file": uri,
                    "offset": offset,
                    "headers": headers,
                    "payload": payload,
                    "fault": parse_error,
                }
                yield row | {
                    column: headers.get(name)
                    for name, column in _HEADER_TO_COLUMN.items()
                }
        except CorruptArchiveError as error:
            yield {"file": uri, "offset": None, "payload": None, "fault": str(error)}


def build_page_index(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, unprefixed ``payload_digest`` and ``record_type`` per response or revisit.

    A revisit gets its size from the response it references, and that response's page id as ``refers_to``.
    Both are null if the response is missing from ``records``.
    """
    index = measured(
        records.where(col("record_type").isin(RESPONSE, REVISIT)).select(
            col("headers")["page-id"].try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("size"),
            substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            when(col("record_type") == REVISIT, col("refers_to"))
            .otherwise(col("record_id"))
            .alias("holder"),
        )
    )
    is_response = col("record_type") == RESPONSE
    originals = index.groupBy("holder").agg(
        count("*").alias("records"),
        F.max("size").alias("held_bytes"),
        F.max(when(is_response, col("page_id"))).alias("holder_page"),
    )
    return salted_lookup_join(
        index, originals, ["holder"], size="records", spread_by="page_id", how="left"
    ).select(
        "page_id",
        coalesce("size", "held_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        when(~is_response, col("holder_page")).alias("refers_to"),
    )
