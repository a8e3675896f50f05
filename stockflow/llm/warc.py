"""Read and write web pages as WARC 1.1 archives, compressed per record with a Zstandard dictionary.

Spark deduplicates payloads, and serializes and parses records. Python tasks only handle
compression and I/O.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    first,
    least,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from stockflow.llm.arrays import PART_BYTES
from stockflow.llm.warc_files import RECORD_END, read_archive, write_archive
from stockflow.sources.paths import Location
from stockflow.sources.workspace import discarding_stages, stage

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST_NAME = "manifest"
ARCHIVE_SUFFIX = ".warc.zst"


@discarding_stages()
def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one record per row to a new folder and return the manifest of archive files.

    Among rows with identical HTML (null counts as empty), the one with the smallest ``page_id``
    (nulls last, ties broken by URL) becomes a response record. All others, including its own
    duplicates, become revisit records. A null URL is written as ``about:blank``. The manifest
    (``name``, ``records``, ``bytes``) is written last and marks the folder as complete.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    base_uri = quote(target.uri(), safe="/:@")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        for file_index in count():
            name = f"pages-{TaskContext.get().partitionId():05}-{file_index:03}{ARCHIVE_SUFFIX}"
            if not (
                stats := write_archive(f"{base_uri}/{name}", records, file_bytes, level)
            ):
                return
            yield pa.record_batch(
                {"name": [name], "records": [stats[0]], "bytes": [stats[1]]}
            )

    # Sort deterministically so that a retried task writes identical files.
    captures = _build_captures(pages).sortWithinPartitions(
        "page.url", "page.page_id", "digest", "copy"
    )
    manifest = captures.select(_serialize_record(warc_date).alias("record")).mapInArrow(
        write_partition, "name string, records long, bytes long"
    )
    manifest.write.parquet((target / MANIFEST_NAME).path)
    return spark.read.schema(manifest.schema).parquet((target / MANIFEST_NAME).path)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by :func:`write_archives`, raising if the folder is incomplete.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest``,
    ``refers_to`` (a record id) and ``payload``, which is null for revisit records.
    """
    if not any(
        name.endswith(".parquet")
        for name in (Location(spark, folder) / MANIFEST_NAME).names()
    ):
        raise FileNotFoundError(f"{folder} holds no finished archives")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(folder)
    )

    def header_field(name: str, prefix: str = "") -> Column:
        value = regexp_extract("header", f"\r\n{name}: {prefix}([^\r]*)", 1)
        return nullif(value, lit(""))

    return (
        files.select("path")
        .mapInArrow(_read_archive_batches, "header string, payload binary")
        .select(
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Type").alias("record_type"),
            header_field("Page-ID").cast("long").alias("page_id"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Payload-Digest", "sha1:").alias("payload_digest"),
            header_field("WARC-Refers-To").alias("refers_to"),
            when(header_field("WARC-Type") != REVISIT, col("payload")).alias("payload"),
        )
    )


def sha1_to_base32(sha1: Column | str) -> Column:
    """Convert a hexadecimal SHA-1 digest to the Base32 form used by WARC, 40 bits at a time."""
    groups = (
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in (1, 11, 21, 31)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    """Build response rows with their ``payload`` and revisit rows with their ``original`` page.

    Duplicates are aggregated before each shuffle, and only response payloads are shuffled.
    Payloads are deduplicated by SHA-256, because SHA-1 collisions exist on the web.
    """
    payload = coalesce("html", lit("")).cast("binary")
    page = struct(col("page_id").isNull().alias("unnumbered"), "page_id", "url")
    hashed = pages.select(page.alias("page"), payload.alias("payload"))
    hashed = hashed.withColumn("content", unhex(sha2("payload", 256)))
    payload_metadata = {"digest": F.sha1("payload"), "size": length("payload")}
    responses = (
        hashed.groupBy("content")
        .agg(F.min("page").alias("page"), first("payload").alias("payload"))
        .withColumns(payload_metadata | {"copy": lit(1)})
    )
    visits = (
        hashed.withColumns(payload_metadata)
        .groupBy("content", "page", *payload_metadata)
        .count()
    )
    # Materialize both sides so Spark can split the skewed join when many pages share a payload.
    visits = stage(visits, "visits")
    originals = stage(
        visits.groupBy("content")
        .agg(F.min("page").alias("original"), F.sum("count").alias("visits"))
        .filter(col("visits") > 1),
        "originals",
    )
    first_copy = when(col("page") == col("original"), 2).otherwise(1).cast("long")
    revisits = _explode_copies(
        visits.join(originals, "content").filter(first_copy <= col("count")), first_copy
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _explode_copies(
    df: DataFrame, first_copy: Column, chunk_size: int = 10_000
) -> DataFrame:
    """Emit a row per ``copy`` from ``first_copy`` to ``count``, in chunks to bound array size."""
    chunk_end = least(col("from") + chunk_size - 1, "count")
    chunks = df.withColumn(
        "from", explode(sequence(first_copy, "count", lit(chunk_size)))
    )
    return chunks.withColumn("copy", explode(sequence("from", chunk_end)))


def _serialize_record(warc_date: str) -> Column:
    """Serialize a capture to the bytes of a WARC record, omitting headers with a null value."""
    is_revisit = col("original").isNotNull()
    http_header = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        col("size").cast("string"),
        lit(RECORD_END.decode()),
    )
    payload = coalesce("payload", lit(b""))
    revisit_fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(col("original"), lit(1), warc_date),
        "WARC-Refers-To-Target-URI": _target_uri(col("original")),
        "WARC-Refers-To-Date": lit(warc_date),
    }
    fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(col("page"), col("copy"), warc_date),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": _target_uri(col("page")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_to_base32("digest")),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Page-ID": col("page.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(payload),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header)
    return concat(header.cast("binary"), payload, lit(RECORD_END))


def _record_id(page: Column, copy_number: Column, warc_date: str) -> Column:
    """Build a name-based UUID, so that a revisit can derive the id of its response record."""
    parts = (
        page.page_id.cast("string"),
        F.hex("content"),
        copy_number.cast("string"),
        page.url,
    )
    digest = md5(concat_ws(" ", lit(warc_date), *parts))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(page: Column) -> Column:
    """Return the page URL, percent-encoding whitespace that would break a header."""
    url = coalesce(page.url, lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(quote(character)))
    return url


def _read_archive_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        for header, block in read_archive(quote(uri, safe="/:@")):
            rows.append({"header": header, "payload": block.partition(RECORD_END)[2]})
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= PART_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
