"""Read and write WARC 1.1 archives stored as seekable Zstandard bundles.

An archive is a directory. The files in ``bundles`` store records in independently compressed frames, and each
ends with a seek table. ``index`` is a Parquet table mapping each record id to a bundle, a frame and an offset
within that frame, so reading a record decompresses only one frame.

Only bundles referenced by the index belong to the archive. Spark commits the index, so orphaned files from
failed tasks are never read. Executors access the directory through PyArrow, on a shared mount, HDFS, S3 or GCS.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.functions import ColumnOrName
from tallyloom.functions import ColumnOrName
from tallyloom.functions.text import null_to_empty
from tallyloom.llm.joins import salted_lookup_join, get_shuffle_partitions
from tallyloom.llm.tasks.warc_files import (
    INDEX_SCHEMA,
    RECORD_SCHEMA,
    read_indexed_records,
    write_bundles,
)
from tallyloom.operators.skew import fits_broadcast
from tallyloom.session import save_step
from tallyloom.sources import files

FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 1024 * 1024 * 1024
RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PLACEHOLDER_URL = "about:blank"


def sha1_base32(content: ColumnOrName) -> Column:
    """Return the SHA-1 digest of ``content`` in uppercase base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        )
        return concat(*(lpad(chunk, 8, "0") for chunk in chunks))

    encoded = transform(array(sha1(content)), hex_to_base32)[0]
    return translate(
        encoded, (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    )


def _build_captures(pages: DataFrame) -> DataFrame:
    """Derive each page's ``payload``, ``content`` hash, header-safe ``url`` and ``record_id``."""
    url = coalesce(nullif("url", lit("")), lit(PLACEHOLDER_URL))
    for character in "\t\n\r ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    captures = pages.select(
        col("page_id").cast("bigint"),
        url.alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    return captures.withColumns(
        {"record_id": _uuid_urn("content", "url", "page_id"), "size": length("payload")}
    )


def _uuid_urn(*parts: ColumnOrName) -> Column:
    digest = sha2(concat_ws(" ", *parts), 256)
    return regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _with_unique_record_ids(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign unique record ids to duplicate rows and return the captures with and without payloads.

    Duplicates differ only by position, so they are materialized to shared storage to keep their new ids stable.
    """
    metadata = save_step(captures.drop("payload"))
    duplicate_ids = save_step(
        metadata.groupBy("record_id").count().where("count > 1").select("record_id")
    )
    if duplicate_ids.isEmpty():
        return captures, metadata
    duplicate_ids = (
        broadcast(duplicate_ids) if fits_broadcast(duplicate_ids) else duplicate_ids
    )
    duplicates = captures.join(duplicate_ids, "record_id", "left_semi")
    duplicates = save_step(
        duplicates.withColumn(
            "record_id", _uuid_urn("record_id", monotonically_increasing_id())
        )
    )
    unique_captures, unique_metadata = (
        df.join(duplicate_ids, "record_id", "left_anti") for df in (captures, metadata)
    )
    return unique_captures.union(duplicates), unique_metadata.union(
        duplicates.drop("payload")
    )


def _find_revisits(metadata: DataFrame) -> DataFrame:
    """Return ``original_id`` and ``original_url`` for each ``record_id`` that duplicates an earlier payload."""
    first_capture = F.min(struct(isnull("page_id"), "page_id", "record_id", "url"))
    originals = save_step(
        metadata.groupBy("content")
        .agg(first_capture.alias("first"), count("*").alias("pages"))
        .where(col("pages") > 1)
        .select(
            "content",
            col("first.record_id").alias("original_id"),
            col("first.url").alias("original_url"),
        )
    )
    matched = salted_lookup_join(
        metadata.select("content", "record_id"), originals, "content", ["record_id"]
    )
    return save_step(
        matched.where(col("record_id") != col("original_id")).drop("content").distinct()
    )


def _serialize_record(header_fields: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes, omitting null header fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in header_fields.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    return concat(header, lit(b"\r\n\r\n"), block, lit(b"\r\n\r\n"))


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
    level: int = 3,
) -> None:
    """Write a new archive with one record per ``page_id``, ``url`` and ``html`` row. ``date`` defaults to now.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisits. Duplicates are found by grouping on hashes, not payloads.

    Null html becomes an empty payload, and a record larger than a frame gets its own frame. A null or empty
    URL is written as ``about:blank``, and ASCII whitespace in URLs is percent-encoded. Null ids sort last, and
    ties are broken by record id. Duplicate rows each get a unique record id. Other columns are ignored, and
    empty input produces an empty index and no bundles.
    """
    captures, metadata = _with_unique_record_ids(_build_captures(pages))
    revisits = _find_revisits(metadata.where(col("size") >= min_revisit_bytes))
    with_originals = captures.join(
        broadcast(revisits) if fits_broadcast(revisits) else revisits,
        "record_id",
        "left",
    )
    is_revisit = isnotnull("original_id")
    http_header = format_string(HTTP_HEADER_TEMPLATE, length("payload")).cast("binary")
    with_blocks = with_originals.withColumn(
        "block", when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    )
    header_fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(
            f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original_id"),
        "WARC-Refers-To-Target-URI": col("original_url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_base32("payload")),
        "WARC-Block-Digest": concat(lit("sha1:"), sha1_base32("block")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("block"),
    }
    bundles_uri = files.uri(pages.sparkSession, f"{folder}/bundles")
    write_partition = partial(
        write_bundles,
        folder=bundles_uri,
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
        level=level,
    )
    records = with_blocks.select(
        "record_id", _serialize_record(header_fields, col("block")).alias("record")
    )
    records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that maps each ``record_id`` to its ``bundle``, ``frame``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those whose ``record_id`` is in ``record_ids``, skipping unneeded frames.

    The output columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``original_id`` (for
    revisits) and ``payload`` (for responses). Reads are range-partitioned by bundle and frame, so multiple tasks
    can read one large bundle. A corrupt frame or payload raises an error.
    """
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(
            record_ids.select("record_id").distinct(), "record_id", "left_semi"
        )
    read_partition = partial(
        read_indexed_records, folder=files.uri(spark, f"{folder}/bundles")
    )
    return (
        index.drop("record_id")
        .repartitionByRange(get_shuffle_partitions(index), "bundle", "frame")
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
        .withColumn("page_id", col("page_id").cast("bigint"))
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original response and add that page's id as ``refers_to``."""
    records = save_step(records)
    original_ids = (
        records.select(col("original_id").alias("record_id")).dropna().distinct()
    )
    originals = save_step(
        records.join(original_ids, "record_id", "left_semi")
        .dropDuplicates(["record_id"])
        .select("record_id", "page_id", *columns)
        .toDF("original_id", "refers_to", *columns)
    )
    is_revisit = col("record_type") == REVISIT
    revisits = salted_lookup_join(
        records.where(is_revisit).drop(*columns),
        originals,
        "original_id",
        ["record_id"],
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)
