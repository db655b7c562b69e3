"""Locate and read a job's input tables.

A job takes one or more input folders and reads each table from the first folder that contains it. To chain
two jobs, list the upstream job's output folder before the landing folder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    unix_micros,
    when,
    xxhash64,
)

from tallyloom.functions.text import null_to_empty, extract_first_match
from tallyloom.functions.times import from_micros
from tallyloom.operators.skew import spread
from tallyloom.session import materialize, save_step
from tallyloom.sources import files
from tallyloom.sources.csv_files import scan_csv
from tallyloom.sources.pieces import (
    CHUNK_KEYS,
    read_file_chunks,
    get_split_threshold_bytes,
)
from tallyloom.sources.schemas import (
    CSV_HEADERS,
    CSV_LINE_NUMBER_COLUMNS,
    OPTIONAL_CSV_COLUMNS,
    SCHEMAS,
)
from tallyloom.sources.stored import StoredTable

Folders = str | Sequence[str]

CANONICAL_INTEGER_PATTERN = "(0|[1-9][0-9]{0,17})"


def to_folder_list(folders: Folders) -> list[str]:
    """Normalize one or more folders to a list of strings."""
    return (
        [str(folder) for folder in folders]
        if isinstance(folders, list | tuple)
        else [str(folders)]
    )


def _read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read and materialize a CSV table, so repeated scans do not reparse it and malformed values fail fast."""
    headers = CSV_HEADERS.get(name)
    optional_columns = OPTIONAL_CSV_COLUMNS.get(name, ())
    return materialize(
        scan_csv(
            spark,
            path,
            SCHEMAS[name],
            headers,
            optional_columns,
            CSV_LINE_NUMBER_COLUMNS.get(name),
        )
    )


def read_table(
    spark: SparkSession, folders: Folders, name: str, require: Sequence[str] = ()
) -> DataFrame:
    """Read ``name.parquet``, ``name.csv`` or the stored table ``name`` with its declared schema.

    Parquet and CSV inputs can be a single file or a folder of files. A column missing from a Parquet input is
    read as null, unless it is listed in ``require``, in which case an error is raised.
    """
    for folder in to_folder_list(folders):
        if files.exists(spark, path := f"{folder}/{name}.parquet"):
            if require and (
                missing := set(require) - set(spark.read.parquet(path).columns)
            ):
                raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
            return spark.read.schema(SCHEMAS[name]).parquet(path)
        if files.exists(spark, path := f"{folder}/{name}.csv"):
            return _read_csv(spark, path, name)
        if (stored_table := StoredTable(spark, folder, name)).exists():
            return stored_table.read()
    raise FileNotFoundError(f"No table {name} in {', '.join(to_folder_list(folders))}")


def read_requests(
    spark: SparkSession,
    folders: Folders,
    log_name: str,
    *kinds: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Read requests of the given kinds from a request log, dropping duplicate deliveries.

    Pass the ``columns`` needed besides ``request_id`` to prune the rest from the scan and the shuffle.
    """
    requests = read_table(spark, folders, log_name).filter(
        col("request_kind").isin(*kinds)
    )
    return (requests.select("request_id", *columns) if columns else requests).distinct()


def read_saved_files(
    spark: SparkSession, folders: Folders, kind: str, in_pieces: bool = False
) -> DataFrame:
    """Read saved documents of one kind as ``file_id``, ``site_id``, ``saved_at``, ``payload`` and ``save_no``.

    Documents come from files in a subfolder named after the kind, falling back to rows of ``stored_files``.
    ``file_id`` is unique, and a site's latest file has the highest ``save_no``. Callers that can parse chunked
    documents can set ``in_pieces`` to split very large files, so that no single task reads one in full.
    """
    for folder in to_folder_list(folders):
        if files.is_folder(spark, path := f"{folder}/{kind}"):
            return read_documents(
                spark, path, "csv" if kind.endswith("csv") else "json", in_pieces
            )
    saved_files = read_table(spark, folders, "stored_files").filter(
        col("file_kind") == kind
    )
    return (
        spread(saved_files, "file_id")
        .drop("file_kind")
        .withColumn("save_no", col("file_id"))
    )


def _derive_id_from_name(name: Column, suffix: str = "") -> Column:
    """Parse the name before the suffix as an integer id, falling back to a hash above the range of such ids."""
    hashed_id = shiftrightunsigned(xxhash64(name), 2) + 2**62
    return coalesce(
        extract_first_match(name, rf"\A{CANONICAL_INTEGER_PATTERN}\Q{suffix}\E\z").cast(
            "bigint"
        ),
        hashed_id,
    )


def _chunk_large_files(contents: DataFrame, folder: str, separator: str) -> DataFrame:
    """Split each file above the size threshold into one row per chunk of its ``content``."""
    is_large = col("length") > get_split_threshold_bytes(contents)
    file_size = col("_metadata.file_size")
    large_files = (
        contents.filter(is_large)
        .drop("content")
        .withColumn("_document", xxhash64("uri"))
    )
    if large_files.isEmpty():
        return contents
    lines = contents.sparkSession.read.text(
        folder, lineSep=separator, recursiveFileLookup=True
    )
    chunks = save_step(
        read_file_chunks(
            lines.filter(file_size > get_split_threshold_bytes(contents)), separator
        )
    )
    read_lengths = (
        chunks.groupBy("_document")
        .agg(F.sum(length("text")).alias("read"))
        .join(large_files, "_document")
    )
    trailing_separators = read_lengths.filter("read < length").select(
        "_document", 2 * col("length"), lit(separator.encode())
    )
    chunked_files = (
        chunks.union(save_step(trailing_separators))
        .withColumnRenamed("text", "content")
        .join(large_files, "_document")
    )
    return contents.filter(~is_large).unionByName(
        chunked_files, allowMissingColumns=True
    )


def read_documents(
    spark: SparkSession, folder: str, extension: str = "json", in_pieces: bool = False
) -> DataFrame:
    """Read each file in ``folder`` or in ``folder/<site>`` as one saved document.

    ``file_id`` is derived from the file's relative path and ``site_id`` from the site folder's name. A file
    outside any site folder is treated as its own site. ``save_no`` orders files with numeric names by that
    number, and other files by modification time.
    """
    raw_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    contents = raw_files.select(
        col("_metadata.file_path").alias("uri"), "modificationTime", "length", "content"
    )
    depth = files.uri(spark, folder).split(":", 1)[1].strip("/").count("/") + 1
    relative_path = extract_first_match("uri", rf"\A[^:]+:/+(?:[^/]+/){{{depth}}}(.+)")
    # The scan skips zero-byte files, but an empty document is an error that must be reported.
    empty_files = (
        files.list_input_files(raw_files)
        .select(relative_path.alias("name"))
        .subtract(contents.select(relative_path))
    )
    if in_pieces:
        contents = _chunk_large_files(
            contents, folder, "," if extension == "json" else "\n"
        )
    documents = contents.withColumn("name", relative_path).unionByName(
        empty_files, allowMissingColumns=True
    )

    site = extract_first_match("name", "^([^/]+)/")
    modified_micros = unix_micros("modificationTime")
    file_id = _derive_id_from_name(col("name"), f".{extension}")
    file_number = extract_first_match("name", r"(?:^|/)([0-9]+)(?:\.[^/]*)?$").try_cast(
        "bigint"
    )
    return documents.select(
        file_id.alias("file_id"),
        when(site.isNull(), file_id)
        .otherwise(_derive_id_from_name(site))
        .alias("site_id"),
        from_micros(modified_micros).alias("saved_at"),
        null_to_empty(make_valid_utf8(col("content").cast("string"))).alias("payload"),
        coalesce(file_number, modified_micros, lit(0)).alias("save_no"),
        *(column for column in CHUNK_KEYS if column in documents.columns),
    )
