"""Read CSV from files with headers and from string columns.

A line break inside quotes does not end a record, and a task that starts mid-file cannot tell whether it is
inside quotes. Files with quoted line breaks, and very large strings, are therefore read in chunks, using a
prefix scan of the quote state.
"""

import re
from collections.abc import Collection, Mapping
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    expr,
    from_csv,
    last,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    repeat,
    replace,
    size,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from tallyloom.functions.text import extract_all_matches, empty_to_null, strip
from tallyloom.operators.columns import with_pushdown_barrier
from tallyloom.operators.ordering import running_total
from tallyloom.session import save_step
from tallyloom.sources.pieces import (
    CHUNK_KEYS,
    preceding_chunks_window,
    read_file_chunks,
    split_large_documents,
    realign_chunks,
)

# A quoted value can only open at the start of a field, and ends at the next quote that is not doubled.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_STRAY_QUOTE_PATTERN = r'(?<=[^,\r\n])"'
_ENDS_UNQUOTED_PATTERN = rf'\A(?:[^"]++|{_STRAY_QUOTE_PATTERN}|{_QUOTED_PATTERN}")*+\z'
# A record ends at the next unquoted line ending. In files, a lone carriage return also counts as one.
_FILE_RECORD_PATTERN = rf'((?:[^"\r\n]++|{_STRAY_QUOTE_PATTERN}|{_QUOTED_PATTERN}"?)++)'
_RECORD_PATTERN = (
    rf'((?:[^"\r\n]++|{_STRAY_QUOTE_PATTERN}|{_QUOTED_PATTERN}"?|\r(?!\n))++)'
)
_UP_TO_LINE_END_PATTERN = (
    rf'\A(?:[^"\n]++|{_STRAY_QUOTE_PATTERN}|{_QUOTED_PATTERN}")*+\n'
)
_FIELD_PATTERN = r'((?:"[^"]*+"|[^,])*+),'
# If more than this many files need chunked reading, all files are read in chunks.
MAX_NAMED_FILES = 10_000
POSITION_COLUMNS = ("_file", "_split", "_place")


def _normalize_header(header: str) -> str:
    return re.sub(r"[\W_]", "", header).lower()


def _align_chunks_to_records(chunks: DataFrame, text: str) -> DataFrame:
    """Realign chunks to record boundaries by splitting each after its first unquoted line ending.

    A chunk with an odd number of quotes toggles the quote state, and other chunks preserve it. Only a chunk
    with stray quotes can end in the same state regardless of its initial state, which resets the state.
    """
    quote_prefixed = concat(lit('"'), text)
    ends_in_quotes = (
        ~chunk_text.rlike(_ENDS_UNQUOTED_PATTERN)
        for chunk_text in (col(text), quote_prefixed)
    )
    summaries = chunks.select(*CHUNK_KEYS, *ends_in_quotes).toDF(
        *CHUNK_KEYS, "opens", "stays_open"
    )
    toggle_count = zeroifnull(
        F.sum(expr("int(opens AND NOT stays_open)")).over(preceding_chunks_window())
    )
    reset_state = when(
        col("opens") == col("stays_open"), col("opens").cast("int") + col("flips")
    )
    quote_state = (
        zeroifnull(last(reset_state, ignorenulls=True).over(preceding_chunks_window()))
        + col("flips")
    ) % 2
    states = save_step(
        summaries.withColumn("flips", toggle_count).select(
            *CHUNK_KEYS, quote_state.cast("int").alias("_open")
        )
    )
    head = regexp_extract(
        concat(repeat(lit('"'), "_open"), text), _UP_TO_LINE_END_PATTERN, 0
    )
    split_offset = octet_length(empty_to_null(head)) - col("_open")
    return realign_chunks(
        chunks,
        text,
        chunks.join(states, CHUNK_KEYS).select(*CHUNK_KEYS, split_offset.alias("_cut")),
    )


def _explode_records(chunks: DataFrame, text: str, record_pattern: str) -> DataFrame:
    """Explode the chunk text into one row per ``_record``, with a zero-based ``record_no``."""
    segments = save_step(
        _align_chunks_to_records(chunks, text).withColumn(
            text, extract_all_matches(text, record_pattern)
        )
    )
    sizes = segments.select(*CHUNK_KEYS, size(text).alias("size"))
    offsets = sizes.select(
        *CHUNK_KEYS,
        zeroifnull(F.sum("size").over(preceding_chunks_window())).alias("_before"),
    )
    records = segments.join(save_step(offsets), CHUNK_KEYS).select(
        "*", posexplode(text).alias("record_no", "_record")
    )
    return records.withColumn("record_no", expr("record_no + _before")).drop(
        text, "_before"
    )


def _scan_in_chunks(lines: DataFrame, names: list[str]) -> DataFrame:
    """Return ``POSITION_COLUMNS`` and ``_record`` for each CSV row in a text scan. Headers must match ``names``."""
    chunks = save_step(
        read_file_chunks(lines, "\n").withColumn(
            "text", make_valid_utf8(col("text").cast("string"))
        )
    )
    paths = lines.filter("_metadata.file_block_start = 0").select(
        col("_metadata.file_path").alias("_file")
    )
    paths = save_step(paths.distinct().withColumn("_document", xxhash64("_file")))
    records = _explode_records(chunks, "text", _FILE_RECORD_PATTERN).join(
        paths, "_document"
    )
    # Spark may keep a byte order mark in a column name, and appends a number to empty or duplicate names.
    header_matches = zip_with(
        _fields("_record"),
        lit(names),
        lambda actual, expected: lower(expected).contains(lower(actual)),
    )
    is_mismatch = (size(_fields("_record")) != len(names)) | array_contains(
        header_matches, False
    )
    if (
        mismatch := records.filter("record_no = 0")
        .filter(is_mismatch)
        .select("_file")
        .first()
    ):
        raise ValueError(f"{mismatch[0]} does not have the header {', '.join(names)}")
    return records.filter("record_no > 0").selectExpr(
        "_file", "_piece AS _split", "record_no AS _place", "_record"
    )


def _scan_with_positions(
    spark: SparkSession, path: str, infer_types: bool
) -> DataFrame:
    """Read all rows with their ``POSITION_COLUMNS``. Files with quoted line breaks are read in chunks."""
    reader = spark.read.options(header=True, escape='"', enforceSchema=False)
    file_path = col("_metadata.file_path")
    multiline_files = (
        spark.read.text(path)
        .filter(~col("value").rlike(_ENDS_UNQUOTED_PATTERN))
        .select(file_path)
        .distinct()
    )
    multiline_paths = [name for (name,) in multiline_files.take(MAX_NAMED_FILES + 1)]
    is_multiline = (
        file_path.isin(multiline_paths)
        if len(multiline_paths) <= MAX_NAMED_FILES
        else lit(True)
    )
    position_exprs = dict(
        zip(
            POSITION_COLUMNS,
            [
                file_path,
                col("_metadata.file_block_start"),
                monotonically_increasing_id(),
            ],
        )
    )
    if not multiline_paths:
        return reader.csv(path, inferSchema=infer_types).withColumns(position_exprs)
    schema = reader.csv(path, multiLine=True).schema
    lines = spark.read.text(path, lineSep="\n")
    records = _scan_in_chunks(
        lines if infer_types else lines.filter(is_multiline), schema.names
    )
    if infer_types:
        records_rdd = records.select("_record").rdd.map(itemgetter(0))
        return spark.read.csv(records_rdd, escape='"', inferSchema=True).toDF(
            *schema.names
        )
    multiline_df = with_pushdown_barrier(
        records, "cells", from_csv("_record", schema.toDDL(), {"escape": '"'})
    )
    single_line_df = (
        reader.csv(path, schema, multiLine=False)
        .filter(~is_multiline)
        .withColumns(position_exprs)
    )
    return single_line_df.union(multiline_df.select("cells.*", *POSITION_COLUMNS))


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    headers: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    line_number: str | None = None,
) -> DataFrame:
    """Read CSV files with headers into the given schema, or infer the types if no schema is given.

    Headers are matched by name, ignoring case and punctuation, so ``TotalCharges`` maps to
    ``total_charges``; ``headers`` maps columns to headers that differ in other ways. A missing column is an
    error unless it is ``optional`` or is the ``line_number`` column, which is then generated by numbering rows
    by file name and position in the file. Empty cells become null, and a cell that cannot be cast is an error.
    """
    raw = _scan_with_positions(spark, path, infer_types=schema is None)
    if schema is None:
        return raw.drop(*POSITION_COLUMNS)
    header_lookup = {
        _normalize_header(header): header
        for header in raw.drop(*POSITION_COLUMNS).columns
    }
    if line_number and _normalize_header(line_number) not in header_lookup:
        raw = running_total(
            raw, line_number, order="_place", blocks=[col("_file"), col("_split")]
        )
        header_lookup[_normalize_header(line_number)] = line_number
    columns = []
    for field in StructType.fromDDL(schema):
        header = header_lookup.get(_normalize_header(field.name)) or header_lookup.get(
            _normalize_header((headers or {}).get(field.name, ""))
        )
        if header is None and field.name not in optional:
            raise ValueError(f"{path} has no column {field.name}")
        cell = col(f"`{header}`").cast("string") if header else lit(None).cast("string")
        typed = (
            cell
            if field.dataType.typeName() == "string"
            else empty_to_null(strip(cell)).cast(field.dataType)
        )
        columns.append(typed.alias(field.name))
    return raw.select(*columns)


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unescaped).otherwise(field)
    )


def _fields(record_column: str) -> Column:
    return transform(
        extract_all_matches(concat(record_column, lit(",")), _FIELD_PATTERN), _unquote
    )


def parse_csv_records(df: DataFrame, text: str) -> DataFrame:
    """Explode a column of CSV text into one row per record, skipping the header.

    Adds a one-based ``record_no`` and a ``fields`` array in which empty fields are null. Quoted fields may
    contain commas, line breaks and doubled quotes. Empty lines are skipped. Very large values are parsed in
    parallel.
    """
    small_docs, chunks = split_large_documents(df, text, "\n")
    other_columns = small_docs.drop(text).columns
    records = small_docs.select(
        *other_columns,
        posexplode(extract_all_matches(text, _RECORD_PATTERN)).alias(
            "record_no", "_record"
        ),
    )
    if chunks is not None:
        chunk_records = _explode_records(chunks, text, _RECORD_PATTERN).withColumn(
            "record_no", expr("int(record_no)")
        )
        records = records.unionByName(chunk_records.drop(*CHUNK_KEYS))
    return records.filter("record_no > 0").select(
        *other_columns, "record_no", _fields("_record").alias("fields")
    )
