"""Strictly parse, flatten and build columns of JSON documents.

The parsing functions read the ``payload`` column and take a schema as described in
``tallyloom.functions.json_values``.
"""

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    every,
    explode,
    expr,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_from_entries,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from tallyloom.functions import ColumnOrName, as_column, all_not_null
from tallyloom.functions.categories import first_failed_rule
from tallyloom.functions.json_values import as_number, cast_variant, try_parse
from tallyloom.operators.columns import with_pushdown_barrier, explode_with_position
from tallyloom.operators.ordering import (
    collect_in_order,
    collect_ordered_by_key,
    latest_n_per_key,
)
from tallyloom.session import create_constant_table, materialize, save_step
from tallyloom.sources.json_runs import SPLIT_MARKER_KEY, split_json_segments
from tallyloom.sources.pieces import (
    CHUNK_KEYS,
    preceding_chunks_window,
    split_large_documents,
)
from tallyloom.tasks.strict_json import parse_json_texts


def _parse_without_limits(text: Column, schema: str) -> Column:
    return_type = ArrayType(DataType.fromDDL(schema))
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def reread_json(texts: pa.Array) -> pa.Array:
        return parse_json_texts(texts, return_type.elementType, arrow_type)

    return reread_json(text)


def parse_documents(
    df: DataFrame, schema: str, text: ColumnOrName = "payload"
) -> DataFrame:
    """Add ``is_json`` and the parsed ``document``, which is null unless the text is JSON matching the schema.

    Spark's parser does not distinguish its own limits from malformed input. Only the values it rejects fall
    back to a Python parser, which has no length or depth limit and keeps the last value of a duplicate key.
    """
    spark_parsed = with_pushdown_barrier(df, "document", try_parse(text, schema))
    is_parsed = size("document") > 0
    fallback = _parse_without_limits(when(~is_parsed, as_column(text)), schema)
    parsed = with_pushdown_barrier(
        spark_parsed, "document", when(is_parsed, col("document")).otherwise(fallback)
    )
    return parsed.withColumns({"is_json": is_parsed, "document": get("document", 0)})


def _parse_segments(
    chunks: DataFrame, schema: str, within_members: bool = False
) -> DataFrame:
    """Like ``parse_documents``, but return one row per segment, with its element offset in ``_before``.

    A document that is not JSON matching the schema produces a single row.
    """
    segments = materialize(
        parse_documents(split_json_segments(chunks, within_members), schema).drop(
            "payload"
        )
    )
    sizes = segments.select(*CHUNK_KEYS, "is_json", size("document").alias("size"))
    offset = (
        zeroifnull(F.sum("size").over(preceding_chunks_window()))
        .cast("int")
        .alias("_before")
    )
    is_json = every("is_json").over(Window.partitionBy("_document")).alias("is_json")
    with_offsets = segments.drop("is_json").join(
        save_step(sizes.select(*CHUNK_KEYS, offset, is_json)), CHUNK_KEYS
    )
    validated = with_offsets.withColumn(
        "document", when(col("is_json"), col("document"))
    )
    return validated.where(isnotnull("document") | (col("_piece") < 0))


def explode_json_array(
    df: DataFrame, entry_schema: str, keep_problems: bool = False
) -> DataFrame:
    """Explode each payload's JSON array into one row per ``entry``, with a one-based ``entry_no``.

    A null payload is treated as an empty array. With ``keep_problems``, any other non-array payload produces
    one row with ``entry_no`` 0 and ``problem`` set to ``malformed`` or ``not_array``. Very large arrays are
    parsed in parallel, with the same result.
    """
    small_docs, chunks = split_large_documents(
        df.where(isnotnull("payload")), "payload", ","
    )
    schema = f"array<{entry_schema}>"
    arrays = (
        parse_documents(small_docs, schema)
        .drop("payload")
        .withColumn("_before", lit(0))
    )
    if chunks is not None:
        arrays = arrays.unionByName(_parse_segments(chunks, schema).drop(*CHUNK_KEYS))
    if keep_problems:
        problem = first_failed_rule(
            {"malformed": col("is_json"), "not_array": isnotnull("document")}
        )
        entries_or_placeholder = coalesce("document", array(lit(None)))
        exploded = explode_with_position(
            arrays.withColumn("problem", problem),
            entries_or_placeholder,
            "entry_no",
            "entry",
        )
        exploded = exploded.withColumn(
            "entry_no", when(isnull("problem"), col("entry_no")).otherwise(0)
        )
    else:
        exploded = explode_with_position(arrays, "document", "entry_no", "entry")
    return exploded.withColumn("entry_no", expr("entry_no + _before")).drop(
        "is_json", "document", "_before"
    )


def flatten_keyed_json(
    df: DataFrame, array_field: str, entry_schema: str, required: str
) -> DataFrame:
    """Flatten payloads shaped like ``{key: {array_field: [entry, ...]}}`` into one row per entry.

    Only entries with a non-null ``required`` field are kept. Adds ``key``, ``entry``, ``entry_no`` (one-based,
    after filtering) and ``total``, the number of entries kept for the key. Very large objects are parsed in
    parallel.
    """
    small_docs, chunks = split_large_documents(df, "payload", ",")
    schema = f"map<string, struct<{array_field}: array<{entry_schema}>>>"
    columns = *small_docs.drop("payload").columns, explode("document").alias(
        "key", "_record"
    )
    records = parse_documents(small_docs, schema).select(*columns)
    if chunks is not None:
        segment_records = _parse_segments(chunks, schema).select(*CHUNK_KEYS, *columns)
        records = records.union(
            latest_n_per_key(segment_records, ["key", "_document"], ["_piece"]).drop(
                *CHUNK_KEYS
            )
        )
    valid_entries = F.filter(
        f"_record.{array_field}", lambda entry: isnotnull(entry[required])
    )
    records = records.withColumn("_kept", valid_entries).withColumn(
        "total", size("_kept")
    )
    return explode_with_position(records, "_kept", "entry_no", "entry").drop(
        "_record", "_kept"
    )


def _resolve_section_names(fragments: DataFrame, names: Sequence[str]) -> DataFrame:
    """Map each segment's member ``_name`` to its ``_section``, for documents that contain every section.

    A fragment after a split point continues the most recent unclosed member. If a section is duplicated, the
    last occurrence is used.
    """
    is_continuation = col("_name") == SPLIT_MARKER_KEY
    is_open = map_contains_key("_members", SPLIT_MARKER_KEY)
    candidates = fragments.where(col("_name").isin(SPLIT_MARKER_KEY, *names) | is_open)
    document_window = Window.partitionBy("_document")
    start = struct("_piece", "_name")
    preceding_window = document_window.orderBy("_piece").rangeBetween(
        Window.unboundedPreceding, -1
    )
    last_open_start = F.max(when(col("is_open") & ~is_continuation, start)).over(
        preceding_window
    )
    return (
        candidates.select(
            *CHUNK_KEYS,
            "_name",
            is_open.alias("is_open"),
            isnotnull("_members").alias("is_object"),
        )
        .withColumn("start", when(is_continuation, last_open_start).otherwise(start))
        .withColumn("_section", col("start._name"))
        .withColumn(
            "last_start",
            F.max("start").over(Window.partitionBy("_document", "_section")),
        )
        .where(expr("start = last_start AND is_object") & col("_section").isin(*names))
        .withColumn("sections", size(collect_set("_section").over(document_window)))
        .where(col("sections") == len(names))
        .select(*CHUNK_KEYS, "_name", "_section")
    )


def _parse_section_segments(
    chunks: DataFrame, sections: Mapping[str, str]
) -> DataFrame:
    """Return one row per segment with a map per section, keeping only the last occurrence of each key."""
    other_columns = chunks.drop("payload", *CHUNK_KEYS).columns
    segments = _parse_segments(
        chunks, "map<string, map<string, variant>>", within_members=True
    )
    fragments = segments.select(
        *other_columns, *CHUNK_KEYS, explode("document").alias("_name", "_members")
    )
    members = (
        fragments.join(
            save_step(_resolve_section_names(fragments, list(sections))),
            [*CHUNK_KEYS, "_name"],
        )
        .select(
            *other_columns,
            *CHUNK_KEYS,
            "_section",
            explode("_members").alias("_key", "_value"),
        )
        .where(col("_key") != SPLIT_MARKER_KEY)
    )

    def collect_section(name: str) -> Column:
        entry = when(
            col("_section") == name,
            struct("_key", cast_variant("_value", sections[name])),
        )
        return map_from_entries(collect_list(entry)).alias(name)

    by_segment = latest_n_per_key(
        members, ["_key", "_section", "_document"], ["_piece"]
    ).groupBy(*CHUNK_KEYS)
    return by_segment.agg(
        *(first(name).alias(name) for name in other_columns),
        *map(collect_section, sections),
    ).drop(*CHUNK_KEYS)


def parse_sectioned_json(df: DataFrame, sections: Mapping[str, str]) -> DataFrame:
    """Parse payloads shaped like ``{section: {key: value}}`` into one map column per section.

    ``sections`` maps each section name to the schema of its values. A payload is dropped unless every section
    is present as an object. A very large payload is split, even within a section, and parsed in parallel. It
    produces several rows, with each key appearing in exactly one of them.
    """
    small_docs, chunks = split_large_documents(df, "payload", ",")
    fields = ", ".join(
        f"{name}: map<string, {schema}>" for name, schema in sections.items()
    )
    parsed = parse_documents(small_docs, f"struct<{fields}>").select(
        *small_docs.drop("payload").columns, "document.*"
    )
    complete = parsed.where(all_not_null(sections))
    return (
        complete
        if chunks is None
        else complete.unionByName(_parse_section_segments(chunks, sections))
    )


def parse_versioned_json(
    df: DataFrame, members: Mapping[str, str], version: int
) -> DataFrame:
    """Add the ``document`` parsed with the schemas in ``members``, and a ``problem`` if it fails validation.

    The problem is ``malformed`` if the payload is not an object, or ``wrong_version`` on a version mismatch.
    """
    fields = ", ".join(
        f"{name}: {schema}"
        for name, schema in {"version": "variant", **members}.items()
    )
    rules = {
        "malformed": isnotnull("document"),
        "wrong_version": as_number("document.version") == version,
    }
    return parse_documents(df, f"struct<{fields}>").withColumn(
        "problem", first_failed_rule(rules)
    )


def build_nested_json(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    header_fields: Mapping[str, str],
    array_field: str,
    record: Column,
) -> DataFrame:
    """Build one JSON ``document`` per key with ``header_fields``, ``total`` and the ordered records in ``array_field``.

    Each document is a single value, so only use this when the rows per key are bounded, e.g. by a quota.
    """
    members = [col(column).alias(name) for name, column in header_fields.items()]
    return (
        collect_ordered_by_key(df, keys, order, record, array_field)
        .withColumn("total", size(array_field))
        .select(
            *keys,
            "total",
            to_json(struct(*members, "total", array_field)).alias("document"),
        )
    )


def _to_json_with_nulls(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "false"})


def _build_sorted_lines(
    overview: DataFrame, sections: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a ``line`` per row and per section delimiter, range-partitioned and sorted, with its position in ``place``.

    The caller must add commas between lines of the same ``part``.
    """
    openings = [f",{json.dumps(name, ensure_ascii=False)}:[" for name in sections]
    closings = ["", *("]" for _ in sections)]
    delimiters = ['{"overview":', *map(str.__add__, closings, [*openings, "}"])]
    delimiter_rows = ((2 * index, line) for index, line in enumerate(delimiters))
    lines = create_constant_table(
        overview.sparkSession, delimiter_rows, "part int, line string"
    )
    for index, section_df in enumerate([overview, *sections.values()]):
        section_lines = section_df.select(
            lit(2 * index + 1), _to_json_with_nulls(struct("*")), struct("*")
        )
        lines = lines.unionByName(
            section_lines.toDF("part", "line", f"row_{index}"), allowMissingColumns=True
        )
    sorted_lines = lines.orderBy(*lines.drop("line").columns)
    return sorted_lines.select(
        "part", "line", monotonically_increasing_id().alias("place")
    )


def build_metrics_bundle(
    overview: DataFrame, sections: Mapping[str, DataFrame]
) -> DataFrame:
    """Build one JSON ``document`` with the single row of ``overview`` and an array of sorted rows per section.

    Each task sorts and concatenates its own range of rows, so only those partial strings need merging. The
    document is a single value. If it might not fit in a task's memory, use ``build_bundle_lines`` instead.
    """

    def concat_lines(separator: str) -> tuple[Column, Column]:
        text = array_join(collect_in_order("line", "place"), separator)
        return text.alias("line"), F.min("place").alias("place")

    lines = _build_sorted_lines(overview, sections).withColumn(
        "task", spark_partition_id()
    )
    parts = (
        lines.groupBy("part", "task")
        .agg(*concat_lines(","))
        .groupBy("part")
        .agg(*concat_lines(","))
    )
    return parts.agg(*concat_lines("")).select(col("line").alias("document"))


def build_bundle_lines(
    overview: DataFrame, sections: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the ``build_metrics_bundle`` document as one ``line`` per row, ordered across partitions.

    The lines are sorted and written in parallel, so a section may have any number of rows. Concatenating the
    part files, as ``StoredTable.replace_with_file`` does, produces the full document.
    """
    lines = materialize(_build_sorted_lines(overview, sections))
    first_positions = [
        position for _, position in lines.groupBy("part").min("place").collect()
    ]
    return lines.select(
        concat_ws("", when(~col("place").isin(first_positions), ","), "line").alias(
            "line"
        )
    )
