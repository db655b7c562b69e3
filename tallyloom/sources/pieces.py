"""Split very large documents into chunks so that a single document can be parsed in parallel.

A document is first split before separators, without regard to its syntax. A chunk alone cannot tell whether it
starts inside quotes or brackets, but its effect on either state can be summarized. A prefix scan over these
summaries, one small row per chunk, gives each chunk's actual initial state and hence its first record boundary.
Splitting again at those boundaries produces segments of complete records.

A chunk is a row with a ``_document`` ID and a ``_piece`` index that increases through the document.
"""

from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    first,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.functions.text import extract_all_matches
from tallyloom.operators.columns import stack
from tallyloom.operators.ordering import collect_in_order
from tallyloom.session import (
    CHUNK_BYTES_CONF,
    get_limit,
    save_step,
    get_shuffle_partitions,
)
from tallyloom.tasks.pieces import concat_lines_into_chunks

CHUNK_KEYS = ["_document", "_piece"]
# Documents that fit in this many chunks are not worth splitting.
SMALL_CHUNK_COUNT = 8


def get_split_threshold_bytes(df: DataFrame) -> int:
    """Return the size in bytes above which a document is split."""
    return SMALL_CHUNK_COUNT * get_limit(df, CHUNK_BYTES_CONF)


def preceding_chunks_window() -> WindowSpec:
    """Return a window over the preceding chunks of the same document. Use it on summaries, never on chunk text."""
    return (
        Window.partitionBy("_document")
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def read_file_chunks(lines: DataFrame, separator: str) -> DataFrame:
    """Read a scan's files as chunks with a binary ``text`` column, omitting each file's trailing separator.

    ``lines`` is a text scan that uses ``separator`` as its line separator. ``_document`` is a hash of the file path.
    """
    columns = (
        xxhash64("_metadata.file_path"),
        "_metadata.file_block_start",
        col("value").cast("binary"),
    )
    return (
        lines.select(*columns)
        .toDF("_document", "split", "line")
        .mapInArrow(
            partial(
                concat_lines_into_chunks,
                separator=separator.encode(),
                size=get_limit(lines, CHUNK_BYTES_CONF),
            ),
            "_document bigint, _piece bigint, text binary",
        )
    )


def split_large_documents(
    df: DataFrame, text_column: str, separator: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows small enough for one task to parse, and the chunks of the remaining rows, if any.

    Rows that are already chunks are passed through unchanged.
    """
    if "_piece" in df.columns:
        return df.filter(isnull("_piece")).drop(*CHUNK_KEYS), df.filter(
            isnotnull("_piece")
        )
    is_large = zeroifnull(octet_length(text_column)) > get_split_threshold_bytes(df)
    if df.filter(is_large).isEmpty():
        return df, None
    unaligned_chunks = extract_all_matches(
        text_column, rf"(?s)(.{{1,{get_limit(df, CHUNK_BYTES_CONF)}}}+[^{separator}]*+)"
    )
    large_docs = df.filter(is_large).withColumn(
        "_document", monotonically_increasing_id()
    )
    chunks = large_docs.select(
        *large_docs.drop(text_column).columns,
        posexplode(unaligned_chunks).alias("_piece", text_column),
    )
    return df.filter(~is_large), save_step(
        save_step(chunks).repartition(get_shuffle_partitions(df), *CHUNK_KEYS)
    )


def realign_chunks(chunks: DataFrame, text_column: str, cuts: DataFrame) -> DataFrame:
    """Split each chunk at byte offset ``_cut``, if not null, and merge the text between split points into segments.

    A segment is identified by the ``_piece`` it starts in, or by -1 if it is the first in its document.
    """
    split_chunk_index = when(isnotnull("_cut"), col("_piece"))
    previous_segment = coalesce(
        F.max(split_chunk_index).over(preceding_chunks_window()), lit(-1)
    )
    boundaries = save_step(
        cuts.select(*CHUNK_KEYS, "_cut", previous_segment.alias("_before"))
    )
    chunk_bytes = col(text_column).cast("binary")
    other_columns = chunks.drop(text_column, *CHUNK_KEYS).columns
    fragments = [
        {
            "_run": col("_before"),
            text_column: coalesce(substr(chunk_bytes, lit(1), "_cut"), chunk_bytes),
        },
        {"_run": col("_piece"), text_column: substr(chunk_bytes, col("_cut") + 1)},
    ]
    return (
        chunks.join(boundaries, CHUNK_KEYS)
        .select(*other_columns, *CHUNK_KEYS, stack(fragments))
        .filter(isnotnull(text_column))
        .repartition(get_shuffle_partitions(chunks), "_document", "_run")
        .groupBy("_document", "_run")
        .agg(
            *(first(name).alias(name) for name in other_columns),
            array_join(
                collect_in_order(col(text_column).cast("string"), "_piece"), ""
            ).alias(text_column),
        )
        .withColumnRenamed("_run", "_piece")
    )
