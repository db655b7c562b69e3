"""Split a very large JSON array or object into small segments, using a prefix scan of nesting depth."""

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lead,
    lit,
    min_by,
    substr,
    when,
    zeroifnull,
)

from tallyloom.functions.text import extract_first_match
from tallyloom.session import save_step
from tallyloom.sources.pieces import CHUNK_KEYS, preceding_chunks_window, realign_chunks
from tallyloom.tasks.pieces import find_first_split_point, compute_nesting_change

JSON_WHITESPACE = r" \t\r\n"
# Sentinel key, randomized so that it cannot collide with a key in the input.
SPLIT_MARKER_KEY = uuid.uuid4().hex


def _states(chunks: DataFrame) -> DataFrame:
    """Return each chunk's initial parser state (``_in_string``, ``_depth``) and whether its document ``_is_object``."""

    @arrow_udf("flips bigint, from_outside bigint, from_inside bigint")
    def summarize_nesting(texts: pa.Array) -> pa.Array:
        return pa.array([compute_nesting_change(text.as_py()) for text in texts])

    first_char = extract_first_match("payload", f"([^{JSON_WHITESPACE}])").alias(
        "first_sign"
    )
    summaries = chunks.select(
        *CHUNK_KEYS,
        first_char,
        summarize_nesting(col("payload").cast("binary")).alias("does"),
    )
    depth_change = when(col("_in_string"), col("does.from_inside")).otherwise(
        col("does.from_outside")
    )
    opening_char = min_by("first_sign", when(isnotnull("first_sign"), col("_piece")))
    in_string = zeroifnull(F.sum("does.flips").over(preceding_chunks_window())) % 2 == 1
    return summaries.withColumn("_in_string", in_string).select(
        *CHUNK_KEYS,
        "_in_string",
        zeroifnull(F.sum(depth_change).over(preceding_chunks_window())).alias("_depth"),
        opening_char.over(Window.partitionBy("_document"))
        .eqNullSafe("{")
        .alias("_is_object"),
    )


def _find_split_points(chunks_with_state: DataFrame, within_members: bool) -> DataFrame:
    """Return each chunk's split offset (``_cut``), if any, and whether it is inside a member (``_is_inner``)."""
    arrow_type = pa.struct({"_cut": pa.int32(), "_is_inner": pa.bool_()})

    @arrow_udf("_cut int, _is_inner boolean")
    def find_split_point(
        texts: pa.Array, in_string: pa.Array, depth: pa.Array, allow_nested: pa.Array
    ) -> pa.Array:
        rows = zip(texts, in_string, depth, allow_nested)
        return pa.array(
            [find_first_split_point(*(value.as_py() for value in row)) for row in rows],
            arrow_type,
        )

    text = col("payload").cast("binary")
    allow_nested = col("_is_object") & within_members
    split_point = find_split_point(text, "_in_string", "_depth", allow_nested)
    return save_step(
        chunks_with_state.withColumn("cut", split_point).select(
            *CHUNK_KEYS, "_is_object", "cut.*"
        )
    )


def _compute_segment_brackets(cuts: DataFrame) -> DataFrame:
    """Return the ``_opener`` that replaces each segment's leading comma and the ``_closer`` to append to it."""
    first_segments = cuts.select(
        "_document", lit(-1).alias("_piece"), "_is_object"
    ).distinct()
    segment_starts = cuts.filter(isnotnull("_cut")).unionByName(
        first_segments, allowMissingColumns=True
    )
    ends_in_member = lead("_is_inner").over(
        Window.partitionBy("_document").orderBy("_piece")
    )

    def choose_bracket(
        is_inner: Column, member_bracket: str, object_bracket: str, array_bracket: str
    ) -> Column:
        return when(is_inner, member_bracket).when(
            ~is_inner, when(col("_is_object"), object_bracket).otherwise(array_bracket)
        )

    opener = choose_bracket(col("_is_inner"), f'{{"{SPLIT_MARKER_KEY}":{{', "{", "[")
    closer = choose_bracket(ends_in_member, f',"{SPLIT_MARKER_KEY}":0}}}}', "}", "]")
    return segment_starts.select(
        *CHUNK_KEYS, opener.alias("_opener"), closer.alias("_closer")
    )


def split_json_segments(chunks: DataFrame, within_members: bool = False) -> DataFrame:
    """Regroup chunks into standalone segments of complete elements, replacing boundary commas with brackets.

    A document is valid if and only if all its segments are, in which case they hold its elements in order.

    With ``within_members``, an object may also be split inside members that are themselves objects. The fragment
    before such a split ends with the key ``SPLIT_MARKER_KEY``, and the fragment after it is named
    ``SPLIT_MARKER_KEY``.
    """
    text = col("payload")
    opener = col("_opener")
    closer = col("_closer")
    cuts = _find_split_points(
        chunks.join(save_step(_states(chunks)), CHUNK_KEYS), within_members
    )
    text_with_opener = coalesce(concat(opener, substr(text, lit(2))), text)
    segments = realign_chunks(chunks, "payload", cuts).join(
        _compute_segment_brackets(cuts), CHUNK_KEYS
    )
    segments = segments.withColumn("payload", concat_ws("", text_with_opener, closer))
    # A missing element next to a comma is a syntax error, which the added brackets would turn into a valid empty array.
    is_empty = text.rlike(rf"\A[{JSON_WHITESPACE}]*+[\[{{][{JSON_WHITESPACE}]*+[\]}}]")
    checked_payload = when(
        isnotnull(coalesce(opener, closer)) & is_empty, ""
    ).otherwise(text)
    return segments.withColumn("payload", checked_payload).drop("_opener", "_closer")
