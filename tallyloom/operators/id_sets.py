"""Exact sets of 64-bit ids, stored as bitmaps and implemented with built-in expressions.

A bitmap has one row per non-empty ``word`` of 64 consecutive ids, with one bit per id in ``bits``. Words are
aggregated before the shuffle, so neither dense id ranges nor heavily duplicated ids are shuffled row by row.
Sparse ids cost at most one row each. With ``keys``, a table holds one bitmap per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    isnotnull,
    lag,
    length,
    lit,
    pmod,
    shiftleft,
    shiftright,
    when,
    zeroifnull,
)

from tallyloom.operators.joins import lookup_join

WORD_BITS = 6


def word_index(id_column: str) -> Column:
    """Return the index of the word that contains the id."""
    return shiftright(col(id_column).cast("bigint"), WORD_BITS)


def bit_mask(id_column: str) -> Column:
    """Return a ``bits`` value with only this id's bit set."""
    bit_offset = pmod(id_column, lit(2**WORD_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)


def _clear_bits(bits: Column, mask: Column) -> Column:
    return bits.bitwiseAND(bitwise_not(zeroifnull(mask)))


def merge_bitmaps(words: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge concatenated bitmap rows into their set union, with one row per key and word."""
    return words.groupBy(*keys, "word").agg(bit_or("bits").alias("bits"))


def build_bitmap(df: DataFrame, id_column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Build a bitmap of the ids in a column, ignoring nulls."""
    words = df.select(
        *keys, word_index(id_column).alias("word"), bit_mask(id_column).alias("bits")
    )
    return merge_bitmaps(words.filter(isnotnull("word")), keys)


def subtract_bitmaps(bitmap: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the ids in ``bitmap`` that are not in ``excluded``, which may have multiple rows per word."""
    combined = bitmap.unionByName(
        excluded.withColumnRenamed("bits", "known"), allowMissingColumns=True
    )
    remaining_bits = _clear_bits(bit_or("bits"), bit_or("known"))
    return (
        combined.groupBy("word")
        .agg(remaining_bits.alias("bits"))
        .filter(col("bits") != 0)
    )


def get_updated_words(
    existing: DataFrame | None, incoming: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the words changed by merging ``incoming`` into ``existing``, with their merged ``bits``.

    ``gained`` counts the new ids. Summing it maintains an exact distinct count without reading other words.
    """
    if existing is None:
        return incoming.withColumn("gained", bit_count("bits"))
    combined = incoming.unionByName(
        existing.withColumn("known", col("bits")), allowMissingColumns=True
    )
    new_id_count = bit_count(_clear_bits(bit_or("bits"), bit_or("known")))
    words = combined.groupBy(*keys, "word").agg(
        bit_or("bits").alias("bits"), new_id_count.alias("gained")
    )
    return words.filter(col("gained") > 0)


def compute_turnover(bitmaps: DataFrame, period: str) -> DataFrame:
    """Compute retention and churn counts for each integer ``period``.

    Of the ``active`` ids, ``first_time`` ids appear in no earlier period, ``retained`` ids appear in
    ``period - 1``, and ``won_back`` ids appear only in periods before that. ``departing`` ids are absent from
    ``period + 1``. The window is partitioned by word, so each partition has at most one row per period.
    """
    period_number = col(period).cast("bigint")
    bits = col("bits")
    window = Window.partitionBy("word").orderBy(period)
    seen_bits = bit_or(bits).over(window.rowsBetween(Window.unboundedPreceding, -1))
    prev_bits, next_bits = (
        when(
            lag(period_number, offset).over(window) == period_number - offset,
            lag(bits, offset).over(window),
        )
        for offset in (1, -1)
    )
    segments = {
        "active": bits,
        "first_time": _clear_bits(bits, seen_bits),
        "retained": bits.bitwiseAND(prev_bits),
        "won_back": _clear_bits(bits.bitwiseAND(seen_bits), prev_bits),
        "departing": _clear_bits(bits, next_bits),
    }
    counts = bitmaps.withColumns(
        {name: zeroifnull(bit_count(mask)) for name, mask in segments.items()}
    )
    return counts.groupBy(period).agg(*(F.sum(name).alias(name) for name in segments))


def max_id_in_word(word: Column) -> Column:
    """Return the largest id in a struct of ``word`` and ``bits``."""
    return shiftleft(word["word"], WORD_BITS) + (length(F.bin(word["bits"])) - 1)


def filter_by_bitmap(df: DataFrame, id_column: str, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose id is in the bitmap."""
    joined = lookup_join(
        df.withColumn("_word", word_index(id_column)),
        bitmap.toDF("_word", "_bits"),
        ["_word"],
        "inner",
    )
    return joined.filter(col("_bits").bitwiseAND(bit_mask(id_column)) != 0).drop(
        "_word", "_bits"
    )
