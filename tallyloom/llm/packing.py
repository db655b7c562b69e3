"""Sequence packing using shortest-pack-first histogram packing (Krell et al., 2021).

Packing runs on the histogram of piece lengths, so the plan size does not depend on the number of documents.
Each piece is then joined to the plan by its rank among pieces of the same length. If the length distribution
would cause too much padding, the pieces are split further and the plan is recomputed.
"""

import heapq
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat,
    expr,
    lit,
    reduce,
    rpad,
    struct,
    when,
)

from tallyloom.llm.inputs import read_tokenizer
from tallyloom.llm.joins import join_by_rank, row_hash
from tallyloom.llm.tasks.token_ids import ID_TYPE, encode_and_split_documents
from tallyloom.operators.ordering import collect_in_order
from tallyloom.session import create_constant_table, save_step

TOKENIZER = "byte_bpe_50k.json"
MAX_LENGTH = 1_024
# Documents that fit in a sequence are only split if the padding ratio would exceed this threshold.
MAX_PADDING = 0.03
RANGE_COLUMNS = (
    "length",
    "first_rank",
    "ranks",
    "first_sequence",
    "first_offset",
    "per_sequence",
)


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences: pieces of the given ``lengths``, totalling ``filled`` tokens."""

    filled: int
    lengths: tuple[int, ...]
    count: int


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Pack pieces in descending length order, adding each to the least-filled sequence if it fits.

    Pieces that do not fit start new sequences, which are filled as far as possible. Each length adds at most
    two patterns, so the result has at most ``2 * max_length`` patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= max_length:
            shortest = heapq.heappop(patterns)
            used = min(shortest.count, remaining)
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.filled + length, (*shortest.lengths, length), used
                ),
            )
            if used < shortest.count:
                heapq.heappush(patterns, shortest._replace(count=shortest.count - used))
            remaining -= used
        max_pieces = max_length // length
        for n_pieces, count in (
            (max_pieces, remaining // max_pieces),
            (remaining % max_pieces, 1),
        ):
            if n_pieces and count:
                heapq.heappush(
                    patterns,
                    PackingPattern(n_pieces * length, (length,) * n_pieces, count),
                )
    return sorted(patterns, reverse=True)


def plan_gap_filling_splits(
    histogram: Mapping[int, int], max_length: int, max_padding: float
) -> dict[int, list[int]]:
    """Plan splits that reduce padding, as a mapping from piece length to the lengths of its parts.

    The longest splittable piece in each underfilled pattern is split at an even fraction of the sequence
    length, e.g. 600 into 512 and 88. The even fractions pack together, and the remainders fill gaps.
    """

    def split_length(length: int) -> list[int]:
        even_length = max_length // (max_length // (length + 1) + 1)
        return [even_length, length - even_length] if even_length < length else [length]

    splits = {length: [length] for length in histogram}
    while True:
        counts = Counter()
        for length, parts in splits.items():
            for part in parts:
                counts[part] += histogram[length]
        patterns = shortest_pack_first(counts, max_length)
        padding = sum(
            (max_length - pattern.filled) * pattern.count for pattern in patterns
        )
        underfilled = (
            pattern
            for pattern in patterns
            if pattern.filled < (1 - max_padding) * max_length
        )
        to_split = {
            next((n for n in pattern.lengths if len(split_length(n)) > 1), 0)
            for pattern in underfilled
        } - {0}
        if not to_split or padding < max_length * max(
            max_padding * sum(pattern.count for pattern in patterns), 1
        ):
            return {length: parts for length, parts in splits.items() if len(parts) > 1}
        for length, parts in splits.items():
            splits[length] = [
                n
                for part in parts
                for n in (split_length(part) if part in to_split else [part])
            ]


def _rank_ranges(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``RANGE_COLUMNS`` row per distinct length in each pattern, at most ``sqrt(2 * max_length)`` each."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, n_pieces in Counter(pattern.lengths).items():
            yield length, next_rank[
                length
            ], n_pieces * pattern.count, first_sequence, offset, n_pieces
            next_rank[length] += n_pieces * pattern.count
            offset += n_pieces * length
        first_sequence += pattern.count


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str = TOKENIZER,
    max_length: int = MAX_LENGTH,
    end_id: int = 0,
    cuts: Mapping[int, list[int]] | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces by ``max_length`` and ``cuts``.

    Each piece has ``doc_id``, ``start``, ``length``, ``ids`` (little-endian uint32 values, as bytes) and
    ``doc_tokens``. A null or empty text yields only ``end_id``. Every row is treated as a document, including
    duplicates and rows with a null id. Extra columns are ignored, and empty input returns no rows.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer(tokenizer_file)}
    )
    texts = docs.select("doc_id", col("text").cast("string"))
    return texts.mapInArrow(
        partial(
            encode_and_split_documents,
            tokenizer=tokenizer,
            max_length=max_length,
            end_id=end_id,
            cuts=cuts or {},
        ),
        f"doc_id {texts.dtypes[0][1]}, start bigint, length bigint, ids binary, doc_tokens bigint",
    )


def pack_pieces(pieces: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and contiguous.

    ``pieces`` must have a ``length`` between 1 and ``max_length``, and is evaluated only once. All input
    columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten. Pieces
    of equal length are ordered by row hash, duplicates each get their own position, and empty input returns
    no rows.
    """
    return _assign_to_sequences(
        *_compute_length_histogram(pieces, max_length), max_length
    )


def _compute_length_histogram(
    pieces: DataFrame, max_length: int
) -> tuple[DataFrame, dict[int, int]]:
    wrapped = pieces.select(col("length").cast("bigint"), row_hash(pieces), struct("*"))
    rows = save_step(wrapped.toDF("length", "lot", "piece"))
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )
    return rows, histogram


def _assign_to_sequences(
    rows: DataFrame, histogram: Mapping[int, int], max_length: int
) -> DataFrame:
    ranges = _rank_ranges(shortest_pack_first(histogram, max_length))
    plan = create_constant_table(
        rows.sparkSession, ranges, ", ".join(f"{name} bigint" for name in RANGE_COLUMNS)
    )
    assigned = join_by_rank(rows, "length", "lot", histogram, plan)
    piece = (
        col("piece")
        .withField("sequence_id", expr("first_sequence + place div per_sequence"))
        .withField("offset", expr("first_offset + place % per_sequence * length"))
    )
    return assigned.select(piece.alias("piece")).select("piece.*")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str = TOKENIZER,
    max_length: int = MAX_LENGTH,
    end_id: int = 0,
    max_padding: float = MAX_PADDING,
    digest: Callable[[str], Column] = col,
) -> DataFrame:
    """Combine ``tokenize_and_split`` and ``pack_pieces``, splitting further as needed to keep padding low.

    The extra splits require a second pass over the texts, which most corpora do not need. Pass a ``digest``
    such as ``F.crc32`` to replace each piece's ``ids`` with a checksum and avoid storing or shuffling them.
    """

    def build_pieces_and_histogram(
        cuts: Mapping[int, list[int]],
    ) -> tuple[DataFrame, dict[int, int]]:
        pieces = tokenize_and_split(docs, tokenizer_file, max_length, end_id, cuts)
        return _compute_length_histogram(
            pieces.withColumn("ids", digest("ids")), max_length
        )

    rows, histogram = build_pieces_and_histogram({})
    if cuts := plan_gap_filling_splits(histogram, max_length, max_padding):
        rows, histogram = build_pieces_and_histogram(cuts)
    return _assign_to_sequences(rows, histogram, max_length)


def assemble_sequences(
    packed: DataFrame, max_length: int = MAX_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``tokens`` count and the positions of its ``pieces``.

    A sequence is padded to ``max_length`` unless its length is a power of two.
    """
    ids = reduce(
        collect_in_order("ids", "offset"),
        lit(b""),
        lambda acc, piece_ids: concat(acc, piece_ids),
    )
    sequences = packed.groupBy("sequence_id").agg(
        ids.alias("ids"),
        F.sum("length").alias("tokens"),
        collect_in_order(struct("doc_id", "start", "offset", "length"), "offset").alias(
            "pieces"
        ),
    )
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    padded = rpad("ids", max_length * ID_TYPE.itemsize, padding)
    return sequences.withColumn(
        "ids", when(bit_count("tokens") == 1, col("ids")).otherwise(padded)
    )
