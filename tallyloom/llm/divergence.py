"""Audit term distribution divergence between the sources of each language, using exact integer arithmetic.

Each language's counts form a sparse source-by-term matrix. The matrix is partitioned into tiles (a band of
sources by a strip of terms), and each non-empty tile is encoded as a k²-tree. Sources and terms are
sorted by descending count, which clusters the zeros into large quadrants.

A source's smoothed share (its term probability) is constant within an all-zero quadrant. The divergence of any
row from zero cells therefore has a closed form in the histogram of its shares, and zero cells are never visited.
The trees are then traversed jointly for all source pairs, visiting only leaves that are nonzero on both sides.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.numbers import integer_divide
from tallyloom.functions.text import null_to_empty
from tallyloom.llm.tasks.quadtree import (
    CELL_KEY_COLUMNS,
    LEVELS,
    build_tree,
    compute_pair_corrections,
    count_terms,
)
from tallyloom.llm.words import text_bytes
from tallyloom.operators.columns import stack
from tallyloom.operators.joins import lookup_join, zero_fill_join
from tallyloom.operators.ordering import first_n_per_key
from tallyloom.operators.skew import salted_join
from tallyloom.session import save_step, get_shuffle_partitions

# Matches runs of ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Shares are fixed-point values scaled by SHARE_BASE ** SHARE_DIGITS (parts per billion).
SHARE_DIGITS, SHARE_BASE = 3, 1_000
GROUP_COLUMNS = ["lang", "source"]


class TileSize(NamedTuple):
    """Approximate tile dimensions: ``sources`` per band and ``terms`` per strip."""

    sources: int = 128
    terms: int = 4_096


DEFAULT_TILE_SIZE = TileSize()


class CountMatrix(NamedTuple):
    """Sparse matrix of vocabulary term counts, expressed as smoothed shares."""

    # One row per ``lang`` and ``source``: vocabulary size (``terms``), number of terms present (``held``),
    # share of an absent term (``zero``), and position (``row`` within a ``band``, out of the language's ``bands``).
    groups: DataFrame
    # One row per ``term`` present in a group: its ``share``, ``lang_share`` and ``column`` within a ``strip``.
    cells: DataFrame


def _term_divergence(p: ColumnOrName, q: ColumnOrName) -> Column:
    p, q = as_column(p), as_column(q)
    return integer_divide((p - q) * (p - q), p + q)


def _smoothed_share(count: ColumnOrName, total_col: str, smoothing: int) -> Column:
    """Compute the additively smoothed share by long division, exact in 64 bits for totals up to 9 * 10**15."""
    share = lit(0)
    remainder = as_column(count) + smoothing
    denominator = col(total_col) + smoothing * col("terms")
    for _ in range(SHARE_DIGITS):
        share = share * SHARE_BASE + integer_divide(remainder * SHARE_BASE, denominator)
        remainder = try_mod(remainder * SHARE_BASE, denominator)
    return 1 + zeroifnull(share)


def _assign_tile_positions(
    df: DataFrame, key_col: str, num_buckets: Column, bucket_col: str, place: str
) -> DataFrame:
    """Hash each language's rows into buckets by ``key_col``, and index each bucket by descending ``total``."""
    window = Window.partitionBy("lang", bucket_col).orderBy(desc("total"), key_col)
    bucketed = df.withColumn(bucket_col, pmod(xxhash64(key_col), num_buckets))
    return bucketed.withColumn(place, row_number().over(window) - 1)


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs")
    )


def build_count_matrix(
    docs: DataFrame, min_docs: int, smoothing: int, tile: TileSize = DEFAULT_TILE_SIZE
) -> CountMatrix:
    """Build the count matrix from the terms that occur in at least ``min_docs`` documents of their language."""
    group_cols = [
        null_to_empty(col(name).cast("string")).alias(name) for name in GROUP_COLUMNS
    ]
    counts = docs.select(*group_cols, text_bytes().alias("text")).mapInArrow(
        partial(count_terms, word=TERM_PATTERN),
        "lang string, source string, term binary, count bigint, docs bigint",
    )
    counts = save_step(_sum_counts(counts, *CELL_KEY_COLUMNS))
    vocab = _sum_counts(counts, "lang", "term").filter(col("docs") >= min_docs)
    vocab = save_step(vocab.select("lang", "term", col("count").alias("total")))
    lang_stats = save_step(
        vocab.groupBy("lang").agg(
            F.count("*").alias("terms"), F.sum("total").alias("overall")
        )
    )
    num_strips = ceil(col("terms") / tile.terms)
    term_index = _assign_tile_positions(
        lookup_join(vocab, lang_stats, ["lang"]), "term", num_strips, "strip", "column"
    ).select(
        "lang",
        "term",
        "strip",
        "column",
        _smoothed_share("total", "overall", smoothing).alias("lang_share"),
    )
    # Materialize the term index; otherwise Spark overestimates its size and broadcasts the counts instead.
    term_index = save_step(term_index, replaces=vocab)
    cells = save_step(
        lookup_join(counts.drop("docs"), term_index, ["term", "lang"], "inner"),
        replaces=counts,
    )

    groups = docs.select(*group_cols).distinct()
    group_stats = cells.groupBy(*GROUP_COLUMNS).agg(
        F.count("*").alias("held"), F.sum("count").alias("total")
    )
    band_counts = groups.groupBy("lang").agg(
        ceil(F.count("*") / tile.sources).alias("bands")
    )
    groups = lookup_join(
        zero_fill_join(groups, group_stats, GROUP_COLUMNS),
        zero_fill_join(band_counts, lang_stats, ["lang"]),
        ["lang"],
    )
    groups = _assign_tile_positions(groups, "source", col("bands"), "band", "row")
    groups = save_step(
        groups.withColumn("zero", _smoothed_share(lit(0), "total", smoothing)),
        replaces=term_index,
    )
    shares = lookup_join(cells, groups, GROUP_COLUMNS).withColumn(
        "share", _smoothed_share("count", "total", smoothing)
    )
    return CountMatrix(groups, shares)


def _disjoint_divergences(matrix: CountMatrix) -> DataFrame:
    """Compute each ``source``'s contribution to its divergence from ``item``, assuming no shared terms.

    Terms absent from both sources would be double-counted, so the source that sorts first excludes them.
    """
    histogram_keys = [*GROUP_COLUMNS, "zero", "terms"]
    nonzero = matrix.cells.groupBy(*histogram_keys, "share").agg(
        F.count("*").alias("width")
    )
    histograms = nonzero.union(
        matrix.groups.select(*histogram_keys, "zero", col("terms") - col("held"))
    )
    other_sources = matrix.groups.select(
        "lang", col("source").alias("item"), col("zero").alias("other_zero")
    )
    double_counted = when(
        col("source") < col("item"),
        col("terms") * _term_divergence("zero", "other_zero"),
    ).otherwise(0)
    return (
        salted_join(save_step(histograms), other_sources, "lang")
        .filter(col("source") != col("item"))
        .groupBy(*GROUP_COLUMNS, "item")
        .agg(
            (
                F.sum(col("width") * _term_divergence("share", "other_zero"))
                - F.max(double_counted)
            ).alias("value")
        )
    )


def _shared_term_corrections(matrix: CountMatrix) -> DataFrame:
    """Compute per-strip corrections to ``value`` for the terms shared by each ``source`` and ``item``."""
    num_partitions = get_shuffle_partitions(matrix.cells)
    tile_keys = ["lang", "strip", "band"]
    trees = (
        matrix.cells.select(
            *tile_keys, "bands", "source", "zero", "row", "column", "share"
        )
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            build_tree,
            "lang string, strip bigint, band bigint, bands bigint, "
            "leaves array<bigint>, sources array<string>, zeros array<bigint>, bits binary",
        )
    )
    tile_pair_keys = ["lang", "strip", "low", "high"]
    return (
        trees.withColumn("other", explode(sequence(lit(0), col("bands") - 1)))
        .withColumns({"low": least("band", "other"), "high": greatest("band", "other")})
        .repartition(num_partitions, *tile_pair_keys)
        .groupBy(*tile_pair_keys)
        .applyInArrow(
            compute_pair_corrections,
            "lang string, source string, item string, value bigint",
        )
    )


def compute_pairwise_divergences(matrix: CountMatrix) -> DataFrame:
    """Return the total divergence ``value`` between each ``source`` and every other source ``item`` in a ``lang``."""
    source, item = col("source"), col("item")
    symmetric_pairs = stack(
        [{"source": source, "item": item}, {"source": item, "item": source}]
    )
    contributions = (
        _disjoint_divergences(matrix)
        .unionByName(_shared_term_corrections(matrix))
        .select("lang", symmetric_pairs, "value")
    )
    return contributions.groupBy(*GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def find_overrepresented_terms(matrix: CountMatrix) -> DataFrame:
    """Return each term (``item``) whose group share exceeds its language share, with the divergence as ``value``."""
    overrepresented = matrix.cells.filter(col("share") > col("lang_share"))
    item = col("term").cast("string")
    value = _term_divergence("share", "lang_share")
    return overrepresented.select(
        *GROUP_COLUMNS, item.alias("item"), value.alias("value")
    )


def audit_sources(
    docs: DataFrame,
    min_docs: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    tile: TileSize = DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Report each source's divergence from the other sources in its language, and its most distinctive terms.

    Terms are matches of ``TERM_PATTERN`` with ASCII letters lowercased. A language's vocabulary is the ``V``
    terms that occur in at least ``min_docs`` of its documents. Given ``N`` occurrences of vocabulary terms, a
    term's share is ``1 + 10**9 (count + smoothing) div (N + smoothing V)``. The divergence between two shares
    is ``(p - q)² div (p + q)``.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part`` is
    ``pair``, the items are all other sources in the language, with the divergence summed over the vocabulary.
    Where it is ``term``, they are the source's ``top_terms`` most overrepresented terms relative to the
    language, with their divergence.

    A null ``text``, ``lang`` or ``source`` is treated as empty, and sources without terms are still compared.
    Texts are not truncated, and rows are not deduplicated. Ties are broken by item in UTF-8 order. Other
    columns are ignored, and empty input produces empty output. ``tile`` affects only partitioning, not results.
    """
    if smoothing < 1 or not 0 < min(tile) <= max(tile) <= 2 ** (LEVELS - 4):
        raise ValueError(
            f"smoothing must be positive, and a tile's sides from 1 to {2 ** (LEVELS - 4)}"
        )
    matrix = build_count_matrix(docs, min_docs, smoothing, tile)
    order_by = [desc("value"), "item"]
    rank = row_number().over(Window.partitionBy(*GROUP_COLUMNS).orderBy(*order_by))
    pairs = compute_pairwise_divergences(matrix).withColumns(
        {"rank": rank, "part": lit("pair")}
    )
    terms = first_n_per_key(
        find_overrepresented_terms(matrix), GROUP_COLUMNS, order_by, top_terms, "rank"
    ).withColumn("part", lit("term"))
    return pairs.unionByName(terms).select(
        *GROUP_COLUMNS, "part", "item", "value", "rank"
    )
