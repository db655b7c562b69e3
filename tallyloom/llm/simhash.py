"""Near-duplicate removal by SimHash (Charikar, 2002) and a byte-position inverted index.

Two fingerprints within Hamming distance ``d`` have the same byte in at least ``8 - d`` of their eight
positions. Fingerprints are therefore indexed by position and byte value, and the Hamming distance is only
computed for pairs that share at least that many posting lists.

In a single index, each posting list would hold 1/256 of the corpus. The index is therefore partitioned into
cells whose members already share some bytes, the cell's anchor. A near-duplicate pair matches in ``m`` of any
``m + d`` positions, so anchoring on every combination of ``m`` of the first ``m + d`` misses no pair. Oversized
cells are split on one more anchor byte, up to ``8 - d`` bytes, where a cell has at most ``256 ** d`` members.
"""

from collections.abc import Iterable
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from tallyloom.functions.text import null_to_empty
from tallyloom.llm.joins import (
    salted_lookup_join,
    select_one_row_per_document,
    exclude_documents,
)
from tallyloom.llm.tasks.byte_index import BYTE_POSITIONS, link_cells
from tallyloom.llm.tasks.shingle_votes import fingerprint_texts
from tallyloom.llm.words import text_key
from tallyloom.operators.components import connected_components
from tallyloom.session import save_step

# The initial anchor length is chosen so that unrelated fingerprints fill at most this fraction of a cell.
EXPECTED_FILL_RATIO = 1 / 32
CELL_ROWS = 1_024


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the 64-bit ``fingerprint`` and row count (``rows``) of each distinct ``doc_id`` and text.

    A bit is 1 if it is set in the XXH64 of more than half the text's shingles, after ASCII lowercasing. A text
    with fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have a word at least")
    texts = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    fingerprints = texts.mapInArrow(
        partial(fingerprint_texts, width=shingle_words),
        f"doc_id {texts.dtypes[0][1]}, text_key bigint, fingerprint bigint",
    )
    return fingerprints.groupBy(*fingerprints.columns).agg(count("*").alias("rows"))


def _byte_mask(positions: Iterable[int]) -> Column:
    """Return a 64-bit mask with all bits set in the bytes at ``positions``."""
    selected = set(positions)
    mask_bytes = bytes(
        0xFF * (position in selected) for position in range(BYTE_POSITIONS)
    )
    return lit(int.from_bytes(mask_bytes, "little", signed=True)).cast("bigint")


def _assign_to_cells(df: DataFrame, anchors: Column) -> DataFrame:
    cell = struct("anchor", col("fingerprint").bitwiseAND(col("anchor")).alias("bytes"))
    entries = df.select("fingerprint", explode(anchors).alias("anchor"))
    return entries.select(cell.alias("cell"), "fingerprint")


def _extend_anchors(num_positions: int) -> Column:
    """Return every extension of the cell's anchor by one later byte position below ``num_positions``.

    This keeps each near-duplicate pair together in the cell anchored on its earliest matching positions.
    """
    anchor = col("cell.anchor")
    extended_anchors = (
        when(
            anchor.bitwiseAND(_byte_mask(range(position, BYTE_POSITIONS))) == 0,
            anchor.bitwiseOR(_byte_mask([position])),
        )
        for position in range(num_positions)
    )
    return array_compact(array(*extended_anchors))


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int = 2, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return ``a``, ``b`` links with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be unique on ``fingerprint``. Each cell emits fewer links than it has members, however
    many near-duplicate pairs it contains. ``cell_rows`` only affects partitioning, never the result.
    """
    if not 0 <= max_distance < BYTE_POSITIONS:
        raise ValueError(
            f"max_distance must be from 0 to {BYTE_POSITIONS - 1}, or pairs need not share a byte"
        )
    max_length = BYTE_POSITIONS - max_distance
    total = fingerprints.count()
    min_length = next(
        (
            n
            for n in range(1, max_length)
            if total <= 256**n * cell_rows * EXPECTED_FILL_RATIO
        ),
        max_length,
    )
    anchors = map(
        _byte_mask, combinations(range(min_length + max_distance), min_length)
    )
    entries = _assign_to_cells(fingerprints, array(*anchors))
    small_cell_dfs = []
    for length in range(min_length, max_length):
        oversized_cells = save_step(
            entries.groupBy("cell").count().filter(col("count") > cell_rows)
        )
        if oversized_cells.isEmpty():
            break
        flagged = salted_lookup_join(entries, oversized_cells, "cell", ["fingerprint"])
        small_cell_dfs.append(flagged.filter(isnull("count")).drop("count"))
        split_entries = _assign_to_cells(
            flagged.filter(isnotnull("count")),
            _extend_anchors(length + 1 + max_distance),
        )
        entries = save_step(split_entries)
    return (
        reduce(DataFrame.unionByName, small_cell_dfs, entries)
        .repartition("cell")
        .groupBy("cell")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("cell.anchor", "members")
        .mapInArrow(
            partial(link_cells, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return the output of ``compute_fingerprints`` with each document's ``component_id`` and ``kept`` flag.

    Fingerprints within ``max_distance`` bits are linked. A component is identified by its smallest ``doc_id``,
    and that document is kept. Identical fingerprints are deduplicated before indexing.

    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are not truncated. Rows
    with the same id and text collapse to one row; ties on id are broken by the smaller ``text_key``.
    Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = save_step(compute_fingerprints(docs, shingle_words))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    distinct = save_step(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
    )
    components = connected_components(
        find_near_duplicate_links(
            distinct.select("fingerprint"), max_distance, cell_rows
        )
    )
    duplicates = save_step(
        distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter(isnotnull("component") | (col("n") > 1))
        .select(
            "fingerprint",
            coalesce("component", "fingerprint").alias("component"),
            "first",
        )
    )
    first_docs = duplicates.groupBy("component").agg(F.min("first").alias("first"))
    leaders = first_docs.selectExpr(
        "component", "first.doc_id AS leader", "first.text_key AS its_key"
    )
    leader_lookup = save_step(
        salted_lookup_join(
            duplicates.drop("first"), leaders, "component", ["fingerprint"]
        )
    )
    is_leader = equal_null("doc_id", "leader") & (col("text_key") == col("its_key"))
    return salted_lookup_join(
        fingerprints, leader_lookup, "fingerprint", ["doc_id", "text_key"]
    ).select(
        *fingerprints.columns,
        coalesce("leader", "doc_id").alias("component_id"),
        (isnull("component") | is_leader).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns of any name.

    Ties between rows with the same id and text are broken by row hash, so the result is deterministic.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = groups.filter(~col("kept") | (col("rows") > 1))
    duplicates = save_step(duplicates.select("doc_id", "text_key", "rows", "kept"))
    unique_docs = exclude_documents(docs, duplicates)
    kept_duplicates = duplicates.filter("kept")
    return (
        unique_docs
        if kept_duplicates.isEmpty()
        else unique_docs.union(select_one_row_per_document(docs, kept_duplicates))
    )
