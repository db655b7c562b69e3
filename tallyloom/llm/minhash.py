"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Standard banding computes new minhashes for every hash table. Tensoring computes two small collections of half
keys and uses each pair in their cross product as a table key. By default, 20 x 20 half keys of 4 minhashes
give 400 tables with 8 minhashes per key, from 160 minhashes instead of 3,200. The false negative rate is
below one in a million at a Jaccard similarity of 0.85, and below one in a billion at 0.9.

A half key that is unique to one set cannot cause a collision, so most sets are pruned before bucketing.
Colliding sets are re-read and verified exactly in ``set_links``. Identical sets are deduplicated up front.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.joins import salted_lookup_join, select_one_row_per_document
from tallyloom.llm.set_links import (
    BLOCK_SHINGLES,
    SET_COLUMNS,
    find_candidate_groups,
    find_verified_links,
)
from tallyloom.llm.tasks.shingle_sets import Banding, shingle_texts, sketch_texts
from tallyloom.llm.words import WORD_PATTERN, text_bytes, text_key
from tallyloom.operators.components import connected_components
from tallyloom.session import save_step, get_shuffle_partitions

DEFAULT_BANDING = Banding()


def compute_sketches(
    docs: DataFrame, shingle_words: int = 5, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, and its shingle set's ``set_key``, ``size`` and ``halves``."""
    texts = docs.select(
        "doc_id", text_key().alias("text_key"), text_bytes().alias("text")
    )
    return texts.mapInArrow(
        partial(sketch_texts, word=WORD_PATTERN, width=shingle_words, banding=banding),
        f"doc_id {texts.dtypes[0][1]}, text_key bigint, set_key binary, size bigint, halves array<bigint>",
    )


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate the non-empty sets, giving each a ``node`` id, its first document and a ``rows`` count."""
    first_doc = F.min(
        struct(
            isnull("doc_id").alias("unnamed"), "doc_id", "text_key", "size", "halves"
        )
    )
    sets = (
        sketches.filter("size > 0")
        .groupBy("set_key")
        .agg(first_doc.alias("first"), count("*").alias("rows"))
    )
    return save_step(
        sets.select(
            monotonically_increasing_id().alias("node"), "set_key", "rows", "first.*"
        )
    )


def build_lsh_entries(sets: DataFrame, banding: Banding) -> DataFrame:
    """Return a set's ``node`` and ``size`` for each LSH ``key`` whose two halves both occur in other sets."""
    halves = sets.select("node", posexplode("halves").alias("slot", "half"))
    half_counts = halves.groupBy("half", "slot").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unique_mask = bit_or(expr("shiftleft(1L, slot)")).alias("alone")
    with_mask = sets.join(
        half_counts.filter("holders = 1").groupBy("node").agg(unique_mask),
        "node",
        "left",
    )
    shared_halves = transform(
        "halves", lambda half, slot: when(bit_get("alone", slot) == 0, half)
    )
    half_key_cols = (
        array_compact(F.slice("shared", start, banding.halves)).alias(name)
        for name, start in {"left": 1, "right": 1 + banding.halves}.items()
    )
    paired = (
        with_mask.fillna(0, ["alone"])
        .withColumn("shared", shared_halves)
        .select("node", "size", *half_key_cols)
    )
    return (
        save_step(
            paired.filter("size(left) > 0 AND size(right) > 0").repartition(
                get_shuffle_partitions(sets), "node"
            )
        )
        .withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .select(xxhash64("left", "right").alias("key"), "node", "size")
    )


def _candidate_sets(
    docs: DataFrame, sets: DataFrame, groups: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the sets in the candidate ``groups``, with ``shingles`` recomputed from one text per set."""
    candidates = save_step(sets.join(groups, "node"))
    texts = select_one_row_per_document(
        docs.select("doc_id", "text"), candidates
    ).select(text_bytes().alias("text"))
    shingled = texts.mapInArrow(
        partial(shingle_texts, word=WORD_PATTERN, width=shingle_words),
        "set_key binary, shingles array<bigint>",
    )
    return save_step(
        shingled.join(candidates, "set_key").select("group", *SET_COLUMNS),
        replaces=candidates,
    )


def minhash_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    banding: Banding = DEFAULT_BANDING,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    A text's shingle set holds the 64-bit hashes of its ``shingle_words``-word n-grams, after ASCII
    lowercasing. A shorter text is a single shingle. Two documents are linked if their Jaccard similarity is
    at least ``percent`` percent. Each connected component is identified by its smallest ``doc_id``, and rows
    with that id are marked as kept.

    Null and empty texts have no shingles and are never linked. Texts are never truncated. Each input row
    produces one output row, including duplicates, and sharing an id does not link two rows. Null ids sort
    last. Extra columns are ignored, and empty input returns no rows.
    """
    if (
        shingle_words < 1
        or not 0 < percent <= 100
        or not 0 < banding.halves <= 32
        or banding.rows < 1
    ):
        raise ValueError(
            "Needs a word in a shingle, a percent from 1 to 100, and 1 to 32 halves with rows"
        )
    sketches = save_step(compute_sketches(docs, shingle_words, banding))
    sets = _distinct_sets(sketches)
    entries = build_lsh_entries(sets, banding).withColumn(
        "reach", expr(f"size * 100 div {percent}")
    )
    candidates = _candidate_sets(
        docs, sets, find_candidate_groups(entries), shingle_words
    )
    components = connected_components(
        find_verified_links(candidates, percent, block_shingles)
    )
    duplicate_sets = save_step(
        sets.join(components, "node", "left")
        .filter("component IS NOT NULL OR rows > 1")
        .select("set_key", coalesce("component", "node").alias("component"), "doc_id"),
        replaces=candidates,
    )
    min_doc_ids = duplicate_sets.groupBy("component").agg(
        F.min("doc_id").alias("leader")
    )
    id_lookup = salted_lookup_join(
        duplicate_sets.drop("doc_id"), min_doc_ids, "component", ["set_key"]
    ).drop("component")
    rows = sketches.select(
        "doc_id", "set_key", "size", col("_metadata.row_index").alias("place")
    )
    component_id = coalesce("leader", "doc_id")
    return salted_lookup_join(
        rows, save_step(id_lookup, replaces=sets), "set_key", ["doc_id", "place"]
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        equal_null("doc_id", component_id).alias("kept"),
    )
