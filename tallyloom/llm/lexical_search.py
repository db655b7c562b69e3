"""BM25 lexical search in integer arithmetic that scores each distinct bag of words only once.

A document's score depends only on its frequencies of the query terms and on its length normalization factor
``m``, so documents are restricted to the query vocabulary at scan time. Documents with the same bag and ``m``
(compared by hash, then by value) form an equivalence class. Each class is scored once, and only the top
classes are expanded to their members, by ascending id. A million duplicates thus cost the same to score as one.

Query items are processed in blocks of bounded size, with one corpus scan per block. No text is shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    floor,
    length,
    lit,
    ln,
    size,
    xxhash64,
    zeroifnull,
)

from tallyloom.functions.numbers import to_exact_decimal, integer_divide
from tallyloom.llm.tasks.bags import (
    InvertedItemIndex,
    find_top_k_classes,
    texts_to_bags,
)
from tallyloom.llm.tasks.batches import sizes_to_offsets
from tallyloom.llm.words import lower_ascii, text_bytes, tokenize
from tallyloom.operators.ordering import (
    collect_in_order,
    first_n_per_key,
    running_total,
)
from tallyloom.session import save_step

# Matches runs of digits, ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Size limit for each broadcast block of items. A block may exceed it by the terms of one item.
BLOCK_BYTES = 16 * 1024 * 1024
POSTING_BYTES = 16


class BM25Params(NamedTuple):
    """BM25 parameters: ``saturation`` is ``k1`` in tenths, and ``length_share`` is ``b`` in hundredths."""

    saturation: int = 8
    length_share: int = 90


DEFAULT_BM25_PARAMS = BM25Params()


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the items' distinct ``item_id`` and ``term`` pairs in blocks. Always yields at least one block."""
    term = explode(array_distinct(tokenize(lower_ascii("text"), TERM_PATTERN)))
    postings = items.select("item_id", term.alias("term")).withColumn(
        "term", col("term").cast("binary")
    )
    postings = save_step(postings.distinct().withColumn("lot", xxhash64("item_id")))
    size_bytes = zeroifnull(F.sum(length("term") + POSTING_BYTES)).alias("size")
    if postings.agg(size_bytes).first().size <= block_bytes:
        yield postings.toArrow()
        return
    cumulative_sizes = running_total(
        postings.groupBy("lot").agg(size_bytes), "through", "lot", weight="size"
    )
    block_ids = cumulative_sizes.selectExpr(
        "lot", f"(through - size) div {block_bytes} AS block"
    )
    postings = save_step(
        postings.join(block_ids, "lot").sortWithinPartitions("block"), replaces=postings
    )
    for (block_id,) in postings.select("block").distinct().collect():
        yield postings.filter(col("block") == block_id).toArrow()


def build_bags_of_words(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return ``doc_id``, length ``n``, in-vocabulary ``terms`` and their ``tf`` for each row with any term."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        vocabulary.cast(pa.large_binary())
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    return texts.mapInArrow(
        partial(texts_to_bags, word=TERM_PATTERN, vocabulary=broadcast_vocabulary),
        f"doc_id {texts.dtypes[0][1]}, n bigint, terms array<int>, tf array<int>",
    ).filter(col("n") > 0)


def group_identical_bags(bags: DataFrame, k: int) -> DataFrame:
    """Group by ``m``, ``terms`` and ``tf``, collecting each group's ``k`` smallest ids as ``members``.

    Larger ids cannot reach an item's top ``k``, so each task shuffles at most ``k`` rows per class.
    Rows are sorted by hash first, so the bags themselves are compared only when their hashes are equal.
    """
    bag_cols = ["m", "terms", "tf"]
    hashed_df = bags.filter(size("terms") > 0).select(
        "doc_id", xxhash64(*bag_cols).alias("hash"), *bag_cols
    )
    top_k_df = first_n_per_key(
        hashed_df, ["hash", *bag_cols], [asc_nulls_last("doc_id")], k, "place"
    )
    return (
        top_k_df.groupBy("hash", *bag_cols)
        .agg(collect_in_order("doc_id", "place").alias("members"))
        .drop("hash")
    )


def _compute_term_weights(bags: DataFrame, num_docs: int, num_terms: int) -> np.ndarray:
    doc_frequencies = (
        bags.select(explode("terms").alias("term")).groupBy("term").count()
    )
    idf = floor(1_000 * ln(lit(2.0 * num_docs + 2) / (2 * col("count") + 1)))
    idf_table = doc_frequencies.select("term", idf.alias("weight")).toArrow()
    weights = np.zeros(num_terms, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _search_block(
    docs: DataFrame, postings: pa.Table, id_type: str, k: int, scoring: BM25Params
) -> DataFrame:
    """Return each task's top classes for one block of items as ``item_id``, ``score`` and ``members``."""
    terms = postings["term"].combine_chunks().dictionary_encode()
    items = (
        postings["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    bags = save_step(build_bags_of_words(docs, terms.dictionary))
    num_docs, total_length = bags.agg(count("*"), zeroifnull(F.sum("n"))).first()
    index = InvertedItemIndex(
        weights=_compute_term_weights(bags, num_docs, len(terms.dictionary)),
        starts=sizes_to_offsets(np.bincount(terms.indices)),
        items=items.indices.to_numpy()[np.argsort(terms.indices.to_numpy())],
        item_ids=items.dictionary,
    )
    relative_length = integer_divide(
        to_exact_decimal(col("n") * scoring.length_share) * num_docs, lit(total_length)
    )
    classes = group_identical_bags(
        bags.withColumn("m", 100 - scoring.length_share + relative_length), k
    )
    # Broadcast a plain tuple: classes are pickled by name, which executors without this library cannot resolve.
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))
    return classes.mapInArrow(
        partial(
            find_top_k_classes,
            block=broadcast_index,
            k=k,
            saturation=scoring.saturation,
        ),
        f"item_id {id_type}, score bigint, members {dict(classes.dtypes)['members']}",
    )


def bm25_search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: BM25Params = DEFAULT_BM25_PARAMS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0 as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` holds the queries as ``item_id`` and ``text``. Terms are matches of ``TERM_PATTERN`` after ASCII
    lowercasing. Let ``N`` be the number of documents with any term, ``L`` their total term count, and ``df`` a
    term's document frequency. In a document of ``n`` terms, that term contributes its IDF weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))`` times ``10**9 tf div (1000 tf + saturation m)``, where
    ``m = 100 - length_share + (length_share n N div L)``. Repeated terms in an item count once.

    Null and empty texts have no terms, and long texts are never truncated. Ties are broken by ascending id,
    nulls last. Every row of ``docs`` counts as a document, including duplicates. Rows of ``items`` that share
    an id, including null, form one item. Other columns are ignored. If either input is empty, so is the result.
    ``block_bytes`` controls how many times the documents are scanned and never affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    id_type = items.select("item_id").dtypes[0][1]
    block_dfs = (
        _search_block(docs, block, id_type, k, scoring)
        for block in _iter_item_blocks(items, block_bytes)
    )
    hits = reduce(DataFrame.union, block_dfs).select(
        "item_id", "score", explode("members").alias("doc_id")
    )
    ranked_df = first_n_per_key(
        hits, ["item_id"], [desc("score"), asc_nulls_last("doc_id")], k, "rank"
    )
    return ranked_df.select("item_id", "rank", "doc_id", "score")
