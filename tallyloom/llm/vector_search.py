"""Exact top-k inner product search over a vector-approximation file (Weber, Schek and Blott, 1998).

Each dimension is quantized into equal-frequency cells, and a vector is approximated by its cell indices. These
give lower and upper bounds on its score for any query. An upper bound on the score plays the role of a lower
bound on distance.

The filter phase scans the approximations in place, once per block of queries, without reading exact vectors.
Each task tracks a per-query threshold, a score that enough rows are guaranteed to reach, and emits only the
vectors that could reach it. The refinement phase fetches those candidates by id, in descending order of upper
bound, until the ``k``-th result is final. Duplicate vectors are indexed only once.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    first,
    floor,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nth_value,
    percentile_approx,
    posexplode,
    rank,
    row_number,
    sha1,
    transform,
    unhex,
    when,
)

from tallyloom.llm.tasks.approximations import (
    quantize_vectors,
    compute_exact_scores,
    scan_cells,
)
from tallyloom.operators.joins import lookup_join, semi_join
from tallyloom.operators.ordering import first_n_per_key, running_total
from tallyloom.session import save_step

# Each block of queries is broadcast, so limit its number of vector components and rows.
BLOCK_COMPONENTS = 2 * 1024 * 1024
MAX_BLOCK_ROWS = 32_768
# The per-query fetch limit grows by this factor in each round of the refinement phase.
FETCH_GROWTH_FACTOR = 8


def quantize_embeddings(embeddings: DataFrame, scale: int = 1_024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each ``embedding`` component.

    Rows are dropped if the embedding is null or has a null or non-finite component. Components are clamped to
    the 64-bit range. Rows with duplicate or null ids are kept. Other columns are ignored.
    """
    components = col("embedding").cast("array<double>")
    valid_embeddings = embeddings.filter(
        forall(components, lambda x: F.abs(x) < float("inf"))
    )
    vector = transform(components, lambda x: floor(x * scale))
    return valid_embeddings.select(col("vec_id").cast("bigint"), vector.alias("vector"))


@dataclass(frozen=True)
class ApproximationFile:
    """An index of integer vectors, persisted to shared storage and reusable across searches."""

    # One row per distinct ``vector``, with its hash ``key``, numeric ``entry`` id, ``first_id`` and ``cells``.
    # Parquet's columnar layout lets the cells be read without the exact vectors.
    entries: DataFrame
    # The ``key`` and ``vec_id`` of every input row.
    rows: DataFrame
    # Cell boundaries for each dimension.
    marks: np.ndarray
    block_rows: int

    @classmethod
    def build(
        cls, vectors: DataFrame, bits: int = 8, block_rows: int | None = None
    ) -> "ApproximationFile":
        """Index the output of ``quantize_embeddings`` with ``2 ** bits`` cells per dimension, fitted to all rows.

        ``bits`` and ``block_rows`` (queries per block) affect read volume and scan count, but never the results.
        """
        if not 1 <= bits <= 8:
            raise ValueError("A cell number must have 1 to 8 bits")
        rows = save_step(
            vectors.withColumn("key", unhex(sha1(col("vector").cast("string"))))
        )
        first_id = coalesce(F.min("vec_id"), lit(2**63 - 1)).alias("first_id")
        unique_vectors = save_step(
            rows.groupBy("key").agg(first("vector").alias("vector"), first_id)
        )
        num_vectors = unique_vectors.count()
        value = col("value").cast("double")
        quantiles = percentile_approx(
            value, [cell / 2**bits for cell in range(1, 2**bits)], 2 * 2**bits
        )
        # Missing dimensions are treated as 0.
        padding = when(count("*") < num_vectors, 0.0)
        low = least(F.min(value), padding)
        high = greatest(F.max(value), padding)
        by_dimension = unique_vectors.select(
            posexplode("vector").alias("dimension", "value")
        ).groupBy("dimension")
        edge_rows = sorted(
            by_dimension.agg(concat(array(low), quantiles, array(high))).collect()
        )
        cell_edges = np.array([edges for _, edges in edge_rows]).reshape(
            len(edge_rows), 2**bits + 1
        )

        @arrow_udf("binary")
        def encode_cells(batch: pa.Array) -> pa.Array:
            return quantize_vectors(batch, cell_edges)

        entries = unique_vectors.withColumns(
            {"entry": monotonically_increasing_id(), "cells": encode_cells("vector")}
        )
        block_rows = block_rows or min(
            BLOCK_COMPONENTS // (len(cell_edges) + 1) + 1, MAX_BLOCK_ROWS
        )
        return cls(
            save_step(entries, replaces=unique_vectors),
            rows.drop("vector"),
            cell_edges,
            block_rows,
        )

    def _candidates(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top-``k`` candidate entries, ranked (``place``) by score upper bound (``most``)."""
        cells = self.entries.select("entry", "first_id", "cells")
        block_results = []
        for block_start in range(1, max(queries.count(), 1) + 1, self.block_rows):
            block = queries.filter(
                col("query").between(block_start, block_start + self.block_rows - 1)
            )
            broadcast_block = queries.sparkSession.sparkContext.broadcast(
                block.select("query", "sought").toArrow()
            )
            scan = partial(scan_cells, queries=broadcast_block, marks=self.marks, k=k)
            block_results.append(
                cells.mapInArrow(
                    scan, "query bigint, entry bigint, least double, most double"
                )
            )
        by_query = Window.partitionBy("query")
        by_lower_bound = by_query.orderBy(desc("least")).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return save_step(
            reduce(DataFrame.union, block_results)
            .withColumn("floor", nth_value("least", k).over(by_lower_bound))
            .filter("floor IS NULL OR most >= floor")
            .withColumn(
                "place", row_number().over(by_query.orderBy(desc("most"), "entry"))
            )
            .select("query", "entry", "most", "place")
        )

    def _fetch(self, candidates: DataFrame, queries: DataFrame) -> DataFrame:
        """Compute the exact ``score`` of each candidate ``query`` and ``entry`` pair."""

        @arrow_udf("bigint")
        def inner_product(vectors: pa.Array, query_vectors: pa.Array) -> pa.Array:
            return compute_exact_scores(vectors, query_vectors)

        pairs = lookup_join(
            candidates, self.entries.drop("cells"), ["entry"], "inner"
        ).join(queries, "query")
        score = inner_product("vector", "sought")
        is_same = col("vector") == col("sought")
        return pairs.select(
            "query",
            "query_id",
            "key",
            "first_id",
            score.alias("score"),
            is_same.alias("is_same"),
        )

    def _best_entries(self, queries: DataFrame, k: int) -> DataFrame:
        pending = self._candidates(queries, k)
        best = None
        fetch_limit = 2 * k
        while True:
            scored = self._fetch(pending.filter(col("place") <= fetch_limit), queries)
            scored = scored if best is None else scored.union(best.drop("rank"))
            best = save_step(
                first_n_per_key(
                    scored, ["query"], [desc("score"), "first_id"], k, "rank"
                )
            )
            thresholds = best.filter(col("rank") == k).select("query", "score")
            pending = (
                pending.filter(col("place") > fetch_limit)
                .join(thresholds, "query")
                .filter("most >= score")
            )
            if pending.isEmpty():
                return best
            pending = save_step(pending.drop("score"))
            fetch_limit = fetch_limit * FETCH_GROWTH_FACTOR

    def top_k(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return up to ``k`` matches with the highest inner product for each query from ``quantize_embeddings``.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. One row with the
        query's id and vector is excluded as a self-match; other rows that share either remain candidates. Ties
        are broken by ascending id, nulls last. Missing dimensions are treated as 0, and scores are clamped to
        the 64-bit range. The result is empty if there are no queries or the index is empty.
        """
        query_rows = queries.selectExpr(
            "vec_id AS query_id",
            "vector AS sought",
            "monotonically_increasing_id() AS row",
        )
        best = self._best_entries(
            save_step(running_total(save_step(query_rows), "query", "row").drop("row")),
            k + 1,
        )
        by_id = asc_nulls_last("vec_id")
        is_first_copy = rank().over(Window.partitionBy("key").orderBy(by_id)) == col(
            "place"
        )
        matched_rows = first_n_per_key(
            semi_join(self.rows, best.select("key").distinct(), ["key"]),
            ["key"],
            [by_id],
            k + 1,
            "place",
        )
        hits = lookup_join(
            best,
            matched_rows.withColumn("is_first_copy", is_first_copy),
            ["key"],
            "inner",
        )
        neighbors = hits.filter(
            "NOT (is_same AND is_first_copy AND vec_id <=> query_id)"
        )
        ranked = first_n_per_key(
            neighbors, ["query"], [desc("score"), by_id], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")
