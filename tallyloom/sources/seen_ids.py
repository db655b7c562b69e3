"""Track which log rows a job has already processed, using an exact, persistent set of IDs with no expiry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
)

from tallyloom.operators.id_sets import (
    WORD_BITS,
    subtract_bitmaps,
    max_id_in_word,
    build_bitmap,
    merge_bitmaps,
    filter_by_bitmap,
)
from tallyloom.operators.skew import materialize
from tallyloom.sources.stored import MAX_PENDING_UPSERTS, StoredTable

# Each stored row holds the bitmap words for 2 ** RANGE_BITS consecutive IDs.
RANGE_BITS = 16
# Up to this many ranges are pushed down to the scan as an IN filter. Above that, a min/max filter is used.
MAX_NAMED_RANGES = 1_000


def _id_range() -> Column:
    return shiftright("word", RANGE_BITS - WORD_BITS).alias("id_range")


def _group_by_id_range(ids: DataFrame) -> DataFrame:
    word = struct("word", "bits")
    aggregations = sort_array(collect_list(word)).alias("words"), F.max(
        max_id_in_word(word)
    ).alias("last_id")
    return ids.groupBy(_id_range()).agg(*aggregations).sortWithinPartitions("id_range")


class SeenIds:
    """The processed IDs of one log, stored as a table with a bitmap per ID range."""

    def __init__(self, table: StoredTable, id_column: str):
        self.table, self.id_column = table, id_column

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ID has not been added, including duplicates. ``rows`` is scanned twice.

        Only the bitmaps for the ID ranges present in ``rows`` are compared. If few IDs are new, the rows are
        not shuffled, regardless of how many have been seen before.
        """
        if not self.table.exists():
            return rows
        incoming_bitmap = materialize(build_bitmap(rows, self.id_column))
        seen_bitmap = self.table.read(within=self._is_near(incoming_bitmap)).select(
            inline("words")
        )
        unseen_bitmap = materialize(subtract_bitmaps(incoming_bitmap, seen_bitmap))
        (id_lower_bound,) = unseen_bitmap.agg(
            shiftleft(F.min("word"), WORD_BITS)
        ).first()
        candidates = rows.filter(col(self.id_column) >= lit(id_lower_bound))
        return filter_by_bitmap(candidates, self.id_column, unseen_bitmap)

    def highest(self) -> int | None:
        """Return the maximum ID added so far, or None if there is none."""
        return (
            self.table.read().agg(F.max("last_id")).first()[0]
            if self.table.exists()
            else None
        )

    def add(self, rows: DataFrame, label: str) -> None:
        """Mark the IDs of these rows as seen, periodically compacting the bitmaps from earlier appends."""
        ids = build_bitmap(rows, self.id_column)
        if len(self.table.folders()) <= MAX_PENDING_UPSERTS:
            self.table.append(_group_by_id_range(ids), label=label)
        else:
            existing_ids = self.table.read().select(inline("words"))
            self.table.replace(
                _group_by_id_range(merge_bitmaps(existing_ids.union(ids))), label=label
            )

    @staticmethod
    def _is_near(ids: DataFrame) -> Column:
        ranges = ids.select(_id_range()).distinct()
        range_ids = [range_id for (range_id,) in ranges.take(MAX_NAMED_RANGES + 1)]
        if len(range_ids) <= MAX_NAMED_RANGES:
            return col("id_range").isin(range_ids)
        return col("id_range").between(
            *ranges.agg(F.min("id_range"), F.max("id_range")).first()
        )
