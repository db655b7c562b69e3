"""Deduplicate rows within each Arrow batch."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct rows of each batch."""
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.cast(batch.schema).to_batches()
