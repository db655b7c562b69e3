"""Regroup a partition's Arrow batches into fixed-size chunks."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield the rows of ``batches``, in order, as tables of at most ``size`` rows."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += batch.num_rows
        while row_count >= size:
            table = pa.Table.from_batches(pending)
            yield table.slice(0, size)
            pending = table.slice(size).to_batches()
            row_count = row_count - size
    if row_count:
        yield pa.Table.from_batches(pending)
