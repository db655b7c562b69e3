"""Track the maximum serial number in use as numbers close to it are deleted."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa


@dataclass
class _SerialRange:
    """Consecutive serial numbers allocated together, or a single pre-existing one (``is_initial``)."""

    first: int
    last: int
    is_initial: bool


def find_max_serial_decreases(
    events: Iterable[pa.RecordBatch], floor: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position ``at`` and negative ``step`` of each deletion that lowers the maximum serial number.

    The input starts with the initial numbers above ``floor``, ascending and with a null ``at``. Deletions follow
    in order, each with the count of preceding ``additions``. Additions are never processed individually.
    """
    ranges = [_SerialRange(floor, floor, True)]
    freed = set()
    additions = 0
    for batch in events:
        decreases = []
        for event in batch.to_pylist():
            serial = event["number"]
            if event["at"] is None:
                ranges.append(_SerialRange(serial, serial, True))
                continue
            if added_count := event["additions"] - additions:
                ranges.append(
                    _SerialRange(
                        ranges[-1].last + 1, ranges[-1].last + added_count, False
                    )
                )
            previous_max = ranges[-1].last
            additions = event["additions"]
            serial_range = ranges[
                bisect_right(ranges, serial, key=lambda r: r.first) - 1
            ]
            if (
                serial <= serial_range.last
                and event["frees_initial" if serial_range.is_initial else "frees_added"]
            ):
                freed.add(serial)
            while ranges[-1].last in freed:
                freed.remove(ranges[-1].last)
                ranges[-1].last -= 1
                if ranges[-1].last < ranges[-1].first:
                    ranges.pop()
            if ranges[-1].last < previous_max:
                decreases.append(
                    {"at": event["at"], "step": ranges[-1].last - previous_max}
                )
        if decreases:
            yield pa.RecordBatch.from_pylist(decreases)
