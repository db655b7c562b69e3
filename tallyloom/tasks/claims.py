"""Resolve a range of consecutive claims on a first-come, first-served basis."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, compress, groupby
from operator import itemgetter, or_

import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.tasks.chunks import iter_chunks

# A range that inherits more keys than this has too many cases to summarise.
MAX_INPUTS = 10
SUMMARY_TYPE = pa.struct(
    dict.fromkeys(["range", "field", "value", "input"], pa.int64())
    | {"taken": pa.binary()}
)

# A field index and the id that represents one of the field's values.
ClaimKey = tuple[int, int]


def _iter_decisions(
    start_id: int, claims: Iterable[tuple[int, ...]]
) -> Iterator[bool | None]:
    taken_keys, undecided_keys = set(), set()
    for first_claim_ids in claims:
        keys = list(enumerate(first_claim_ids))
        if not taken_keys.isdisjoint(keys):
            yield False
        elif min(first_claim_ids) < start_id or not undecided_keys.isdisjoint(keys):
            undecided_keys.update(keys)
            yield None
        else:
            taken_keys.update(keys)
            yield True


def resolve_claims(
    claims: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Add a ``granted`` column to claims sorted by id; it is null if it depends on an earlier chunk.

    The first column is the claim id. Each remaining column represents one requested value, encoded as the
    id of the earliest unresolved claim to that value.
    """
    for chunk in iter_chunks(claims, chunk_rows):
        ids, *key_columns = (column.to_numpy().tolist() for column in chunk.columns)
        granted = pa.array(_iter_decisions(ids[0], zip(*key_columns)), pa.bool_())
        yield from chunk.append_column("granted", granted).to_batches()


def _simulate_all_cases(
    claims: pa.Table,
) -> tuple[list[ClaimKey], dict[ClaimKey, int], list[int]] | None:
    """Return a sorted range's inherited keys, and the cases in which each key is taken and each claim granted.

    Bit ``n`` of a case indicates whether the ``n``-th inherited key is taken. A set of cases is a bitmask with
    one bit per case, so all cases are evaluated in one pass. Return ``None`` if too many keys are inherited.
    """
    inputs = sorted(_get_flagged_keys(claims, "inherited"))
    if len(inputs) > MAX_INPUTS:
        return None
    cases = range(2 ** len(inputs))
    taken_masks = {
        key: sum(1 << case for case in cases if case >> bit & 1)
        for bit, key in enumerate(inputs)
    }
    granted_masks = []
    for keys in _iter_claim_keys(claims):
        granted_masks.append(
            (2 ** len(cases) - 1)
            & ~reduce(or_, (taken_masks.get(key, 0) for key in keys))
        )
        for key in keys:
            taken_masks[key] = taken_masks.get(key, 0) | granted_masks[-1]
    return inputs, taken_masks, granted_masks


def _select_id_and_keys(claims: pa.Table) -> pa.Table:
    return claims.select(range(claims.column_names.index("range")))


def _iter_claim_keys(claims: pa.Table) -> Iterator[list[ClaimKey]]:
    columns = (
        column.to_numpy().tolist() for column in _select_id_and_keys(claims).columns[1:]
    )
    return (list(enumerate(row)) for row in zip(*columns))


def _get_flagged_keys(claims: pa.Table, flag_column: str) -> set[ClaimKey]:
    flags = pc.list_flatten(claims[flag_column]).to_numpy().tolist()
    return set(compress(chain.from_iterable(_iter_claim_keys(claims)), flags))


def summarise_range(claims: pa.Table) -> pa.Table:
    """Return each key a range inherits as an ``input`` or passes on, with the cases where it is ``taken``."""
    inputs, taken_masks, _ = _simulate_all_cases(
        claims.sort_by(claims.column_names[0])
    ) or ([], None, None)
    rows = [
        (
            claims["range"][0].as_py(),
            *key,
            inputs.index(key) if key in inputs else None,
            taken_masks and taken_masks[key].to_bytes(2 ** len(inputs) // 8 + 1),
        )
        for key in {*inputs, *_get_flagged_keys(claims, "passed_on")}
    ]
    return pa.Table.from_struct_array(pa.array(rows, SUMMARY_TYPE))


def resolve_range_cases(
    summaries: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the actual ``case`` of each ``range`` whose inherited keys are all resolved, given sorted summaries."""
    is_taken, cases = {}, {}
    rows = chain.from_iterable(batch.to_pylist() for batch in summaries)
    for range_id, range_rows in groupby(rows, itemgetter("range")):
        range_rows = {(row["field"], row["value"]): row for row in range_rows}
        inputs = {
            row["input"]: is_taken[key]
            for key, row in range_rows.items()
            if row["input"] is not None
        }
        if None not in inputs.values() and all(
            row["taken"] for row in range_rows.values()
        ):
            cases[range_id] = sum(bit << position for position, bit in inputs.items())
        for key, row in range_rows.items():
            is_taken[key] = (
                int.from_bytes(row["taken"]) >> cases[range_id] & 1
                if range_id in cases
                else None
            )
    yield pa.record_batch(
        [pa.array(column, pa.int64()) for column in (list(cases), cases.values())],
        ["range", "case"],
    )


def resolve_range_claims(claims: pa.Table) -> pa.Table:
    """Add ``granted`` to a range's claims; it is null if the range inherits keys and its ``case`` is unknown."""
    claims, case = claims.sort_by(claims.column_names[0]), claims["case"][0].as_py()
    if case is None and pc.any(pc.list_flatten(claims["inherited"])).as_py():
        decisions = pa.nulls(len(claims), pa.bool_())
    else:
        decisions = pa.array(
            [bool(mask >> (case or 0) & 1) for mask in _simulate_all_cases(claims)[-1]]
        )
    return _select_id_and_keys(claims).append_column("granted", decisions)
