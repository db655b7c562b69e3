"""Greedily allocate a small number of slots within one block of an owner's claims.

A block has one row per claim, plus one per slot (``place``) whose ``end`` time is known at the start of the block.
"""

import numpy as np
import pyarrow as pa

MIN_TIMESTAMP = -(2**63)


def _extract_claims_and_end_times(block: pa.Table) -> tuple[pa.Table, dict[int, int]]:
    slots = block.filter(block["place"].is_valid())
    claims = block.filter(block["place"].is_null()).sort_by("rank")
    return claims, dict(zip(slots["place"].to_pylist(), slots["end"].to_pylist()))


def summarise_block(block: pa.Table, place: int) -> pa.Table:
    """For each ``rank`` at which a slot may become free, return its last ``end`` in the block and ``next`` rank.

    Lower-numbered slots have priority, so this slot skips the claims assigned to them.
    """
    claims, end_by_slot = _extract_claims_and_end_times(block)
    ranks, next_ranks, starts, ends = (
        claims[name].to_numpy().copy() for name in ("rank", "next", "start", "end")
    )
    for lower_slot in range(place if len(claims) else 0):
        index = np.searchsorted(starts, end_by_slot[lower_slot])
        while index < len(claims):
            next_rank, next_ranks[index], ends[index] = (
                next_ranks[index],
                ranks[index] + 1,
                MIN_TIMESTAMP,
            )
            index = next_rank - ranks[0]
    last_index = np.where(next_ranks <= ranks[-1:], next_ranks, ranks) - ranks[:1]
    for _ in range(len(claims).bit_length()):
        last_index = last_index[last_index]
    return pa.table(
        {
            "owner": claims["owner"],
            "rank": ranks,
            "next": next_ranks[last_index],
            "end": ends[last_index],
        }
    )


def admit_block_claims(block: pa.Table) -> pa.Table:
    """Return the ``start`` of each admitted claim, with the number of slots ``left`` and the ``next_free`` time."""
    claims, end_by_slot = _extract_claims_and_end_times(block)
    active_ends, admitted = list(end_by_slot.values()), []
    for owner, start, end in zip(
        *(claims[name].to_pylist() for name in ("owner", "start", "end"))
    ):
        active_ends = [end_time for end_time in active_ends if end_time > start]
        if len(active_ends) < len(end_by_slot):
            active_ends.append(end)
            admitted.append(
                (owner, start, len(end_by_slot) - len(active_ends), min(active_ends))
            )
    columns = np.array(admitted, np.int64).reshape(-1, 4).T
    return pa.table(dict(zip(("owner", "start", "left", "next_free"), columns)))
