"""Generate a dirty copy of the sample tables with synthetic data quality issues for testing.

The copy contains nulls, edge-case values, mistyped JSON fields, skewed keys, many duplicate rows and sparse IDs.
"""

import json
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tallyloom.sources.schemas import SCHEMAS

LOG_TABLES = (
    "site_events",
    "book_requests",
    "member_requests",
    "link_requests",
    "vote_attempts",
)
# Non-nullable columns, in addition to each table's first column.
REQUIRED_COLUMNS = {
    "site_events": ["occurred_at"],
    "books": ["pos", "title"],
    "book_requests": ["requested_at"],
    "members": ["username", "password_hash"],
    "member_requests": ["requested_at"],
    "link_requests": ["requested_at"],
    "vote_attempts": ["round_no", "voted_at"],
    "fetched_responses": ["response_kind", "url", "fetched_at"],
    "stored_files": ["site_id", "file_kind", "saved_at"],
}
# For each column group, about a third of the rows are set to the same value to create a hot key.
SKEWED_COLUMNS = {
    "subscribers": [["monthly_charges"], ["total_charges"]],
    "orders": [["o_custkey"]],
    "passengers": [["fare"]],
    "funnel_days": [["campaign_id"]],
    "site_events": [["visitor_id"], ["outcome"]],
    "books": [["title"], ["author"]],
    "book_requests": [["book_id"], ["title", "author"]],
    "members": [["username"], ["email"]],
    "member_requests": [["login_name"], ["email"]],
    "link_requests": [["email"]],
    "vote_attempts": [["member_id"], ["book_id"]],
    "fetched_responses": [["url"], ["query_title", "query_author"]],
    "stored_files": [["site_id"]],
}
EDGE_CASE_VALUES = {
    pa.string(): [
        "",
        " ",
        "\t\N{IDEOGRAPHIC SPACE}",
        "x",
        "%s $1 \\",
        '"q", <b>&amp;',
        "line\n",
        "😀" * 81,
    ],
    pa.float64(): [math.nan, math.inf, -math.inf, -0.0, -3.5, 1e-9, 1e9],
    pa.int32(): [-1, 0, 2, 1_000_000],
    pa.int64(): [-1, 0, 3_000_000_000],
}
EDGE_CASE_JSON_VALUES = [
    None,
    True,
    0,
    -7,
    2.5,
    "",
    " ",
    "7",
    "😀",
    [],
    [None],
    [["a"]],
    {},
    {"value": 1},
]
NULL_FRACTION = 0.05
EDGE_CASE_FRACTION = 0.04


def _replace_column(table: pa.Table, column: str, values: pa.Array) -> pa.Table:
    return table.set_column(table.column_names.index(column), column, values)


def _inject_skew(
    table: pa.Table, columns: list[str], rng: np.random.Generator
) -> pa.Table:
    hot_key_index = pc.index(table[columns[0]].is_valid(), True).as_py()
    row_indices = np.where(
        rng.random(len(table)) < 1 / 3, hot_key_index, np.arange(len(table))
    )
    for column in columns:
        table = _replace_column(table, column, table[column].take(row_indices))
    return table


def _inject_nulls(table: pa.Table, column: str, rng: np.random.Generator) -> pa.Table:
    row_indices = pa.array(
        np.arange(len(table)), mask=rng.random(len(table)) < NULL_FRACTION
    )
    return _replace_column(table, column, table[column].take(row_indices))


def _inject_edge_cases(
    table: pa.Table, column: str, rng: np.random.Generator
) -> pa.Table:
    if table[column].type not in EDGE_CASE_VALUES:
        return table
    choices = pa.array(EDGE_CASE_VALUES[table[column].type], table[column].type)
    edge_values = choices.take(rng.integers(len(choices), size=len(table)))
    return _replace_column(
        table,
        column,
        pc.if_else(
            rng.random(len(table)) < EDGE_CASE_FRACTION, edge_values, table[column]
        ),
    )


def _corrupt_types(value, rng: np.random.Generator):
    if rng.random() < EDGE_CASE_FRACTION:
        return EDGE_CASE_JSON_VALUES[rng.integers(len(EDGE_CASE_JSON_VALUES))]
    if isinstance(value, list):
        return [_corrupt_types(element, rng) for element in value]
    if isinstance(value, dict):
        return {
            key: _corrupt_types(field_value, rng) for key, field_value in value.items()
        }
    return value


def _corrupt_payload(payload: str | None, rng: np.random.Generator) -> str | None:
    """With 50% probability, randomly replace values in a valid JSON payload with values of arbitrary types."""
    try:
        return (
            json.dumps(_corrupt_types(json.loads(payload), rng))
            if payload and rng.random() < 0.5
            else payload
        )
    except json.JSONDecodeError:
        return payload


def _widen_id_range(table: pa.Table, column: str) -> pa.Table:
    """Remap IDs to span from negative values to well beyond the 32-bit range, preserving their order."""
    ids = table[column].to_numpy() - pc.min(table[column]).as_py()
    return _replace_column(table, column, pa.array(ids + (ids // 50 - 1) * 2**36))


def write_dirty_copy(sample_dir: Path, folder: Path) -> None:
    """Copy every sample table to ``folder``, injecting data quality issues and shuffling the rows."""
    rng = np.random.default_rng(0)
    for table_name in SCHEMAS:
        table = pq.read_table(sample_dir / f"{table_name}.parquet")
        id_column, *other_columns = table.column_names
        if table_name in LOG_TABLES:
            # Rows that share an ID must remain exact duplicates, so deduplicate first and add duplicates last.
            table = table.take(np.unique(table[id_column], return_index=True)[1])
        for columns in SKEWED_COLUMNS.get(table_name, ()):
            table = _inject_skew(table, columns, rng)
        if "payload" in other_columns:
            payloads = [
                _corrupt_payload(payload, rng)
                for payload in table["payload"].to_pylist()
            ]
            table = _replace_column(table, "payload", pa.array(payloads))
        for column in other_columns:
            if column not in REQUIRED_COLUMNS.get(table_name, ()):
                table = _inject_nulls(
                    _inject_edge_cases(table, column, rng), column, rng
                )
        row_indices = np.arange(len(table))
        if table_name in LOG_TABLES:
            table = _widen_id_range(table, id_column)
            row_indices = np.concatenate(
                [row_indices, np.zeros(len(table) // 2, int), row_indices[::9]]
            )
        elif table_name == "books":
            table = _widen_id_range(table, "pos")
        pq.write_table(
            table.take(rng.permutation(row_indices)), folder / f"{table_name}.parquet"
        )
