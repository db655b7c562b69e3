"""Check that results are unchanged when a job is rerun or Spark recomputes stages after executor loss."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyloom.registry import JOBS, QUERIES
from tallyloom.sql_statements import load_statements
from tests.helpers import (
    assert_same_table,
    lose_shuffle_files,
    run_sql,
    read_stored_rows,
)

# These jobs split hot keys, salt joins or run Python logic that depends on row order within a partition.
ORDER_SENSITIVE_JOBS = [
    "member_registration",
    "reset_code_audit",
    "thinker_works",
    "vote_intake",
]


@pytest.mark.parametrize("name", ORDER_SENSITIVE_JOBS)
def test_recomputed_stages_produce_same_rows(crowded, data_dir, name):
    sample_dir = data_dir / "sf0.001"
    result_df = QUERIES[name](crowded, str(sample_dir))
    for _ in range(2):
        lose_shuffle_files(crowded)
        assert_same_table(
            result_df.toArrow(), run_sql(sample_dir, load_statements()[name])
        )


def test_jobs_are_idempotent_when_rerun_on_their_own_output(spark, data_dir, tmp_path):
    def find_changed_tables(job_name: str) -> list[str]:
        output_dir, snapshots = tmp_path / job_name, []
        for _ in range(2):
            JOBS[job_name](
                spark, [str(output_dir), str(data_dir / "sf0.001")], str(output_dir)
            )
            tables = (table_dir.name for table_dir in output_dir.glob("[a-z]*"))
            snapshots.append(
                {
                    table: sorted(
                        map(repr, read_stored_rows(spark, str(output_dir), table))
                    )
                    for table in tables
                }
            )
        return [
            table
            for table in snapshots[1]
            if snapshots[0].get(table) != snapshots[1][table]
        ]

    with ThreadPoolExecutor(6) as pool:
        changed_tables = sum(pool.map(find_changed_tables, JOBS), [])
    # cover_outcomes is a per-run report, and the second run has no covers left to refresh.
    assert changed_tables == ["cover_outcomes"]
