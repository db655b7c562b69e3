"""Tests for reading tables, CSV files and JSON documents, and for writing output tables."""

import json
import os
from collections import Counter
from datetime import UTC
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from tallyloom.session import (
    CHUNK_BYTES_CONF,
    materialize,
    save_step,
    scratch_scope,
    get_shared_folder,
)
from tallyloom.sources import csv_files
from tallyloom.sources import stored as stored_module
from tallyloom.sources.csv_files import parse_csv_records, scan_csv
from tallyloom.sources.json_documents import build_bundle_lines, build_metrics_bundle
from tallyloom.sources.stored import StoredTable, publish
from tallyloom.sources.tables import read_saved_files, read_table
from tests.helpers import (
    START_TIME,
    books,
    get_file_mtimes,
    get_physical_plan,
    rows,
    override_spark_conf,
    write_tables,
)


def test_csv_headers_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Extra,Full Name,SibSp\nx,"Lee, ""Al""", 2\ny,, \n')
    path = str(tmp_path / "a.csv")
    schema = "sib_sp int, name string, port string"
    df = scan_csv(spark, path, schema, headers={"name": "Full Name"}, optional=["port"])
    assert rows(df) == [(None, None, None), (2, 'Lee, "Al"', None)]
    with pytest.raises(ValueError, match="no column name"):
        scan_csv(spark, path, schema)
    with pytest.raises(PySparkException):
        scan_csv(spark, path, "extra int").collect()


def test_csv_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,0.5\n")
    assert scan_csv(spark, str(tmp_path / "a.csv")).dtypes == [
        ("a", "int"),
        ("b", "double"),
    ]


def test_csv_preserves_newlines_in_quoted_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,age\n"Lee,\nAl",3\nBo,4\n')
    df = scan_csv(
        spark, str(tmp_path), "line bigint, name string, age int", line_number="line"
    )
    assert rows(df) == [(1, "Lee,\nAl", 3), (2, "Bo", 4)]


def test_csv_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    for name, values in {"1.csv": range(1, 21), "2.csv": range(21, 301)}.items():
        (tmp_path / name).write_text(
            "value\n" + "".join(f"{value}\n" for value in values)
        )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        numbered_rows = rows(
            scan_csv(spark, str(tmp_path), "line bigint, value int", line_number="line")
        )
    assert numbered_rows == [(value, value) for value in range(1, 301)]


@pytest.mark.parametrize("named_files", [2, 1])
def test_single_line_and_multiline_csv_files_are_split(
    spark, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr(csv_files, "MAX_NAMED_FILES", named_files)
    values_by_file = {
        "1 é%.csv": ["a\nb"] * 40,
        "2.csv": list(map(str, range(300))),
        "3.csv": ["c\n\nd", "e"],
    }
    for name, values in values_by_file.items():
        (tmp_path / name).write_text(
            "value\n" + "".join(f'"{value}"\n' for value in values)
        )
    with override_spark_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "1000", CHUNK_BYTES_CONF: "100"}
    ):
        numbered_rows = rows(
            scan_csv(
                spark, str(tmp_path), "line bigint, value string", line_number="line"
            )
        )
        partition_sizes = rows(
            scan_csv(spark, str(tmp_path)).groupBy(spark_partition_id()).count(),
            "count",
        )
    assert numbered_rows == list(enumerate(sum(values_by_file.values(), []), start=1))
    assert max(partition_sizes) < (300,)


def test_parses_csv_records_from_string_column(spark):
    long_field = "x," * 50_000
    text = f'\nh1,h2\r\n\r\n"a\r\n\nb","say ""hi"""\r\n"", \n,\nlone\rreturn\n"{long_field}"'
    files_df = spark.createDataFrame(
        [(1, text), (2, None), (3, "only,header\n")], "id int, text string"
    )
    assert rows(parse_csv_records(files_df, "text"), "record_no fields") == [
        (1, ["a\r\n\nb", 'say "hi"']),
        (2, [None, " "]),
        (3, [None, None]),
        (4, ["lone\rreturn"]),
        (5, [long_field]),
    ]


def test_reads_documents_from_directory(spark, source):
    contents = {
        "7/12.json": "[1]",
        "7/13.json": "",
        "40.json": "[\n2]",
        "my site/list 1.json": '["中"]',
    }
    for name, text in contents.items():
        path = Path(source, "book_list", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
        os.utime(path, (START_TIME.replace(tzinfo=UTC).timestamp(),) * 2)
    file_rows = rows(
        read_saved_files(spark, source, "book_list"),
        "save_no site_id saved_at payload file_id",
    )
    *numbered_files, named_file = (row[:-1] for row in file_rows)
    assert numbered_files == [
        (12, 7, START_TIME, "[1]"),
        (13, 7, None, ""),
        (40, 40, START_TIME, "[\n2]"),
    ]
    assert named_file[3] == '["中"]'
    assert len({row[-1] for row in file_rows}) == len(contents)


def test_read_table_uses_first_directory_containing_table(spark, source, output):
    write_tables(source, books=books("a", "b"))
    publish(output, books=read_table(spark, source, "books").filter("book_id = 'b'"))
    assert rows(read_table(spark, [output, source], "books"), "book_id") == [("b",)]
    assert read_table(spark, [source, output], "books").count() == 2
    with pytest.raises(FileNotFoundError, match="members"):
        read_table(spark, [output, source], "members")


def test_failed_write_preserves_existing_table(spark, output):
    table = StoredTable(spark, output, "numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        fail_on_last_row = when(col("id") < 8, 1).otherwise(
            raise_error("made-up failure")
        )
        table.replace(spark.range(9).withColumn("id", fail_on_last_row))
    assert rows(table.read()) == [(0,), (1,)]
    table.replace(table.read().filter("id > 0"))
    assert rows(table.read()) == [(1,)]


def test_labelled_writes_are_idempotent(spark, output):
    table = StoredTable(spark, output, "numbers")
    for label in ("batch.1", "batch.1", "batch.11", "late-batch.2", "batch.2"):
        table.append(spark.range(1), label=label)
    assert table.read().count() == 4


def test_empty_and_partitioned_tables_preserve_schema(spark, output):
    df = spark.createDataFrame([("007", 1)], "part string, value bigint")
    table = StoredTable(spark, output, "parts")
    table.replace(df.limit(0), partition_by=["part"])
    assert table.read().dtypes == df.dtypes
    table.append(df, partition_by=["part"])
    table.append(df, partition_by=["part"])
    assert rows(table.read()) == [("007", 1)] * 2


def test_appends_with_same_partitioning_use_single_scan(spark, output):
    input_rows = [("007", 1), (None, 2), ("a/b", 2)]
    df = spark.createDataFrame(input_rows, "part string, value bigint")
    table = StoredTable(spark, output, "parts")
    for batch_df in (df, df.limit(0), df, df):
        table.append(batch_df, partition_by=["part"])
    assert get_physical_plan(table.read()).count("FileScan") == 1
    assert rows(table.read().filter("part = '007'")) == [("007", 1)] * 3
    for partition_cols in (["value"], []):
        table.append(df, partition_by=partition_cols)
    assert Counter(rows(table.read())) == Counter(input_rows * 5)


def test_compaction_preserves_upserts_and_deletes(spark, output, monkeypatch):
    monkeypatch.setattr(stored_module, "MAX_PENDING_UPSERTS", 2)
    table = StoredTable(spark, output, "state")
    expected = {}
    operations = [
        ("a", False),
        (None, False),
        ("a", True),
        ("b", False),
        (None, False),
        ("a", False),
    ]
    for step, (key, is_deleted) in enumerate(operations):
        changes_df = spark.createDataFrame(
            [(key, step, is_deleted)], "key string, step int, gone boolean"
        )
        table.upsert(changes_df, ["key"], deleted="gone")
        expected[key] = None if is_deleted else step
        remaining = {
            name: value for name, value in expected.items() if value is not None
        }
        assert dict(table.read().collect()) == remaining
        filtered_df = table.read(only=spark.sql("SELECT 'a' AS key"))
        assert dict(filtered_df.collect()) == {
            name: remaining[name] for name in remaining.keys() & {"a"}
        }
        assert len(table.folders()) <= 3


def test_unchanged_table_is_not_rewritten(spark, output):
    table = StoredTable(spark, output, "numbers")
    assert table.replace_if_changed(spark.range(3))
    mtimes_before = get_file_mtimes(output)
    assert not table.replace_if_changed(spark.range(3).repartition(2))
    assert get_file_mtimes(output) == mtimes_before
    assert table.replace_if_changed(spark.range(3).union(spark.range(1)))


def test_metrics_bundle_and_bundle_lines_contain_all_rows_in_order(spark):
    sections = {
        "none": spark.range(0),
        "many": spark.range(10_001).repartition(3),
        "one": spark.range(1),
    }
    expected = {
        "overview": {"id": 0},
        "none": [],
        "many": [{"id": n} for n in range(10_001)],
        "one": [{"id": 0}],
    }
    assert (
        json.loads(build_metrics_bundle(spark.range(1), sections).first().document)
        == expected
    )
    joined_lines = "".join(
        line for (line,) in build_bundle_lines(spark.range(1), sections).collect()
    )
    assert json.loads(joined_lines) == expected


def test_large_section_is_sorted_in_parallel_and_written_to_single_file(spark, output):
    numbers_df = spark.range(1_000_000).select((col("id") * 7_919 % 500_000).alias("n"))
    lines_df = build_bundle_lines(
        spark.range(1), {'"é"': numbers_df, "none": spark.range(0)}
    )
    assert max(rows(lines_df.groupBy(spark_partition_id()).count(), "count")) < (
        400_000,
    )
    StoredTable(spark, output, "report").replace_with_file(lines_df, "report.json")
    (report_path,) = Path(output).rglob("report.json")
    expected = {
        "overview": {"id": 0},
        '"é"': [{"n": n // 2} for n in range(1_000_000)],
        "none": [],
    }
    assert json.loads(report_path.read_text(encoding="utf-8")) == expected


def test_scratch_scope_removes_only_files_created_inside_it(spark):
    outer_df = save_step(spark.range(3))
    with scratch_scope(spark):
        inner_paths = [
            Path(name.removeprefix("file:"))
            for name in save_step(outer_df).inputFiles()
        ]
        assert all(map(Path.exists, inner_paths))
    assert not any(map(Path.exists, inner_paths))
    assert outer_df.count() == 3


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    materialized_df = materialize(spark.range(3))
    assert get_file_mtimes(checkpoint_dir).keys() - mtimes_before.keys()
    assert materialized_df.count() == 3


def test_shared_folder_follows_checkpoint_dir_changes(tmp_path):
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: (
            f"file:{checkpoint_dirs[-1]}/run" if checkpoint_dirs else None
        ),
        setCheckpointDir=checkpoint_dirs.append,
    )
    for name in ("first", "first", "second"):
        session = SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": f"{tmp_path}/{name}"}
        )
        assert get_shared_folder(session) == f"file:{tmp_path}/{name}/run"
    assert len(checkpoint_dirs) == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
