"""Readers for corpus tables and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Spark's default minimum file split size.
MIN_TASK_BYTES = 4 * 1024 * 1024


def read_corpus(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, a single file or a directory, from any file system that Spark supports."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small to give every core a task. Larger inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        df.repartition(parallelism) if size_bytes < parallelism * MIN_TASK_BYTES else df
    )


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file on the driver, resolving relative paths against ``$TOKENIZER_DIR``.

    The contents are serialized with the tasks, so executors do not need access to the file.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
