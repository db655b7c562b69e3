"""Read log files as a stream and process each micro-batch with exactly-once semantics."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyloom.operators.skew import broadcast_if_small
from tallyloom.session import (
    create_constant_table,
    materialize,
    save_step,
    new_scratch_folder,
    scratch_scope,
)
from tallyloom.sources import files
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.seen_ids import SeenIds
from tallyloom.sources.stored import StoredTable
from tallyloom.sources.tables import Folders, to_folder_list
from tallyloom.tasks.copies import deduplicate_within_batches

logger = logging.getLogger(__name__)

# By default Spark ignores files over a week older than the newest one, which would skip a restored backlog.
UNLIMITED_FILE_AGE = "1000000d"


class TriggerConfig(NamedTuple):
    """Stream trigger settings. The default processes all available files in one batch and then stops.

    ``files_per_batch`` caps the batch size; files are then read by modification time, which must match the
    log order. ``every``, such as ``"30 seconds"``, keeps the stream running with that trigger interval.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()
# Callback that receives a micro-batch and the idempotency label for its writes.
BatchWriter = Callable[[DataFrame, str], None]


def read_log_stream(
    spark: SparkSession, source: Folders, log_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream the files arriving in ``<log_name>.parquet`` using the log's declared schema."""
    for path in (f"{folder}/{log_name}.parquet" for folder in to_folder_list(source)):
        if files.exists(spark, path):
            reader = spark.readStream.schema(SCHEMAS[log_name]).option(
                "maxFileAge", UNLIMITED_FILE_AGE
            )
            if trigger_config.files_per_batch:
                reader = reader.option(
                    "maxFilesPerTrigger", trigger_config.files_per_batch
                )
            # The file source needs a folder or a glob, so read a single file through a glob that matches only it.
            return reader.parquet(
                path if files.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
            )
    raise FileNotFoundError(f"No log {log_name} in {', '.join(to_folder_list(source))}")


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row seen for each key.

    Streaming ``dropDuplicates`` has no map-side combine, so a burst of duplicates would all land on one
    task. A map-side deduplication pass reduces them before the shuffle.
    """
    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def record_out_of_order_ids(
    batch: DataFrame,
    order_col: str,
    max_seen_id: int | None,
    table: StoredTable,
    label: str,
) -> None:
    """Append new ids below ``max_seen_id``, the highest id of earlier batches, to a table and log a warning.

    These rows are still evaluated, but after rows that follow them in the log, which can change the outcome.
    """
    late_ids = batch.select(
        col(order_col).alias("id"),
        lit(max_seen_id).cast("bigint").alias("judged_after"),
    )
    late_ids = late_ids.filter("id < judged_after")
    if max_seen_id is not None and (late_count := late_ids.count()):
        logger.warning(
            "%s: %d rows arrived after the id %d had been judged",
            label,
            late_count,
            max_seen_id,
        )
        table.append(late_ids, label=label)


def track_out_of_order_ids(
    batch: DataFrame, order_col: str, output: str, name: str, label: str
) -> None:
    """Maintain the id high-water mark in ``<name>_mark`` and record out-of-order ids in ``<name>_overtaken``."""
    max_id_table, out_of_order_table = (
        StoredTable(batch.sparkSession, output, f"{name}_{suffix}")
        for suffix in ("mark", "overtaken")
    )
    if max_id_table.has(label):
        return
    previous_max = max_id_table.read_or_empty("id bigint")
    record_out_of_order_ids(
        batch,
        order_col,
        previous_max.first().id if max_id_table.exists() else None,
        out_of_order_table,
        label,
    )
    max_id_table.replace(
        previous_max.union(batch.select(order_col)).agg(F.max("id").alias("id")),
        label=label,
    )


def get_checkpoint_path(output: str, name: str) -> str:
    """Return the checkpoint location that holds the named stream's offsets and state."""
    return f"{output}/_checkpoints/{name}"


def _run_query(
    stream: DataFrame,
    write_batch: BatchWriter,
    output: str,
    name: str,
    trigger_config: TriggerConfig,
) -> None:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The stream's own session may have adaptive execution, and therefore skew join handling, disabled.
        # A union uses the session of its left operand, so this moves the batch back to the caller's session.
        empty_df = create_constant_table(stream.sparkSession, [], batch.schema)
        with scratch_scope(stream.sparkSession):
            write_batch(empty_df.unionByName(batch), f"{name}.{batch_id}")

    trigger_kwargs = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", get_checkpoint_path(output, name))
        .foreachBatch(process_batch)
        .trigger(**trigger_kwargs)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stream(
    stream: DataFrame,
    write_batch: BatchWriter,
    output: str,
    name: str,
    trigger_config: TriggerConfig,
) -> None:
    """Run a stream, calling ``write_batch`` with each batch of new or updated rows and a label for its writes.

    After an interruption Spark replays the last batch under the same label, and stored tables skip labels they
    have already committed. Each batch is materialized up front, so the stream's state is updated exactly once
    regardless of how many times ``write_batch`` reads it, if at all.
    """
    _run_query(
        stream,
        lambda batch, label: write_batch(save_step(batch), label),
        output,
        name,
        trigger_config,
    )


def run_deduplicated_stream(
    stream: DataFrame,
    seen_ids: SeenIds,
    write_batch: BatchWriter,
    output: str,
    name: str,
    trigger_config: TriggerConfig,
) -> None:
    """Like ``run_stream`` for a stateless stream, but pass only rows with unseen ids to ``write_batch``.

    The ids are committed last, so a retried batch yields the same rows.
    """

    def write_new_rows(batch: DataFrame, label: str) -> None:
        if not seen_ids.table.has(label):
            new_rows = save_step(seen_ids.unseen(batch).distinct())
            write_batch(new_rows, label)
            seen_ids.add(new_rows, label)

    _run_query(stream, write_new_rows, output, name, trigger_config)


def read_state_for_batch(
    batch: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
    prune_by: str | None = None,
) -> DataFrame | None:
    """Read the table's rows for the keys in a batch, or return ``None`` if the table does not exist yet.

    A small batch's keys are broadcast, so the table is scanned once without a shuffle. The batch's min/max
    range of the key ``prune_by`` is pushed down to the scan to skip partitions and row groups outside it.
    """
    if not table.exists():
        return None
    range_filter = None
    if prune_by:
        bounds = batch.agg(
            F.min(prune_by).cast("string"), F.max(prune_by).cast("string")
        ).first()
        range_filter = col(prune_by).between(
            *(lit(bound).cast(batch.schema[prune_by].dataType) for bound in bounds)
        )
    return materialize(
        table.read(broadcast_if_small(batch.select(*keys).distinct()), range_filter)
    )


def run_and_read_table(
    spark: SparkSession,
    source: Folders,
    run_job: Callable[..., None],
    table_name: str,
    schema: str,
) -> DataFrame:
    """Run a streaming job on the available files in a new scratch folder, and read one of its output tables."""
    output = new_scratch_folder(spark)
    run_job(spark, source, output)
    return StoredTable(spark, output, table_name).read_or_empty(schema)
