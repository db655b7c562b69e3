"""Spark session configuration, and the shared checkpoint folder that jobs use to truncate lineage."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.sources import files

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show one side's partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterations and micro-batches regenerate the same code, which the default 100-entry cache would evict.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep every id they have seen in state, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Library-specific settings that select between execution plans.
# A key with more rows than this is split across tasks before it is sorted or collected.
GROUP_ROWS_CONF = "spark.tallyloom.groupRows"
# Maximum number of rows that the library asks Spark to broadcast.
BROADCAST_ROWS_CONF = "spark.tallyloom.broadcastRows"
# Approximate chunk size in bytes for parsing very large JSON or CSV documents.
CHUNK_BYTES_CONF = "spark.tallyloom.pieceBytes"
DEFAULT_LIMITS = {
    GROUP_ROWS_CONF: 65_536,
    BROADCAST_ROWS_CONF: 50_000,
    CHUNK_BYTES_CONF: 1024 * 1024,
}

# Folders created by ``save_step`` in this run. It never deletes any others.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Scratch folders allocated in the innermost ``scratch_scope``.
_SCOPED_FOLDERS: ContextVar[list[str]] = ContextVar("scoped_folders")


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    app_name: str = "tallyloom", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    settings = {**SPARK_CONF, **(overrides or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    if (
        _is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        # Streaming queries cannot coalesce the default 200 partitions, and each one has its own state store.
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def get_limit(df: DataFrame, conf_key: str) -> int:
    """Return the value of a library setting from the session of ``df``, or its default."""
    return int(df.sparkSession.conf.get(conf_key, str(DEFAULT_LIMITS[conf_key])))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            not current_dir
            or f"{configured_dir.rpartition('://')[2].rstrip('/')}/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique, unused path inside the shared folder."""
    path = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    _SCOPED_FOLDERS.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    Write or collect results inside the block, since they may be read from those folders.
    """
    token = _SCOPED_FOLDERS.set(scratch_paths := [])
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for path in scratch_paths:
            files.remove_folder(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so it is not recomputed on reuse or executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def save_step(df: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of ``materialize`` for state carried between iterations.

    A checkpoint keeps its plan's size estimate, and joins multiply estimates, so after about twenty iterations
    the estimate grows large enough to stall planning. A written table reports its actual size.

    If ``replaces`` is the result of an earlier call, its files are deleted and it can no longer be read.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark)
    df.write.parquet(path)
    saved = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_FOLDERS[saved] = path
    if replaces is not None and replaces in _MATERIALIZED_FOLDERS:
        files.remove_folder(spark, _MATERIALIZED_FOLDERS.pop(replaces))
    return saved


def create_constant_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of constants. Sent as Arrow, the rows are embedded in the plan and need no task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
