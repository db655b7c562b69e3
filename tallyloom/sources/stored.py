"""Job output tables with atomic commits.

Spark's ``overwrite`` clears a folder before writing to it, and its ``append`` duplicates rows on retry.
Each write here therefore goes to a new numbered folder, such as ``books/000003-replace``, and becomes visible
only once its commit file exists. Readers load the latest committed ``replace`` plus any later appends or
upserts. Nothing is overwritten or deleted: a job can read the table it is about to replace, and a failed
job leaves the previous version intact. Each table supports one writer at a time.

All job writes go through this module, so it is the only place to change to adopt a transactional table format.
"""

import json
import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from tallyloom.functions.numbers import to_exact_decimal
from tallyloom.operators.joins import semi_join, anti_join
from tallyloom.operators.ordering import latest_n_per_key
from tallyloom.session import create_constant_table, new_scratch_folder
from tallyloom.sources import files

log = logging.getLogger(__name__)

COMMIT_FILE = "_commit.json"
MAX_PENDING_UPSERTS = 12


class _Write(NamedTuple):
    """Metadata for a single write, parsed from its folder name."""

    path: str
    number: int
    mode: str
    label: str

    @classmethod
    def at(cls, path: str) -> "_Write":
        number, mode, *label_parts = path.rpartition("/")[2].split("-", 2)
        return cls(path, int(number), mode, "".join(label_parts))


def _has_same_rows(new_df: DataFrame, old_df: DataFrame) -> bool:
    """Compare row counts and checksums without shuffling rows. Hashing the JSON captures null positions."""
    signed_df = new_df.withColumn("_sign", lit(1)).unionByName(
        old_df.withColumn("_sign", lit(-1))
    )
    row = struct(*new_df.columns)
    checksum = F.sum(to_exact_decimal(xxhash64(row, to_json(row))) * col("_sign"))
    return not any(signed_df.agg(F.sum("_sign"), checksum).first())


def _apply_upserts(
    base_df: DataFrame, upserts: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    versioned_dfs = (
        df.withColumn("_write", lit(index)) for index, df in enumerate(upserts)
    )
    changes = reduce(DataFrame.unionByName, versioned_dfs)
    latest_changes = (
        latest_n_per_key(changes, keys, ["_write"]) if len(upserts) > 1 else changes
    )
    upserted_df = latest_changes.filter(~col("_deleted")).select(*base_df.columns)
    return anti_join(base_df, changes, keys, match_nulls=True).unionByName(upserted_df)


class StoredTable:
    """A versioned table called ``name`` in an output folder.

    A write can carry a label, such as a micro-batch id, that acts as an idempotency key: later writes with
    the same label are skipped, so retries are safe.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.path = f"{folder}/{name}"

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        candidates = self._writes(f"*-{label}") if label else []
        return any(
            write.label == label and self._is_committed(write) for write in candidates
        )

    def last_write(self) -> tuple[int, str]:
        """Return the number and label of the last committed write, or ``(0, "")`` if there is none."""
        last = next(filter(self._is_committed, reversed(self._writes())), None)
        return (last.number, last.label) if last else (0, "")

    def folders(self) -> list[str]:
        """Return the folders of the current table version, for tools that read the files directly."""
        return [write.path for write in self._current()]

    def read(
        self, only: DataFrame | None = None, within: Column | None = None
    ) -> DataFrame:
        """Read the table as of its last commit, optionally restricted to the keys in ``only``.

        ``within`` is a predicate on key columns that is pushed down to the file scan.
        """

        def load_filtered(writes: Sequence[_Write]) -> DataFrame:
            df = (
                self._load(writes)
                if within is None
                else self._load(writes).filter(within)
            )
            return df if only is None else semi_join(df, only, only.columns)

        if not (writes := self._current()):
            raise FileNotFoundError(f"No table has been written to {self.path}")
        if writes[-1].mode != "upsert":
            return load_filtered(writes)
        base_df, *upserts = (load_filtered([write]) for write in writes)
        return _apply_upserts(base_df, upserts, self._commit_record(writes[-1])["keys"])

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with this schema if it does not exist yet."""
        return (
            self.read()
            if self.exists()
            else create_constant_table(self.spark, [], schema)
        )

    def read_appends(
        self, schema: StructType | str, after: int = 0, through: float = math.inf
    ) -> DataFrame:
        """Read the rows added to an append-only table by the writes numbered in ``(after, through]``."""
        writes = [
            write
            for write in self._writes()
            if after < write.number <= through and self._is_committed(write)
        ]
        return (
            self._load(writes)
            if writes
            else create_constant_table(self.spark, [], schema)
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        label: str = "",
    ) -> None:
        """Replace the table's contents with ``df``."""
        if not self.has(label):
            self._write(
                df, "replace", label, partition_by=partition_by, file_format=file_format
            )

    def replace_with_file(self, lines: DataFrame, name: str) -> None:
        """Replace the table with one text file, concatenated from ordered part files written in parallel."""
        parts_folder = new_scratch_folder(self.spark)
        folder = self._next_folder("replace", "")
        lines.write.text(parts_folder, compression="none")
        files.concat_part_files(self.spark, parts_folder, f"{folder}/{name}")
        files.remove_folder(self.spark, parts_folder)
        self._commit(folder, lines.schema, "text")

    def replace_if_changed(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> bool:
        """Replace the table unless it already contains exactly these rows. Return whether it was replaced."""
        if self.exists() and _has_same_rows(df, self.read()):
            return False
        self.replace(df, partition_by)
        return True

    def append(
        self, df: DataFrame, partition_by: Sequence[str] = (), label: str = ""
    ) -> None:
        """Append rows. Must not be mixed with upserts on the same table."""
        if not self.has(label):
            self._write(df, "append", label, partition_by=partition_by)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        label: str = "",
        deleted: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Upsert rows by key, deleting those where the flag column ``deleted`` is true.

        Only the changes are written, until enough accumulate to justify compacting them into a new snapshot.
        """
        if self.has(label):
            return
        if deleted:
            changes = df.withColumnRenamed(deleted, "_deleted")
        else:
            changes = df.withColumn("_deleted", lit(False))
        if 0 < len(self._current()) <= MAX_PENDING_UPSERTS:
            self._write(changes, "upsert", label, keys, partition_by)
        else:
            base_df = self.read_or_empty(changes.drop("_deleted").schema)
            self._write(
                _apply_upserts(base_df, [changes], keys),
                "replace",
                label,
                partition_by=partition_by,
            )

    def _writes(self, pattern: str = "[0-9]*-{replace,append,upsert}*") -> list[_Write]:
        """List the matching writes, including uncommitted ones, oldest first."""
        paths = files.glob(self.spark, f"{self.path}/{pattern}")
        return sorted(map(_Write.at, paths), key=lambda write: write.number)

    def _is_committed(self, write: _Write) -> bool:
        return files.exists(self.spark, f"{write.path}/{COMMIT_FILE}")

    def _current(self) -> list[_Write]:
        """List the committed writes, starting from the latest ``replace``."""
        current = []
        for write in filter(self._is_committed, reversed(self._writes())):
            current.append(write)
            if write.mode == "replace":
                break
        return current[::-1]

    def _commit_record(self, write: _Write) -> dict:
        return json.loads(files.read_text(self.spark, f"{write.path}/{COMMIT_FILE}"))

    def _load(self, writes: Sequence[_Write]) -> DataFrame:
        """Load the rows of these writes, using one scan per partitioning scheme."""
        paths_by_partitioning = defaultdict(list)
        for write in writes:
            paths_by_partitioning[
                tuple(self._commit_record(write)["partition_by"])
            ].append(write.path)
        latest_commit = self._commit_record(writes[-1])
        schema = StructType.fromJson(latest_commit["schema"])
        # Without this option, Spark's partition discovery supports only one root path at a time.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        dfs = (
            reader.load(paths, latest_commit["format"], schema)
            for paths in paths_by_partitioning.values()
        )
        return reduce(DataFrame.unionByName, dfs).select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        folder = self._next_folder(mode, label)
        df.write.save(folder, file_format, partitionBy=list(partition_by) or None)
        self._commit(folder, df.schema, file_format, keys, partition_by)

    def _next_folder(self, mode: str, label: str) -> str:
        number = 1 + max((write.number for write in self._writes()), default=0)
        return f"{self.path}/{number:06d}-{mode}" + (f"-{label}" if label else "")

    def _commit(
        self,
        folder: str,
        schema: StructType,
        file_format: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        record = {
            "format": file_format,
            "keys": list(keys),
            "partition_by": list(partition_by),
            "schema": schema.jsonValue(),
        }
        files.create_text(self.spark, f"{folder}/{COMMIT_FILE}", json.dumps(record))
        log.info("Committed %s", folder)


def publish(folder: str, partition_by: Sequence[str] = (), **tables: DataFrame) -> None:
    """Replace each named table in ``folder``, in the order given."""
    for name, df in tables.items():
        StoredTable(df.sparkSession, folder, name).replace(df, partition_by)
