"""Versioned Parquet tables that support replace and upsert without overwriting files.

A table may have an initial file at ``<folder>/<name>.parquet``. Every write creates a new numbered
directory under ``<folder>/<name>/`` and is committed once Spark writes its ``_SUCCESS`` marker, so
a failed job leaves the previous version readable. Each table supports one writer at a time.

A version is a full snapshot (``whole``), a delta merged with existing rows by revision
(``changes``), or a delta that replaces matching rows unconditionally (``winners``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year

from marketpanel.operators.skew import fits_broadcast
from marketpanel.operators.upsert import (
    REVISION,
    merge_batch,
    merge_revisions,
    merge_with_actions,
    get_latest_revisions,
    add_revision_to_schema,
    add_action_to_schema,
    with_revision,
)
from marketpanel.schemas import DATE, Table
from marketpanel.storage import files
from marketpanel.storage.scratch import create_scratch_folder, store_with_metrics

# Pending versions are merged on read, so a table is compacted once it reaches the limit on pending
# versions or on consecutive groups of the same kind. A batch larger than MAX_PENDING_SHARE of the
# table is merged immediately.
MAX_PENDING_CHANGES = 16
MAX_PENDING_VERSION_GROUPS = 4
MAX_PENDING_SHARE = 0.2

# Every refresh rewrites its tables and retains the previous versions, so storage use adds up.
COMPRESSION = "zstd"

_VERSION_PATTERN = re.compile(r"(\d{8})-(whole|changes|winners)")


def _group_consecutive_versions(paths: Sequence[str]) -> list[tuple[str, list[str]]]:
    """Group consecutive version paths of the same kind."""
    return [
        (kind, list(group))
        for kind, group in groupby(paths, lambda p: p.rpartition("-")[2])
    ]


class TableReader:
    """Read tables from one or more directories. Later directories hold newer versions."""

    def __init__(self, spark: SparkSession, *folders: str) -> None:
        self.spark = spark
        self.folders = list(
            dict.fromkeys(str(folder).rstrip("/") for folder in folders)
        )
        self._row_counts: dict[str, int] = {}

    def exists(self, table: Table) -> bool:
        """Return whether the table has an initial file or any committed version."""
        return any(self._current_paths(table))

    def read(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Read the current rows. A missing table raises, or reads as empty if ``missing_ok``."""
        return self.read_with_revisions(table, missing_ok).drop(REVISION)

    def read_with_revisions(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Read the current rows with their revision, which is null unless an upsert wrote them."""
        snapshot, pending = self._current_paths(table)
        if not snapshot and not pending:
            if missing_ok:
                return with_revision(table.of(self.spark, []), order=())
            raise FileNotFoundError(
                f"no table {table.name} in {', '.join(self.folders)}"
            )
        df = self._scan(table, *snapshot) if snapshot else None
        for kind, paths in _group_consecutive_versions(pending):
            for batch_paths in [paths] if kind == "changes" else zip(paths):
                batch_df = self._scan(table, *batch_paths)
                if df is None:
                    df = (
                        get_latest_revisions(batch_df, table.keys)
                        if kind == "changes"
                        else batch_df
                    )
                else:
                    merge = merge_revisions if kind == "changes" else merge_batch
                    df = merge(
                        df, batch_df, table.keys, self._count(table, batch_paths)
                    )
        return df

    def stored_columns(self, table: Table) -> list[str]:
        """Return the columns present in the files. Reads fill missing columns with null."""
        snapshot, pending = self._current_paths(table)
        stored_df = self.spark.read.parquet(
            *snapshot, *pending, recursiveFileLookup=True
        )
        return [name.lower() for name in stored_df.columns]

    def _scan(self, table: Table, *paths: str) -> DataFrame:
        # Partition discovery adds a year column to tables that are partitioned by year.
        stored_df = self.spark.read.schema(add_revision_to_schema(table).ddl).parquet(
            *paths
        )
        return stored_df.drop("year") if table.by_year else stored_df

    def _count(self, table: Table, paths: Sequence[str]) -> int:
        """Count the rows in the given versions. Versions are immutable, so counts are cached."""
        for path in set(paths) - set(self._row_counts):
            self._row_counts[path] = self._scan(table, path).count()
        return sum(self._row_counts[path] for path in paths)

    def _versions(self, folder: str, name: str) -> list[str]:
        children = files.list_child_names(self.spark, f"{folder}/{name}")
        return [child for child in children if _VERSION_PATTERN.fullmatch(child)]

    def _current_paths(self, table: Table) -> tuple[list[str], list[str]]:
        """Return the latest committed snapshot, if any, and the deltas after it, oldest first."""
        pending: list[str] = []
        for folder in reversed(self.folders):
            for version in reversed(self._versions(folder, table.name)):
                path = f"{folder}/{table.name}/{version}"
                if not files.exists(self.spark, f"{path}/_SUCCESS"):
                    continue
                if version.endswith("whole"):
                    return [path], pending
                pending.insert(0, path)
            initial_path = f"{folder}/{table.name}.parquet"
            if files.exists(self.spark, initial_path):
                return [initial_path], pending
        return [], pending


class Warehouse(TableReader):
    """Read tables from ``data_dir`` and write new versions to ``output_dir``.

    Pass the same directory for both to update it in place. Without ``output_dir`` the job is a dry
    run: it writes to a scratch directory that lasts for the lifetime of the application.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        super().__init__(spark, data_dir, output_dir or create_scratch_folder(spark))
        self.output_dir = self.folders[-1]

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new snapshot of the table and return them as stored."""
        stored_df = self._write(
            table, self.next_version(table.name), table.conform(rows)
        )
        return table.conform(stored_df)

    def amend(
        self, table: Table, rows: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Upsert ``rows`` as a delta on the table's key and return them as stored.

        For each key, the row with the highest ``order`` takes precedence regardless of write
        order. This makes late and redelivered batches safe, as streaming requires.
        """
        return self._append(table, with_revision(rows, order), "changes")

    def overrule(
        self, table: Table, updates_df: DataFrame, rows: int
    ) -> DataFrame | None:
        """Upsert a batch of ``rows`` records, one per key and each with its revision.

        A small batch is written as a delta. A batch whose keys can't be broadcast, or that is a
        large fraction of the table, would slow down every read, so it is merged into a new snapshot.

        If the keys can't be broadcast, the merge needs a shuffle. Each row's ``action`` is then
        stored with it and those rows are returned, saving the caller a second merge. This path
        keeps the highest revision per key, so it also accepts duplicate keys in the batch.
        All other paths return None.
        """
        if not fits_broadcast(updates_df, rows):
            stored_df = self.read_with_revisions(table, missing_ok=True)
            merged_df = merge_with_actions(
                stored_df, updates_df, table.keys, rows, table.by_year
            )
            return self.replace(
                add_action_to_schema(add_revision_to_schema(table)), merged_df
            ).drop(REVISION)
        if rows <= MAX_PENDING_SHARE * self._count(
            table, self._current_paths(table)[0]
        ):
            self._append(table, updates_df, "winners")
        else:
            stored_df = self.read_with_revisions(table, missing_ok=True)
            self.replace(
                add_revision_to_schema(table),
                merge_batch(stored_df, updates_df, table.keys, rows),
            )
        return None

    def compact(self, table: Table) -> None:
        """Merge any pending deltas into a new snapshot."""
        if self._current_paths(table)[1]:
            self.replace(add_revision_to_schema(table), self.read_with_revisions(table))

    def superseded(self, table: Table) -> list[str]:
        """List versions that new reads no longer need. Cleanup is left to the directory's owner."""
        snapshot = self._current_paths(table)[0]
        folder = f"{self.output_dir}/{table.name}"
        paths = [
            f"{folder}/{version}"
            for version in self._versions(self.output_dir, table.name)
        ]
        return (
            paths[: paths.index(snapshot[0])]
            if snapshot and snapshot[0] in paths
            else []
        )

    def next_version(self, name: str, kind: str = "whole") -> str:
        """Return the next version path for ``name``, never reusing an uncommitted write's number."""
        versions = self._versions(self.output_dir, name)
        next_number = int(versions[-1].split("-")[0]) + 1 if versions else 1
        return f"{self.output_dir}/{name}/{next_number:08d}-{kind}"

    def _append(self, table: Table, rows: DataFrame, kind: str) -> DataFrame:
        path = self.next_version(table.name, kind)
        write = partial(self._write, table, path)
        stored_df, metrics = store_with_metrics(
            write, add_revision_to_schema(table).conform(rows), rows=count("*")
        )
        self._row_counts[path] = metrics["rows"]
        pending = self._current_paths(table)[1]
        if (
            len(pending) >= MAX_PENDING_CHANGES
            or len(_group_consecutive_versions(pending)) >= MAX_PENDING_VERSION_GROUPS
        ):
            self.compact(table)
        return stored_df.drop(REVISION)

    def _write(self, table: Table, path: str, rows: DataFrame) -> DataFrame:
        writer = rows.write
        if table.by_year and path.endswith("whole"):
            sorted_df = rows.withColumn("year", year(DATE)).sortWithinPartitions(
                "year", *table.keys
            )
            writer = sorted_df.write.partitionBy("year")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(path, compression=COMPRESSION)
        return self._scan(table, path)


def scan_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table's current rows from ``data_dir`` using its declared schema."""
    return TableReader(spark, data_dir).read(table)
