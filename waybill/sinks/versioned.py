"""A versioned table with immutable data files and atomic writes.

    _versions/_write=<base version>-<unique>/[fecha_proceso=20250214/]part-*.parquet
    _commits/0000000007/version.json

Each write goes to a new folder, and the commit log records which folders make up each version.
Data is written once and never moved; commits, rollbacks and time travel only touch metadata.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import StringType, StructField, StructType

from waybill.sinks.commit_log import Change, CommitLog, Transaction, Version
from waybill.sinks.folders import Folder
from waybill.sinks.manifest import AMEND, APPEND, MERGE, REPLACE, Manifest, Write
from waybill.sinks.partitioned import PartitionedTable, restore_empty_partition_values
from waybill.sinks.retention import ExpiryResult, delete_expired_folders
from waybill.sinks.snapshot import SnapshotTable
from waybill.sinks.table import VERSIONS, FileTable, LayoutError, OutputExistsError

COMMITS, WRITE = "_commits", "_write"
# Write folder for the data a table held before it was converted to a versioned table.
ADOPTED_WRITE_DIR = f"{WRITE}=0-adopted"
# Name of the single partition of an unpartitioned table.
ROOT_PARTITION = ""
FOLDER_SCHEMA = f"{WRITE} string, partition string, needed_from int"


@dataclass(frozen=True)
class VersionedTable(FileTable):
    """A versioned table, optionally partitioned by `partition_by`. Supports concurrent writers.

    Tables with the same `log_path` and different names can be committed atomically. Each path
    belongs to exactly one name in one log. Reads use the latest version unless `at` pins another.
    If `at` is a transaction, reads include its uncommitted writes and the transaction is
    responsible for committing them; otherwise each write commits on its own.
    """

    partition_by: tuple[str, ...] = ()
    name: str = "table"
    log_path: str | None = None
    at: Version | Transaction | None = None

    @cached_property
    def log(self) -> CommitLog:
        return CommitLog(
            Folder(self.spark, self.log_path or (self.folder / COMMITS).path)
        )

    @property
    def partition(self) -> Column:
        """Column expression for each row's partition name."""
        return (
            self._plain(self.folder).partition
            if self.partition_by
            else lit(ROOT_PARTITION)
        )

    def pinned(self, version: int | str | None = None) -> VersionedTable:
        """Return the table pinned to a version or release, defaulting to the current latest."""
        return replace(
            self, at=self.log.latest() if version is None else self.log.version(version)
        )

    def stored_partitions(self) -> dict[str, list[Write]]:
        """Map each non-empty partition to the writes that hold its rows."""
        return self._manifest(self.at or self.log.latest()).visible()

    def has_data(self) -> bool:
        return bool(self.stored_partitions())

    def check_layout(self) -> None:
        """Raise if the path holds an unversioned table or does not match the commit log."""
        manifest = self.log.latest().tables.get(self.name)
        if self.folder.has_data() or (
            not manifest and (self.folder / VERSIONS / ADOPTED_WRITE_DIR).exists()
        ):
            raise LayoutError(
                f"{self.path} holds a table without versions; adopt it first"
            )
        if manifest and not (self.folder / VERSIONS).exists():
            raise LayoutError(
                f"{self.log.folder.path} has its {self.name} not in {self.path}"
            )
        if manifest and manifest.layout != self._unwritten().layout:
            raise LayoutError(f"{self.path} is stored in another format or layout")

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of `df` belong to."""
        return (
            self._plain(self.folder).partitions_of(df)
            if self.partition_by
            else {ROOT_PARTITION}
        )

    def clashes(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that `df` would write to."""
        existing = self.stored_partitions().keys()
        return self.partitions_of(df) & existing if existing else set()

    def read(
        self,
        partitions: Collection[str] | None = None,
        version_column: str | None = None,
    ) -> DataFrame:
        """Read the table, or the given partitions, in a single scan across all writes.

        `version_column` adds the version that wrote each row, which may be a compaction.
        """
        partition_writes = self.stored_partitions()
        selected = (
            partition_writes
            if partitions is None
            else partition_writes.keys() & partitions
        )
        writes = [write for name in selected for write in partition_writes[name]]
        df = self._empty()
        version_expr = lit(None).cast("int")
        if writes:
            df = self._scan(write.folder for write in writes)
            versions_json = json.dumps(
                {_parse_write_id(write.folder): write.stored_by for write in writes}
            )
            version_expr = from_json(lit(versions_json), "map<string, int>")[col(WRITE)]
        extra_columns = [version_expr.alias(version_column)] if version_column else []
        return df.select(
            *[name for name in self.schema.names if name != version_column],
            *extra_columns,
        )

    def surviving_rows(self) -> DataFrame:
        """Read the table, skipping missing or corrupt files that would make `read` fail."""
        root = self.folder / VERSIONS
        write_lists = self.stored_partitions().values()
        folders = [write.folder for writes in write_lists for write in writes]
        folders = [folder for folder in folders if (root / folder).exists()]
        df = self._scan(folders, ignoreCorruptFiles=True) if folders else self._empty()
        return df.select(*self.schema.names)

    def changed_partitions(self, since: int) -> set[str]:
        """Return the partitions written, cleared or restored after version `since`.

        This works even if that version has expired.
        """
        last_changed = self._manifest(self.at or self.log.latest()).changed
        return {name for name, version in last_changed.items() if version > since}

    def changes_since(
        self, version: int | Version, ignore_columns: Collection[str] = ()
    ) -> DataFrame:
        """Return each distinct row whose count changed since `version`, with the delta in `change`.

        `ignore_columns` are dropped before comparing. Only changed partitions are read.
        """
        current = replace(self, at=self.at or self.log.latest())
        previous = (
            replace(self, at=version)
            if isinstance(version, Version)
            else self.pinned(version)
        )
        before = self._manifest(previous.at).changed
        after = self._manifest(current.at).changed
        changed = {name for name, _ in before.items() ^ after.items()}
        columns = [
            name
            for name in self.schema.names
            if name not in (*ignore_columns, "change")
        ]
        new_df, old_df = [
            table.read(changed).select(*columns, lit(sign).alias("change"))
            for table, sign in ((current, 1), (previous, -1))
        ]
        diff_df = (
            new_df.union(old_df).groupBy(*columns).agg(F.sum("change").alias("change"))
        )
        return diff_df.filter(col("change") != 0)

    @contextmanager
    def transaction(self, operation: str, **details: Any) -> Iterator[VersionedTable]:
        """Yield a table whose writes commit atomically on exit, or join the open transaction."""
        if isinstance(self.at, Transaction):
            yield self
            return
        with self.log.begin(operation, self.at, **details).staging() as txn:
            yield replace(self, at=txn)
        txn.commit()

    def write(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Write `df` in a single Spark write, with the same save modes as unversioned tables.

        The commit fails if a concurrent run changed a partition that this write replaces or
        creates. Appends and overwrites of an unpartitioned table are blind writes and never
        conflict; for such overwrites, the last writer wins.
        """
        self.check_layout()
        with self.transaction(mode) as table:
            if mode == "error" and (conflicts := table.clashes(df)):
                raise OutputExistsError(self.path, conflicts - {ROOT_PARTITION})
            if mode == "ignore" and (existing := table.stored_partitions()):
                if not self.partition_by:
                    return
                df = df.filter(~self.partition.isin(*existing))
            folders = table._store(df)
            is_blind_write = mode == "append" or (
                mode == "overwrite" and not self.partition_by
            )
            table._record(
                APPEND if mode == "append" else REPLACE,
                folders,
                guard=not is_blind_write,
            )

    def rewrite(
        self, df: DataFrame, partitions: Collection[str], amends: bool = False
    ) -> None:
        """Replace the contents of `partitions` with `df`, clearing those that receive no rows.

        The commit fails if a concurrent run changed any of them, even one that receives no rows.
        Set `amends` if `df` carries over existing rows; the rewrite must then be rolled back
        before the runs that wrote those rows.
        """
        self.check_layout()
        with self.transaction("rewrite") as table:
            folders = dict.fromkeys(sorted(partitions)) | table._store(df)
            table._record(AMEND if amends else REPLACE, folders)

    def clear(self, partitions: Collection[str]) -> None:
        """Remove all rows from the given partitions."""
        with self.transaction("clear") as table:
            if to_clear := table.stored_partitions().keys() & partitions:
                table._record(REPLACE, dict.fromkeys(sorted(to_clear)))

    def gather_plain_files(self) -> str:
        """Move the unversioned files at this path into one write folder and return its path.

        If interrupted, call it again to move the remaining files. `adopt` then commits the write.
        """
        for name in self.folder.names():
            if not name.startswith(("_", ".")):
                (self.folder / name).move_to(
                    self.folder / VERSIONS / ADOPTED_WRITE_DIR / name
                )
        return (self.folder / VERSIONS / ADOPTED_WRITE_DIR).path

    def adopt(self) -> None:
        """Commit the files moved by `gather_plain_files` as the table's first version."""
        with self.transaction("adopt") as table:
            table._record(REPLACE, self._folders(ADOPTED_WRITE_DIR))

    def compact(self) -> set[str]:
        """Compact each partition that spans several write folders, and return those partitions.

        The data is unchanged, so in-progress runs do not conflict and the appends can still be
        rolled back. The compaction itself fails if one of its partitions changes concurrently.
        """
        with self.transaction("compact") as table:
            fragmented = {
                name
                for name, writes in table.stored_partitions().items()
                if len(writes) > 1
            }
            table._merge(dict.fromkeys(fragmented, 0))
        return fragmented

    def compact_recent(self, fan_in: int = 8, settled_bytes: int = 1 << 30) -> set[str]:
        """Like `compact`, but merge only a partition's newest folders, once `fan_in` are small.

        This is cheap enough to run after every append; see `count_folders_to_keep`.
        """
        with self.transaction("compact") as table:
            keep_counts = {}
            for name, writes in table.stored_partitions().items():
                if len(writes) >= fan_in:
                    sizes = [
                        (self.folder / VERSIONS / write.folder).size()
                        for write in writes
                    ]
                    if (
                        keep_count := count_folders_to_keep(
                            sizes, fan_in, settled_bytes
                        )
                    ) < len(writes):
                        keep_counts[name] = keep_count
            table._merge(keep_counts)
        return set(keep_counts)

    def expire(self, retained_runs: int) -> ExpiryResult:
        """Retain the log's latest runs for rollback, and delete this table's unreferenced folders.

        This includes folders orphaned by killed runs once their base version has expired. Such
        runs can no longer commit, so no timeout is needed to distinguish them from active runs.
        """
        self.check_layout()
        self.log.expire(retained_runs)
        return self.free_expired()

    def free_expired(self) -> ExpiryResult:
        """Delete this table's folders that are only needed by already expired versions."""
        self.check_layout()
        versions = self.log.retained()
        return (
            delete_expired_folders(self._unneeded(versions))
            if versions
            else ExpiryResult()
        )

    def retained_files(self) -> DataFrame:
        """Return one row per non-empty data file in the table or its retained history.

        The columns are `partition`, `rows`, `bytes` and `needed_from`, the smallest
        `retained_runs` for which `expire` keeps the file. Rows are counted in a single scan that
        reads no data columns. The table must have at least one version.
        """
        versions = self.log.retained()
        partition_by_folder = self._needed(versions)
        num_runs = len(versions[-1].runs)
        min_runs = dict.fromkeys(partition_by_folder, num_runs + 1)
        for count in range(num_runs, -1, -1):
            after_expiry = versions[-1].retaining(count)
            readable = [
                version for version in versions if after_expiry.keeps(version.number)
            ]
            min_runs |= dict.fromkeys(self._needed([*readable, after_expiry]), count)
        folders = [
            (_parse_write_id(path), partition_by_folder[path], count)
            for path, count in min_runs.items()
        ]
        folders = self.spark.createDataFrame(folders, FOLDER_SCHEMA)

        file_columns = col("_metadata.file_name"), col("_metadata.file_size").alias(
            "bytes"
        )
        files = self._scan(min_runs).groupBy(
            WRITE, self.partition.alias("partition"), *file_columns
        )
        files = files.agg(F.count("*").alias("rows")).join(
            folders, [WRITE, "partition"]
        )
        return files.select("partition", "rows", "bytes", "needed_from")

    def _merge(self, keep_counts: Mapping[str, int]) -> None:
        """Compact partitions in one job, skipping the oldest `keep_counts[name]` folders of each."""
        if not keep_counts:
            return
        table = self._with_stored_columns()
        partition_writes = self.stored_partitions()
        folders = {
            name: [write.folder for write in partition_writes[name]]
            for name in keep_counts
        }
        df = table._scan(
            folder
            for name, count in keep_counts.items()
            for folder in folders[name][count:]
        )
        merged = table._store(df.drop(WRITE).hint("rebalance", *self.partition_by))
        kept_folders = {name: folders[name][: keep_counts[name]] for name in merged}
        change_args = (
            self.name,
            self._unwritten(),
            table.schema,
            MERGE,
            merged,
            set(merged),
            kept_folders,
        )
        self.at.changes.append(Change(*change_args))

    def _with_stored_columns(self) -> VersionedTable:
        return replace(self, schema=self._manifest(self.at).schema())

    def _scan(self, folders: Iterable[str], **options: Any) -> DataFrame:
        """Read the given folders, adding a column with each row's write ID."""
        # Partition columns go last: CSV is resolved by position, and the files do not contain them.
        ordered_fields = sorted(
            self.schema, key=lambda field: field.name in self.partition_by
        )
        schema = StructType([*ordered_fields, StructField(WRITE, StringType())])
        root = self.folder / VERSIONS
        reader = self._reader().schema(schema).options(basePath=root.path, **options)
        df = reader.load(sorted((root / folder).path for folder in folders))
        return restore_empty_partition_values(df, self.partition_by)

    def _needed(self, versions: Sequence[Version]) -> dict[str, str]:
        """Map each folder visible in `versions`, or restorable by a rollback, to its partition."""
        write_maps = [self._manifest(version).visible() for version in versions]
        write_maps.append(self._manifest(versions[-1]).writes)
        pairs = [
            (name, write)
            for write_map in write_maps
            for name, writes in write_map.items()
            for write in writes
        ]
        return {write.folder: name for name, write in pairs if write.folder}

    def _unneeded(self, versions: Sequence[Version]) -> Iterator[Folder]:
        referenced = self._needed(versions)
        referenced_write_ids = set(map(_parse_write_id, referenced))
        root = self.folder / VERSIONS
        for name in root.names():
            if (
                not name.startswith(f"{WRITE}=")
                or _parse_start_version(name) >= versions[-1].oldest
            ):
                continue
            if _parse_write_id(name) in referenced_write_ids:
                yield from (
                    root / folder
                    for folder in self._folders(name).values()
                    if folder not in referenced
                )
            else:
                yield root / name

    def _store(self, df: DataFrame) -> dict[str, str]:
        """Stage `df` in a new write folder for this transaction; return each partition's folder."""
        write_dir = f"{WRITE}={self.at.base.number}-{uuid.uuid4().hex}"
        self.at.drafts.append(self.folder / VERSIONS / write_dir)
        self._plain(self.at.drafts[-1]).write(df, "append")
        return self._folders(write_dir)

    def _folders(self, write_dir: str) -> dict[str, str]:
        if not self.partition_by:
            return {ROOT_PARTITION: write_dir}
        partition_dirs = self._plain(
            self.folder / VERSIONS / write_dir
        ).stored_partitions()
        return {
            name: f"{write_dir}/{folder}" for name, folder in partition_dirs.items()
        }

    def _record(
        self, kind: str, folders: Mapping[str, str | None], guard: bool = True
    ) -> None:
        guarded_partitions = set(folders) if guard else set()
        change = Change(
            self.name, self._unwritten(), self.schema, kind, folders, guarded_partitions
        )
        self.at.changes.append(change)

    def _manifest(self, state: Version | Transaction) -> Manifest:
        return state.tables.get(self.name) or self._unwritten()

    def _unwritten(self) -> Manifest:
        return Manifest(self.format, list(self.partition_by))

    def _plain(self, folder: Folder) -> PartitionedTable | SnapshotTable:
        table_args = self.spark, folder.path, self.schema, self.format
        if self.partition_by:
            return PartitionedTable(*table_args, self.partition_by)
        return SnapshotTable(*table_args)


def count_folders_to_keep(sizes: Sequence[int], fan_in: int, settled_bytes: int) -> int:
    """Return how many of a partition's oldest folders to exclude from compaction.

    `sizes` is ordered oldest first. Compaction takes the longest suffix of at least `fan_in`
    folders in which none reaches `settled_bytes` or is larger than the rest combined. A row's
    folder thus at least doubles in size on each rewrite, which bounds write amplification: n
    appends rewrite a row at most log2(n) times, and a large initial load is not rewritten.
    """
    if fan_in < 2:
        raise ValueError(f"a merge takes at least two folders, not {fan_in}")
    keep_count = len(sizes)
    total_bytes = 0
    max_bytes = 0
    for i in reversed(range(len(sizes))):
        if sizes[i] >= settled_bytes:
            break
        total_bytes = total_bytes + sizes[i]
        max_bytes = max(max_bytes, sizes[i])
        if len(sizes) - i >= fan_in and 2 * max_bytes <= total_bytes:
            keep_count = i
    return keep_count


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0].removeprefix(f"{WRITE}=")


def _parse_start_version(folder: str) -> int:
    return int(_parse_write_id(folder).partition("-")[0])
