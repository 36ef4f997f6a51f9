"""A Hive-style partitioned table whose partitions are loaded and reloaded independently."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StringType, StructType

from waybill.operators.columns import null_safe_join_condition
from waybill.schema import DATE_KEY
from waybill.sinks.folders import Folder
from waybill.sinks.table import (
    REPLACED,
    REWRITE_PREFIX,
    FileTable,
    LayoutError,
    OutputExistsError,
)

# Spark's folder name for an empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The fixed schema of Spark's binaryFile source, which is used to list data files.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class PartitionedTable(FileTable):
    """A table stored in `column=value` folders. Partition values must not be null.

    A partition name is its values joined with slashes, such as `20250214` or `20250214/EC`.
    Sets of partition names scale with the number of folders, not the number of rows.
    """

    partition_by: tuple[str, ...] = (DATE_KEY,)

    @property
    def partition(self) -> Column:
        """Column expression for a row's partition name."""
        return concat_ws("/", *[col(name).cast("string") for name in self.partition_by])

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names in `df`."""
        partition_values = df.select(*self.partition_by).distinct()
        return {name for (name,) in partition_values.select(self.partition).collect()}

    def stored_partitions(
        self, partitions: Collection[str] | None = None
    ) -> dict[str, str]:
        """Map each stored partition name to its folder, relative to the table root.

        If `partitions` is given, only those are looked up and unrelated folders are not listed.
        """
        folders = [""]
        for column in self.partition_by:
            if partitions is not None and folders != [""]:
                folders = _prune_folders(folders, partitions)
            folders = [
                f"{parent}{name}/"
                for parent in folders
                for name in (self.folder / parent).names()
                if name.startswith(f"{column}=")
            ]
        paths = {
            _parse_partition_name(folder): folder.rstrip("/") for folder in folders
        }
        return (
            paths
            if partitions is None
            else {name: paths[name] for name in paths.keys() & partitions}
        )

    def partition_folders(self) -> set[str]:
        return set(self.stored_partitions().values())

    def check_layout(self) -> None:
        """Raise if the stored partitioning differs, since writing would lose or duplicate rows."""
        folder = self.folder
        for expected in (*self.partition_by, None):
            name = folder.any_visible()
            if name is None:
                return
            actual = name.partition("=")[0] if "=" in name else None
            if actual != expected:
                columns = ", ".join(self.partition_by)
                raise LayoutError(
                    f"{folder.path} holds {name}, so it is no table by {columns}"
                )
            folder /= name

    def clashes(self, df: DataFrame) -> set[str]:
        """Return the partitions in `df` that already exist in the table."""
        existing = self.stored_partitions()
        return self.partitions_of(df) & existing.keys() if existing else set()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table in schema column order. Pass `partitions` to list only their files."""
        if partitions is None:
            paths = [self.path] if self.folder.has_data() else []
        else:
            existing = self.stored_partitions(partitions)
            paths = [
                (self.folder / relative_path).path
                for relative_path in existing.values()
            ]
        if not paths:
            return self._empty()
        # CSV columns are matched by position and the files omit partition columns, so put those last.
        ordered_fields = sorted(
            self.schema, key=lambda field: field.name in self.partition_by
        )
        reader = self._reader().schema(StructType(ordered_fields))
        df = reader.option("basePath", self.path).load(sorted(paths))
        return restore_empty_partition_values(df, self.partition_by).select(
            *self.schema.names
        )

    def files(self) -> DataFrame:
        """Return one row per data file with its partition values and `bytes`. No file is opened."""
        if not self.folder.has_data():
            return self._empty().select(
                *self.partition_by, lit(0).cast("bigint").alias("bytes")
            )
        partition_fields = [self.schema[name] for name in self.partition_by]
        schema = StructType(
            [*StructType.fromDDL(BINARY_FILE_SCHEMA), *partition_fields]
        )
        files = self.spark.read.load(self.path, "binaryFile", schema)
        files = restore_empty_partition_values(files, self.partition_by)
        return files.select(*self.partition_by, col("length").alias("bytes"))

    def write(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Save `df` in a single Spark write, applying the mode to each partition independently.

        `overwrite` replaces only the partitions present in `df` (dynamic partition overwrite),
        `append` adds files, `ignore` skips existing partitions, and `error` raises before anything
        is written if any target partition already exists.
        """
        self.check_layout()
        self.recover()
        if mode == "error" and (conflicts := self.clashes(df)):
            raise OutputExistsError(self.path, conflicts)
        if mode == "ignore":
            df = df.filter(~self.partition.isin(*self.stored_partitions()))
        self._save(
            self._gather(df), "overwrite" if mode in ("error", "ignore") else mode
        )

    def clear(self, partitions: Collection[str]) -> None:
        """Truncate the given partitions, which a dynamic overwrite with no rows cannot do."""
        for relative_path in self.stored_partitions(partitions).values():
            empty_df = self._empty().drop(*self.partition_by)
            self._writer(empty_df).mode("overwrite").save(
                (self.folder / relative_path).path
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df`, replacing stored rows that match on `keys` and inserting the rest.

        The key columns must determine the partition. `df` is evaluated several times.
        """
        self.recover()
        partitions = self.partitions_of(df)
        existing_df = self.read(partitions).alias("stored")
        unchanged_df = existing_df.join(
            df.alias("new"),
            null_safe_join_condition("stored", "new", keys),
            "left_anti",
        )
        self.rewrite(unchanged_df.unionByName(df), partitions)

    def rewrite(
        self, df: DataFrame, partitions: Collection[str], gather: bool = True
    ) -> None:
        """Replace the contents of `partitions` with `df`, which may be derived from this table.

        Replacing a folder is not atomic, and these rows cannot be reloaded from a source, so they
        are written once to a hidden staging folder and then moved into place. If the moves are
        interrupted, `recover` completes them; call it before reading the rows. Replaced folders
        written by another process are archived in `_replaced` until `expire_replaced` runs.
        `gather=False` skips the rebalance and keeps the caller's distribution of rows over files.
        """
        if not partitions:
            return
        self.check_layout()
        df = self._gather(df) if gather else df
        existing = self.stored_partitions(partitions)
        if not existing:
            self._save(df, "overwrite")
            return
        with self.folder.draft(REWRITE_PREFIX) as staging_dir:
            staging_table = replace(self, path=(staging_dir / "rows").path)
            staging_table._save(df, "append")
            for name in existing.keys() - staging_table.stored_partitions().keys():
                (staging_dir / "emptied" / existing[name]).mark("_EMPTY")
            staging_dir.mark("_READY")
            self._publish(staging_dir)

    def recover(self) -> None:
        """Complete any rewrite that was interrupted after its data was fully staged."""
        for name in self.folder.names():
            if name.startswith(REWRITE_PREFIX):
                markers = (self.folder / name).names()
                if "_READY" in markers and "_PUBLISHED" not in markers:
                    self._publish(self.folder / name)

    def _publish(self, staging_dir: Folder) -> None:
        """Move the remaining data of a fully staged write into place. Can resume from any step."""
        staged = replace(self, path=(staging_dir / "rows").path).stored_partitions()
        emptied = replace(self, path=(staging_dir / "emptied").path).stored_partitions()
        existing = self.stored_partitions(staged | emptied)
        archive_dir = (
            self.folder / REPLACED / staging_dir.path.rpartition(REWRITE_PREFIX)[2]
        )
        for name in staged | emptied:
            if name in existing:
                old_dir = self.folder / existing[name]
                if old_dir.is_own():
                    old_dir.discard()
                else:
                    old_dir.move_to(archive_dir / existing[name])
            if name in staged:
                (staging_dir / "rows" / staged[name]).move_to(
                    self.folder / staged[name]
                )
        staging_dir.mark("_PUBLISHED")

    def _gather(self, df: DataFrame) -> DataFrame:
        """Rebalance so each small partition gets one task and one file; AQE splits large ones."""
        return df.select(*self.schema.names).hint("rebalance", *self.partition_by)

    def _save(self, df: DataFrame, mode: str) -> None:
        writer = self._writer(df.select(*self.schema.names)).partitionBy(
            *self.partition_by
        )
        writer.option("partitionOverwriteMode", "dynamic").mode(mode).save(self.path)


def restore_empty_partition_values(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Restore empty strings in partition columns, which Spark reads back as null."""
    string_columns = [
        name for name in partition_by if df.schema[name].dataType == StringType()
    ]
    return df.withColumns({name: coalesce(name, lit("")) for name in string_columns})


def _prune_folders(folders: list[str], partitions: Collection[str]) -> list[str]:
    """Return the folders that are ancestors of any of the given partitions."""
    prefixes = {
        name[:i] for name in partitions for i, char in enumerate(name) if char == "/"
    }
    return [folder for folder in folders if _parse_partition_name(folder) in prefixes]


def _parse_partition_name(folder: str) -> str:
    values = [segment.partition("=")[2] for segment in folder.rstrip("/").split("/")]
    return "/".join(
        "" if value == HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )
