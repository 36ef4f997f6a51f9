"""Table layout with one self-contained folder per date, for consumers that read single days."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, lit, split

from waybill.schema import DATE_KEY
from waybill.sinks.folders import Folder, generate_unique_name
from waybill.sinks.partitioned import PartitionedTable
from waybill.sinks.table import (
    DRAFT_PREFIX,
    REPLACED,
    FileTable,
    LayoutError,
    OutputExistsError,
)


class DateFolderTable(FileTable):
    """A table of folders named by date key, such as `20250214`, whose files contain every column.

    Replaced folders are archived in the hidden `_replaced` folder until `expire_replaced` runs.
    """

    @property
    def partition(self) -> Column:
        """Column expression for a row's date folder name."""
        return col(DATE_KEY).cast("string")

    def stored_partitions(self) -> set[str]:
        return {name for name in self.folder.names() if name.isdigit()}

    def partition_folders(self) -> set[str]:
        return self.stored_partitions()

    def check_layout(self) -> None:
        """Raise if the path contains other data, which would be read with the date folders."""
        name = self.folder.any_visible()
        if name is not None and not name.isdigit():
            raise LayoutError(f"{self.path} holds {name}, which is no date folder")

    def clashes(self, df: DataFrame) -> set[str]:
        """Return the dates in `df` that already exist in the table."""
        conflicting_df = df.filter(
            col(DATE_KEY).isin(*map(int, self.stored_partitions()))
        )
        return {
            str(key) for (key,) in conflicting_df.select(DATE_KEY).distinct().collect()
        }

    def read(self, folder_column: str | None = None) -> DataFrame:
        """Read all dates, adding each row's source folder name as `folder_column` if given."""
        if self.folder.has_data():
            df = self._reader().option("recursiveFileLookup", True).load(self.path)
            folder_name = element_at(split("_metadata.file_path", "/"), -2)
        else:
            df = self._empty()
            folder_name = lit(None).cast("string")
        return df.withColumn(folder_column, folder_name) if folder_column else df

    def clear(self, partitions: Collection[str]) -> None:
        """Remove the given dates from the table by moving their folders to `_replaced`."""
        archive_dir = self.folder / REPLACED / generate_unique_name()
        for key in self.stored_partitions().intersection(partitions):
            (self.folder / key).move_to(archive_dir / key)

    def write(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Write `df`, applying the save mode to each date independently.

        A single Spark write puts all dates in a hidden staging folder. The staged folders (or
        files, when appending) are then moved into place. If the moves are interrupted, the next
        write completes them.
        """
        self.check_layout()
        self.recover()
        if mode == "error" and (conflicts := self.clashes(df)):
            raise OutputExistsError(self.path, conflicts)
        if mode == "ignore":
            df = df.filter(~col(DATE_KEY).isin(*map(int, self.stored_partitions())))
        df = df.select(*self.schema.names, col(DATE_KEY).alias("folder"))
        with self.folder.draft(DRAFT_PREFIX) as staging_dir:
            path = (staging_dir / "rows").path
            staging_table = PartitionedTable(
                self.spark, path, df.schema, self.format, ("folder",)
            )
            staging_table.write(df, "append")
            staging_dir.mark("_APPEND" if mode == "append" else "_REPLACE")
            self._publish(staging_dir)

    def recover(self) -> None:
        """Complete any write that was interrupted after its data was fully staged."""
        for name in self.folder.names():
            if name.startswith(DRAFT_PREFIX):
                self._publish(self.folder / name)

    def _publish(self, staging_dir: Folder) -> None:
        """Move the remaining data of a fully staged write into place. Can resume from any step."""
        markers = staging_dir.names()
        existing = self.stored_partitions()
        if "_APPEND" not in markers and "_REPLACE" not in markers:
            return
        archive_dir = (
            self.folder / REPLACED / staging_dir.path.rpartition(DRAFT_PREFIX)[2]
        )
        for name in (staging_dir / "rows").names():
            column, _, key = name.partition("=")
            if column != "folder":
                continue
            staged_partition = staging_dir / "rows" / name
            if key in existing and "_APPEND" in markers:
                for file in staged_partition.names():
                    (staged_partition / file).move_to(self.folder / key / file)
            else:
                if key in existing:
                    (self.folder / key).move_to(archive_dir / key)
                staged_partition.move_to(self.folder / key)
