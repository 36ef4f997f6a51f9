"""An unpartitioned snapshot table, stored as plain files that any tool can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.sinks.folders import SUCCESS_MARKER, Folder
from waybill.sinks.table import REPLACED, REWRITE_PREFIX, FileTable, OutputExistsError

# Overwrite progress markers: new data staged, old files moved out, new files published.
READY = "_READY"
CLEARED = "_CLEARED"
PUBLISHED = "_PUBLISHED"


class SnapshotTable(FileTable):
    """An unpartitioned table. Partial output from an interrupted write does not count as data.

    An overwrite writes its rows once, to a hidden staging folder, and then swaps the files. If it
    is interrupted at any point, `read` returns either all old rows or all new rows, and the next
    write completes the swap. Other tools can detect an incomplete swap by the missing `_SUCCESS`.
    Use `VersionedTable` for reads during a write or for concurrent writers.
    """

    def data_paths(self) -> list[str]:
        """Return the paths of the folders that hold the table's current data files."""
        staging_dir = self._unfinished()
        if staging_dir is None:
            return [self.path]
        staged_path = (staging_dir / "rows").path
        return (
            [staged_path, self.path]
            if (staging_dir / CLEARED).exists()
            else [staged_path]
        )

    def has_data(self) -> bool:
        return self.folder.has_data() or self._unfinished() is not None

    def read(self) -> DataFrame:
        return (
            self._reader().load(self.data_paths())
            if self.folder.exists()
            else self._empty()
        )

    def write(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Write `df` with the given save mode: `overwrite`, `append`, `ignore` or `error`.

        `df` may be derived from this table. Replaced files written by another application stay in
        `_replaced` for `expire_replaced` to handle.
        """
        self.recover()
        df = df.select(*self.schema.names)
        if mode == "append" or not self.folder.has_data():
            self._writer(df).mode("append").save(self.path)
        elif mode == "overwrite":
            self._replace(df)
        elif mode != "ignore":
            raise OutputExistsError(self.path)

    def recover(self) -> None:
        """Complete an overwrite that was interrupted after its data was fully staged."""
        if staging_dir := self._unfinished():
            self._publish(staging_dir)

    def _replace(self, df: DataFrame) -> None:
        with self.folder.draft(REWRITE_PREFIX) as staging_dir:
            try:
                self._writer(df).save((staging_dir / "rows").path)
            except Exception:
                staging_dir.discard()
                raise
            staging_dir.mark(READY)
            self._publish(staging_dir)

    def _unfinished(self) -> Folder | None:
        """Return the staging folder that is ready but not yet published, if any.

        There is at most one, because every write runs recovery first.
        """
        for name in self.folder.names_starting(REWRITE_PREFIX):
            markers = (self.folder / name).names()
            if READY in markers and PUBLISHED not in markers:
                return self.folder / name
        return None

    def _publish(self, staging_dir: Folder) -> None:
        """Move the remaining staged files into place. Safe to resume from any step."""
        old_dir = staging_dir / "old"
        new_dir = staging_dir / "rows"
        if not (staging_dir / CLEARED).exists():
            for name in _list_contents(self.folder):
                (self.folder / name).move_to(old_dir / name)
            staging_dir.mark(CLEARED)
        for name in reversed(_list_contents(new_dir)):
            (new_dir / name).move_to(self.folder / name)
        if old_dir.exists():
            if old_dir.is_own():
                old_dir.discard()
            else:
                old_dir.move_to(
                    self.folder
                    / REPLACED
                    / staging_dir.path.rpartition(REWRITE_PREFIX)[2]
                )
        staging_dir.mark(PUBLISHED)


def _list_contents(folder: Folder) -> list[str]:
    """List the folder's non-hidden entries, preceded by the success marker if present."""
    names = folder.names()
    visible = [name for name in names if not name.startswith(("_", "."))]
    return [SUCCESS_MARKER, *visible] if SUCCESS_MARKER in names else visible
