"""Partition overwrites that can be rolled back using only stored data.

Each run is written once, to its own folder in the table's hidden history directory. For each
partition, the folder of the latest active run that wrote it is moved into the table, and the folder
it replaces is archived under its own run. Neither an overwrite nor a rollback copies or deletes rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from waybill.sinks.date_folders import DateFolderTable
from waybill.sinks.folders import Folder
from waybill.sinks.partitioned import PartitionedTable
from waybill.sinks.retention import (
    ExpiryResult,
    HistoryError,
    delete_expired_folders,
    newest,
)

# Sentinel run number for data that predates the table's history.
UNRECORDED = 0
UNDONE, EXPIRED = "_UNDONE", "_EXPIRED"


@dataclass(frozen=True)
class RunHistory:
    """Run history for an unversioned table of any layout. All overwrites must go through it.

    If an overwrite, rollback or expiry is interrupted, the next call completes it.
    """

    table: PartitionedTable | DateFolderTable

    def overwrite(self, run_no: int, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. Idempotent for a given run number."""
        recorded_runs = self._recorded()
        if run_no not in recorded_runs:
            if run_no <= max(recorded_runs, default=UNRECORDED):
                raise ValueError(
                    f"run {run_no} must have a higher number than all before it"
                )
            self.table.check_layout()
            with self._history.draft("_draft-") as staging_dir:
                staged_table = self._table_in(staging_dir / "run" / "rows")
                staged_table.write(df, "append")
                (staging_dir / "run" / "wrote").write_text(
                    "\n".join(sorted(staged_table.partition_folders()))
                )
                (staging_dir / "run").move_to(self._run(run_no))
        self._settle()

    def undo(self, run_no: int) -> None:
        """Roll back a run, leaving the table as if it had never happened. Idempotent.

        Raises `HistoryError` for an expired or unknown run, including data that predates the history.
        """
        if run_no not in self._recorded():
            raise HistoryError(f"{self.table.path} has no run {run_no}")
        if self._is(run_no, EXPIRED):
            raise HistoryError(f"run {run_no} of {self.table.path} has expired")
        self._run(run_no).mark(UNDONE)
        self._settle()

    def expire(self, retained_runs: int) -> ExpiryResult:
        """Expire all but the latest runs and delete the data kept only for rolling them back.

        This deletes the rows an expired run replaced and, if it was rolled back, its own rows. Data
        replaced by a retained run is kept regardless of age. Current table files are not touched.
        """
        self._settle()
        recorded_runs = self._recorded()
        retained = newest(recorded_runs, retained_runs)
        for run_no in recorded_runs:
            if run_no not in retained and not self._is(run_no, EXPIRED):
                self._run(run_no).mark(EXPIRED)
        return delete_expired_folders(
            self._run(run_no) / "rows" / partition
            for run_no, required in self._needed().items()
            for partition in sorted(
                self._set_aside(run_no).partition_folders() - required
            )
        )

    def runs(self) -> dict[int, set[str]]:
        """Map each recorded run, even if rolled back or expired, to the partitions it wrote."""
        manifests = {
            run_no: (self._run(run_no) / "wrote").read_text()
            for run_no in self._recorded()
        }
        return {
            run_no: set(manifest.split("\n")) - {""}
            for run_no, manifest in manifests.items()
        }

    def replaced_rows(self) -> DataFrame:
        """Return the archived rows that were superseded by a later run or rolled back."""
        archived_dfs = [
            self._set_aside(run_no).read() for run_no in (UNRECORDED, *self._recorded())
        ]
        return reduce(DataFrame.union, archived_dfs)

    @property
    def _history(self) -> Folder:
        return self.table.folder / "_history"

    def _recorded(self) -> list[int]:
        run_numbers = {int(name) for name in self._history.names() if name.isdigit()}
        return sorted(run_numbers - {UNRECORDED})

    def _run(self, run_no: int) -> Folder:
        return self._history / str(run_no)

    def _is(self, run_no: int, marker: str) -> bool:
        return (self._run(run_no) / marker).exists()

    def _table_in(self, folder: Folder) -> PartitionedTable | DateFolderTable:
        return replace(self.table, path=folder.path)

    def _set_aside(self, run_no: int) -> PartitionedTable | DateFolderTable:
        return self._table_in(self._run(run_no) / "rows")

    def _needed(self) -> dict[int, set[str]]:
        """Map each run, oldest first, to its partitions that are live or restorable by a rollback.

        A rollback cannot restore data overwritten by an expired run that is still active.
        """
        partitions_by_run = {
            UNRECORDED: self._set_aside(UNRECORDED).partition_folders(),
            **self.runs(),
        }
        finalized = set()
        for run_no, written in reversed(list(partitions_by_run.items())):
            partitions_by_run[run_no] = written - finalized
            if self._is(run_no, EXPIRED):
                if self._is(run_no, UNDONE):
                    partitions_by_run[run_no] = set()
                else:
                    finalized |= written
        return partitions_by_run

    def _settle(self) -> None:
        """Reconcile the table so each partition comes from its latest active run. A live folder is
        owned by the run that wrote it but has no archived copy, or else by `UNRECORDED`.
        """
        partitions_by_run = self._needed()
        target_runs = {}
        live_runs = dict.fromkeys(self.table.partition_folders(), UNRECORDED)
        for run_no, written in partitions_by_run.items():
            if written:
                unarchived = written - self._set_aside(run_no).partition_folders()
                live_runs |= dict.fromkeys(unarchived, run_no)
                if not self._is(run_no, UNDONE):
                    target_runs |= dict.fromkeys(written, run_no)

        for partition in sorted(set().union(*partitions_by_run.values())):
            if live_runs.get(partition) == UNRECORDED:
                target_runs.setdefault(partition, UNRECORDED)
            if live_runs.get(partition) != target_runs.get(partition):
                if partition in live_runs:
                    (self.table.folder / partition).move_to(
                        self._run(live_runs[partition]) / "rows" / partition
                    )
                if partition in target_runs:
                    (self._run(target_runs[partition]) / "rows" / partition).move_to(
                        self.table.folder / partition
                    )
