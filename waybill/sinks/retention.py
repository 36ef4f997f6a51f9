"""Retention: delete folders that are no longer needed for reads or rollbacks.

The library only deletes data written by the current application. Folders written by other
applications are reported on every run until their owner or a storage lifecycle rule deletes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from waybill.sinks.folders import Folder
from waybill.sinks.table import REPLACED, TEMP_PREFIXES, FileTable


class HistoryError(ValueError):
    """Raised when a run or version does not exist or has expired."""


@dataclass(frozen=True)
class ExpiryResult:
    """Size in bytes of each expired folder by path, split into deleted (`freed`) and `left`."""

    freed: dict[str, int] = field(default_factory=dict)
    left: dict[str, int] = field(default_factory=dict)

    def __or__(self, other: ExpiryResult) -> ExpiryResult:
        return ExpiryResult(self.freed | other.freed, self.left | other.left)


def newest(runs: Sequence, count: int) -> list:
    """Return the latest `count` runs from a sequence sorted oldest first."""
    if count < 0:
        raise ValueError(f"cannot retain {count} runs")
    return list(runs[max(len(runs) - count, 0) :])


def delete_expired_folders(folders: Iterable[Folder]) -> ExpiryResult:
    """Delete the expired folders this application wrote, and report both deleted and skipped."""
    result = ExpiryResult()
    for folder in folders:
        if folder.is_own():
            result.freed[folder.path] = folder.size()
            folder.discard()
        else:
            result.left[folder.path] = folder.size()
    return result


def expire_replaced(table: FileTable, retained_runs: int) -> ExpiryResult:
    """Expire an unversioned table's replaced folders, except for the latest `retained_runs`."""
    names = (table.folder / REPLACED).names()
    retained = set(newest(names, retained_runs))
    return delete_expired_folders(
        table.folder / REPLACED / name for name in names if name not in retained
    )


def expire_abandoned(table: FileTable) -> ExpiryResult:
    """Recover an unversioned table's interrupted writes, then expire leftover staging folders.

    Requires exclusive write access: an in-progress write would be treated as abandoned.
    """
    table.recover()
    names = [
        name for prefix in TEMP_PREFIXES for name in table.folder.names_starting(prefix)
    ]
    return delete_expired_folders(table.folder / name for name in names)
