"""Incremental Parquet tables written in numbered loads, each of which is atomic and idempotent.

Each load is a subdirectory that becomes visible only once its write is committed. Committed loads are
never rewritten and partial ones are ignored, so a job can safely be interrupted at any point and rerun.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fleetgrid.operators.ranking import top_per_group
from fleetgrid.sources.folders import Folder, ManagedFolder, create_marker_writer

# Generations created by this process and not yet deleted, keyed by table path.
_own_generations: dict[str, list[ManagedFolder]] = {}

# Retain the previous generation, because a query planned just before a snapshot still reads it.
_KEPT_GENERATIONS = 2


@dataclass(frozen=True)
class AppendTable:
    """An append-only table written in numbered loads."""

    folder: Folder
    schema: str
    partition_by: Sequence[str] = ()

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return sorted(self._committed("*"))

    def has(self, load: int) -> bool:
        """Return whether a load has been committed."""
        return load in self._committed(str(load))

    def append(self, load: int, rows: DataFrame) -> None:
        """Write ``rows`` as the given load, unless that load is already committed."""
        writer = create_marker_writer(rows).partitionBy(*self.partition_by)
        (self.folder / f"load={load}").write_once(
            lambda attempt_dir: writer.parquet(attempt_dir.path)
        )

    def read(self, loads: Sequence[int] | None = None) -> DataFrame:
        """Read the given loads (all committed loads by default), with the load number in a ``load`` column."""
        patterns = ["*"] if loads is None else map(str, loads)
        paths = [
            f"{self.folder.path}/{path}"
            for pattern in patterns
            for path in self._committed(pattern).values()
        ]
        reader = self.folder.spark.read.schema(
            f"{self.schema}, load int, attempt string"
        )
        return (
            (reader.option("basePath", self.folder.path) if paths else reader)
            .parquet(*paths)
            .drop("attempt")
        )

    def _committed(self, load_pattern: str) -> dict[int, str]:
        """Map each committed load number that matches a glob pattern to its relative path."""
        paths = self.folder.complete_below(f"load={load_pattern}/attempt=*")
        return {
            int(path.split("/")[0].removeprefix("load=")): path
            for path in reversed(paths)
        }


@dataclass(frozen=True)
class _Generation:
    """A ``snapshot`` of the loads in the ``covered`` ranges, plus the ``changes`` written since."""

    number: int
    covered: list[list[int]]
    snapshot: AppendTable
    changes: AppendTable

    def load_ranges(self) -> list[list[int]]:
        """Return all committed loads as inclusive ``[first, last]`` ranges of consecutive numbers."""
        ranges = [list(pair) for pair in self.covered]
        for load in self.changes.loads():
            if ranges and ranges[-1][1] == load - 1:
                ranges[-1][1] = load
            else:
                ranges.append([load, load])
        return ranges


@dataclass(frozen=True)
class CompactedTable:
    """A table of ascending loads in which newer rows supersede older ones, so loads can be compacted into a snapshot.

    Each snapshot starts a new *generation* in its own directory, and only the latest generation is listed or read.
    A process deletes only the superseded generations that it created, never those from earlier runs.
    """

    folder: Folder
    schema: str
    partition_by: Sequence[str] = field(default=(), kw_only=True)
    snapshot_every: int = field(default=16, kw_only=True)

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return [
            load
            for first, last in self._current().load_ranges()
            for load in range(first, last + 1)
        ]

    def last_load(self) -> int | None:
        """Return the latest committed load number, or None if there is none."""
        return max((last for _, last in self._current().load_ranges()), default=None)

    def has(self, load: int) -> bool:
        """Return whether a load has been committed."""
        current = self._current()
        return any(
            first <= load <= last for first, last in current.covered
        ) or current.changes.has(load)

    def append(self, load: int, rows: DataFrame) -> None:
        """Write ``rows`` as the given load, unless that load is already committed."""
        current = self._current()
        ranges = current.load_ranges()
        if any(first <= load <= last for first, last in ranges):
            return
        if ranges and load < ranges[-1][1]:
            raise ValueError(f"load {load} cannot follow load {ranges[-1][1]}")
        self._begin(current.number)
        current.changes.append(load, rows)

    def versions(self) -> DataFrame:
        """Return all row versions from the snapshot and later loads, each with the ``load`` that wrote it."""
        current = self._current()
        if not current.covered:
            return current.changes.read()
        snapshot = (
            current.snapshot.read().drop("load").withColumnRenamed("written_by", "load")
        )
        return current.changes.read().unionByName(snapshot)

    def compact(self, get_valid_versions: Callable[[], DataFrame]) -> None:
        """Snapshot the :meth:`versions` that are still valid once ``snapshot_every`` loads have accumulated."""
        current = self._current()
        if len(current.changes.loads()) < self.snapshot_every:
            return
        covered = current.load_ranges()
        self._begin(current.number + 1).write_note("loads", json.dumps(covered))
        snapshot = self._generation(current.number + 1, covered).snapshot
        snapshot.append(
            covered[-1][1], get_valid_versions().withColumnRenamed("load", "written_by")
        )
        owned_generations = _own_generations.get(self.folder.path, [])
        while len(owned_generations) > _KEPT_GENERATIONS:
            owned_generations.pop(0).remove()

    def _current(self) -> _Generation:
        """Return the latest generation with a committed snapshot, or generation 0, which needs no snapshot."""
        for number in reversed(self.folder.numbers_below("generation")):
            if self._generation(number, []).snapshot.loads():
                return self._generation(
                    number, json.loads(self._folder_of(number).read_note("loads"))
                )
        return self._generation(0, [])

    def _generation(self, number: int, covered: list[list[int]]) -> _Generation:
        folder = self._folder_of(number)
        snapshot = AppendTable(
            folder / "snapshot", f"written_by int, {self.schema}", self.partition_by
        )
        return _Generation(
            number,
            covered,
            snapshot,
            AppendTable(folder / "changes", self.schema, self.partition_by),
        )

    def _begin(self, number: int) -> Folder:
        if not (folder := self._folder_of(number)).exists():
            _own_generations.setdefault(self.folder.path, []).append(
                ManagedFolder(folder.spark, folder.path)
            )
            folder.create()
        return folder

    def _folder_of(self, number: int) -> Folder:
        return self.folder / f"generation={number}"


@dataclass(frozen=True)
class UpsertTable(CompactedTable):
    """A merge-on-read table in which each load upserts rows by ``keys`` and writes only the changed rows."""

    keys: Sequence[str]

    def upsert(self, load: int, changes: DataFrame) -> None:
        """Write ``changes`` (one row per key) as the given load, unless that load is already committed."""
        self.append(load, changes)
        self.compact(self._newest)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``only``."""
        return self._newest(only).drop("load")

    def _newest(self, only: DataFrame | None = None) -> DataFrame:
        current = self._current()
        versions = (
            self.versions()
            if only is None
            else self.versions().join(only, list(self.keys), "semi")
        )
        if bool(current.covered) + len(current.changes.loads()) <= 1:
            return versions
        return top_per_group(versions, self.keys, [desc("load")], 1).drop("place")
