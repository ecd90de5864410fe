"""A merge-on-read Parquet table that is updated by appending changed rows."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, lead, lit

from pinwatch.filesystem import (
    SUCCESS_MARKER,
    glob_paths,
    read_text,
    remove_owned_folder,
    write_text,
)
from pinwatch.schemas import ColumnTypes, to_ddl
from pinwatch.sources.tables import write_table

_SNAPSHOT_LABEL = "snapshot"
_LABEL_PATTERN = r"[\w.-]+"


class _Commit(NamedTuple):
    number: int
    label: str


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with a unique key, updated through labelled, atomic commits.

    A commit is a regular Spark write of the changed rows into a new sub-folder, and is visible only
    once its success marker exists. Its cost scales with the size of the change, an interrupted job
    leaves the table unchanged, and the labels tell a restarted job what is already committed.

    Reads return the latest version of each key; a snapshot after every `snapshot_every` commits
    bounds the merge cost. Append-only tables need no snapshots. A writer retains the last two
    snapshots that it created, so that in-flight reads of the older one can finish. The
    `partition_by` columns must be part of the key and have low cardinality.

    If `combine` maps each non-key column to an aggregate function, the versions of a key are
    aggregated instead of replaced. Deletes are not supported in that mode.
    """

    spark: SparkSession
    path: str
    layout: ColumnTypes
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    snapshot_every: int | None = 24
    combine: Mapping[str, Callable[[str], Column]] | None = None
    _own_snapshots: list[_Commit] = field(
        default_factory=list, init=False, compare=False
    )

    def labels(self) -> list[str]:
        """Return the labels of completed commits, oldest first, excluding snapshots."""
        return [commit.label for commit in self._changes()]

    def last_label(self) -> str | None:
        """Return the label of the latest completed commit."""
        next_number = self._next_number()
        return self._find(next_number - 1)[0].label if next_number else None

    def notes(self) -> dict[str, str | None]:
        """Return the note of the latest commit for each label."""
        note_paths = {commit.label: self._note(commit) for commit in self._changes()}
        return {
            label: read_text(self.spark, path) for label, path in note_paths.items()
        }

    def read(self, keys: DataFrame | None = None, merged: bool = True) -> DataFrame:
        """Read the current rows. Filters on key columns are pushed down to the file scan.

        With `keys`, only matching rows are merged and other partitions are pruned; `keys` should
        be cheap to recompute. With `merged=False`, all versions of each key from the latest
        snapshot onward are returned, which avoids a shuffle.
        """
        active_commits = self._live(self._next_number())
        df = self._scan(active_commits)
        if keys is not None and active_commits:
            for name in self.partition_by:
                df = df.where(col(name).isin(keys.agg(collect_set(name)).first()[0]))
            df = df.join(keys.select(*self.key), list(self.key), "semi")
        if merged and len(active_commits) > 1:
            df = self._merge(df)
        return df.where("not deleted").select(*self.layout)

    def history(self) -> DataFrame:
        """Return the full change log, with the `deleted`, `commit` and `label` columns."""
        return self._scan(self._changes())

    def commit(self, label: str, changes: DataFrame, note: str | None = None) -> None:
        """Upsert `changes` (at most one row per key), deleting rows where `deleted` is true."""
        if label == _SNAPSHOT_LABEL or not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(f"not a usable commit label: {label!r}")
        number = self._next_number()
        if self.snapshot_every and len(self._live(number)) > self.snapshot_every:
            self._take_snapshot(_Commit(number, _SNAPSHOT_LABEL))
            number += 1
        if note is not None:
            write_text(self.spark, self._note(_Commit(number, label)), note)
        self._write(_Commit(number, label), changes)
        write_text(self.spark, f"{self.path}/_latest", str(number))

    def _merge(self, versions: DataFrame) -> DataFrame:
        if self.combine:
            agg_exprs = [
                aggregate(name).alias(name) for name, aggregate in self.combine.items()
            ]
            return versions.groupBy(*self.key, "deleted").agg(*agg_exprs)
        next_commit = lead("commit").over(
            Window.partitionBy(*self.key).orderBy("commit")
        )
        return versions.withColumn("successor", next_commit).where("successor is null")

    def _take_snapshot(self, snapshot: _Commit) -> None:
        self._write(snapshot, self.read())
        self._own_snapshots.append(snapshot)
        if len(self._own_snapshots) > 2:
            remove_owned_folder(self.spark, self._folder(self._own_snapshots.pop(0)))

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/commit={commit.number}/label={commit.label}"

    def _note(self, commit: _Commit) -> str:
        return f"{self.path}/commit={commit.number}/_{commit.label}.note"

    def _find(self, number: int | str) -> list[_Commit]:
        """Return the completed commits matching a commit number or glob pattern."""
        markers = glob_paths(
            self.spark, f"{self.path}/commit={number}/label=*/{SUCCESS_MARKER}"
        )
        matches = [
            re.search(rf"/commit=(\d+)/label=({_LABEL_PATTERN})/[^/]+$", path)
            for path in markers
        ]
        return sorted(_Commit(int(match[1]), match[2]) for match in matches)

    def _changes(self) -> list[_Commit]:
        return [commit for commit in self._find("*") if commit.label != _SNAPSHOT_LABEL]

    def _next_number(self) -> int:
        """Return the next commit number.

        Starts from the possibly stale `_latest` hint to avoid listing the whole table per batch.
        """
        hint = read_text(self.spark, f"{self.path}/_latest")
        number = (
            int(hint) if hint else max((c.number for c in self._find("*")), default=0)
        )
        while self._find(number):
            number += 1
        return number

    def _live(self, next_number: int) -> list[_Commit]:
        """Return the commits from the latest snapshot onward."""
        active_commits: list[_Commit] = []
        for number in reversed(range(next_number)):
            active_commits[:0] = self._find(number)
            if active_commits[0].label == _SNAPSHOT_LABEL:
                break
        return active_commits

    def _write(self, commit: _Commit, df: DataFrame) -> None:
        deleted = "deleted" if "deleted" in df.columns else lit(False).alias("deleted")
        output_df = df.select(*self.layout, deleted)
        if self.partition_by:
            # Rebalance so that small partitions get one file and large ones are split across tasks.
            output_df = output_df.hint("rebalance", *self.partition_by)
        write_table(output_df, self._folder(commit), self.partition_by)

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = to_ddl(
            {**self.layout, "deleted": "boolean", "commit": "int", "label": "string"}
        )
        reader = self.spark.read.schema(schema)
        if commits:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits))
