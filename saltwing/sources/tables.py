"""Parquet tables with atomic commits.

The jobs need upserts and a safe way to replace a directory during reads, and plain Parquet supports neither.
Each load is therefore written to a new subdirectory (a segment) that stays invisible until a numbered commit file
lists it. Readers never see a partial commit, and the cost of an upsert depends on its own size rather than the
table's. Files are never overwritten or deleted, and publishing retains all versions.

    commits/00000007.json               layout, kind and the list of live segments
    data/segment_id=<id>/region=3/      Parquet files, sorted by key

A commit renames one small file. If a rename can overwrite an existing file, as on most object stores, a table
must have only one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saltwing.layout import STANDARD_LAYOUT, Layout
from saltwing.sources.files import HadoopFileSystem
from saltwing.sources.kinds import RowKind
from saltwing.sources.snapshots import (
    SEGMENT_PREFIX,
    Segment,
    RowFilter,
    Snapshot,
    WriteStep,
)

# Bloom filters let point lookups skip row groups that min/max statistics alone cannot rule out.
PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.bloom.filter.enabled#row_key": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


class Table:
    """A handle to the table at a given path. Each call uses the latest commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark)

    def exists(self) -> bool:
        return self._has_commit(0)

    def create(
        self, layout: Layout = STANDARD_LAYOUT, kind: RowKind | None = None
    ) -> Table:
        """Create an empty table. If it already exists, raise FileExistsError and leave it unchanged."""
        if self.exists():
            raise FileExistsError(f"the table at {self.path} exists")
        self._files.write_json(
            self._commit_path(0),
            Snapshot(self.spark, self.path, 0, layout, kind).to_json(),
        )
        return self

    def ensure(
        self, layout: Layout = STANDARD_LAYOUT, kind: RowKind | None = None
    ) -> Table:
        """Create the table if it does not exist. An existing table keeps its layout, and its kind if already set."""
        if not self.exists():
            return self.create(layout, kind)
        snapshot = self.newest()
        if kind and not snapshot.kind:
            self._commit(snapshot.taking(kind))
        return self

    def companion(self, name: str, kind: RowKind) -> Table:
        """Get or create an auxiliary table under this one, such as its quarantine table."""
        return Table(self.spark, f"{self.path}/{name}").ensure(self.layout, kind)

    def newest(self) -> Snapshot:
        """Return the latest snapshot. Commit numbers are contiguous, so a binary search avoids listing the history."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        upper_bound = 1
        while self._has_commit(upper_bound):
            upper_bound *= 2
        commit_number = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._has_commit(n),
            )
            - 1
        )
        return self.as_of(commit_number)

    def as_of(self, commit_number: int) -> Snapshot:
        """Return the snapshot at the given commit."""
        return Snapshot.from_json(
            self.spark,
            self.path,
            commit_number,
            self._files.read_json(self._commit_path(commit_number)),
        )

    @property
    def layout(self) -> Layout:
        return self.newest().layout

    @property
    def kind(self) -> RowKind | None:
        return self.newest().kind

    def read(self, key_predicate: Column | None = None) -> DataFrame:
        """Return the current rows, pushing `key_predicate` down to the file scan."""
        return self.newest().where(key_predicate).read()

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions. `segment_no` increases in commit order."""
        return self.newest().versions()

    def stage(
        self,
        rows: DataFrame,
        kind: RowKind,
        staging: str | None = None,
        ranged: bool = False,
    ) -> Segment:
        """Write rows, which must be unique by key, to an uncommitted segment.

        Rows with a row key are partitioned on disk by region. Tasks are range-partitioned by key instead, so a region
        skewed by one aircraft is written in parallel; set `ranged` if the rows are already range-partitioned.
        If `staging` is set to a directory on the table's file system, files move to the table only once complete.
        """
        rows = rows.selectExpr(*_conform_to_schema(rows, kind))
        if kind.by_row_key:
            rows = rows if ranged else rows.repartitionByRange(*kind.keys)
            rows = rows.withColumn("region", self.layout.region_of(F.col("row_key")))
            writer = rows.sortWithinPartitions("region", *kind.keys).write.partitionBy(
                "region"
            )
        else:
            writer = rows.sortWithinPartitions(*kind.keys).write
        segment_id = uuid4().hex
        segment_path = f"{self.path}/{SEGMENT_PREFIX}{segment_id}"
        writer.options(**PARQUET_OPTIONS).parquet(
            f"{staging}/{segment_id}" if staging else segment_path
        )
        if staging:
            self._files.move(f"{staging}/{segment_id}", segment_path)
        return Segment(
            SEGMENT_PREFIX + segment_id, kind.name, self._files.size(segment_path)
        )

    def publish(
        self, segment: Segment, kind: RowKind, step: WriteStep | None = None
    ) -> None:
        """Commit a staged segment, unless `step` has already been committed."""
        snapshot = self.newest().taking(kind)
        if not snapshot.includes(step):
            self._commit(
                replace(snapshot, segments=[*snapshot.segments, segment]), step
            )

    def upsert(
        self,
        rows: DataFrame,
        kind: RowKind,
        step: WriteStep | None = None,
        staging: str | None = None,
        ranged: bool = False,
    ) -> Table:
        """Stage and commit rows. If `step` is already committed, skip the write without evaluating them."""
        if not self.newest().taking(kind).includes(step):
            self.publish(self.stage(rows, kind, staging, ranged), kind, step)
        return self

    def switch_to(
        self,
        rows: DataFrame,
        kind: RowKind,
        step: WriteStep | None = None,
        ranged: bool = False,
        base: Snapshot | None = None,
    ) -> Table:
        """Stage rows and atomically replace the table's contents with them.

        To prevent lost updates, raises FileExistsError if another commit was made during the write, or since `base`,
        the snapshot that the rows were derived from.
        """
        snapshot = base or self.newest()
        self._commit(
            replace(
                snapshot, kind=kind, segments=[self.stage(rows, kind, ranged=ranged)]
            ),
            step,
        )
        return self

    def remove(
        self,
        base: Snapshot,
        delete_filter: RowFilter,
        retain_filter: RowFilter,
        kind: RowKind | None = None,
        added: Sequence[Segment] = (),
    ) -> Table:
        """Delete rows matching `delete_filter` and add staged segments in one commit, which must directly follow `base`.

        Only segments with matching rows (limited to `kind`, if given) are rewritten, keeping the rows selected by
        `retain_filter`. Rewriting an attached export drops its superseded versions.
        """
        rewritten = {}
        for snapshot in [base.only(kind)] if kind else base.by_kind():
            for row in (
                delete_filter(snapshot.versions())
                .select("segment_no")
                .distinct()
                .collect()
            ):
                segment = snapshot.segments[row.segment_no]
                retained_df = retain_filter(
                    replace(snapshot, segments=[segment]).winners()
                )
                rewritten[segment] = self.stage(
                    retained_df, snapshot.kind, ranged=not segment.attached
                )
        if rewritten or added:
            self._commit(
                replace(
                    base,
                    segments=[
                        *(
                            rewritten.get(existing, existing)
                            for existing in base.segments
                        ),
                        *added,
                    ],
                )
            )
        return self

    def attach(self, export_path: str, kind: RowKind) -> Table:
        """Register an existing Parquet export as a segment without copying it."""
        self.publish(
            Segment(
                self._files.absolute(export_path),
                kind.name,
                self._files.size(export_path),
                attached=True,
            ),
            kind,
        )
        return self

    def compact(self) -> Table:
        """Rewrite the table to contain only its current rows and commit the result atomically."""
        snapshot = self.newest()
        if snapshot.segments:
            self._commit(
                replace(
                    snapshot,
                    segments=[
                        self.stage(part.rows, part.kind) for part in snapshot.parts()
                    ],
                )
            )
        return self

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted segment directories. They can be deleted once no running job needs them."""
        data_dir = f"{self.path}/data"
        live_paths = {segment.path for segment in self.newest().segments}
        names = self._files.names(data_dir) if self._files.exists(data_dir) else []
        return [
            f"{data_dir}/{name}" for name in names if f"data/{name}" not in live_paths
        ]

    def _commit(self, snapshot: Snapshot, step: WriteStep | None = None) -> None:
        """Write the snapshot as the next commit. Fails if a concurrent writer has already used that commit number."""
        snapshot = (
            replace(snapshot, steps=snapshot.steps | {step.writer: step.number})
            if step
            else snapshot
        )
        self._files.write_json(
            self._commit_path(snapshot.number + 1), snapshot.to_json()
        )

    def _has_commit(self, commit_number: int) -> bool:
        return self._files.exists(self._commit_path(commit_number))

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.path}/commits/{commit_number:08d}.json"


def _conform_to_schema(rows: DataFrame, kind: RowKind) -> list[str]:
    """Build SQL expressions that cast to the kind's schema, filling missing columns with null. Keys are required."""
    quoted_columns = {name: f"`{name}`" for name in [*rows.columns, *kind.keys]}
    return [
        f"cast({quoted_columns.get(column.name, 'NULL')} AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in StructType.fromDDL(kind.schema)
    ]
