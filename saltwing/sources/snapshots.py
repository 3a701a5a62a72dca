"""Read a table as of a given commit."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saltwing.functions.columns import union_all
from saltwing.layout import Layout
from saltwing.sources.key_sets import KeyBloomFilter, KeySet
from saltwing.sources.kinds import (
    CELLS,
    EVENT_ROWS,
    RowKind,
    to_cells,
    with_family_metadata,
)
from saltwing.sources.workspace import checkpoint_to_shared_dir

# Fail on unreadable files regardless of session settings, rather than silently returning partial data.
_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Managed segments use partition-style directory names so that Spark can read any number of them in one scan.
SEGMENT_PREFIX = "data/segment_id="

# A function that returns a subset of its input rows.
RowFilter = Callable[[DataFrame], DataFrame]


class Segment(NamedTuple):
    """A managed Parquet directory with one row per key, or an attached export with no content or order guarantees."""

    path: str
    kind_name: str
    bytes: int
    attached: bool = False


class WriteStep(NamedTuple):
    """A numbered step of a resumable writer, such as a micro-batch. A table applies each step only once."""

    writer: str
    number: int


class TablePart(NamedTuple):
    """A table's rows of a single kind, with the table's column family."""

    rows: DataFrame
    kind: RowKind
    family: str


class KeysByStorageFormat(NamedTuple):
    """Current cells for cell-only keys (`cells`) and keys in both formats (`both`); rows for the rest (`loaded`)."""

    cells: DataFrame
    both: DataFrame
    loaded: DataFrame


class IncomingRows(NamedTuple):
    """New rows whose key has no other version (`fresh`), and current data for keys with conflicts (`contested`)."""

    fresh: TablePart
    contested: list[TablePart]


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at one commit, with optional key filters. `kind` is unset until rows are written."""

    spark: SparkSession
    path: str
    number: int
    layout: Layout
    kind: RowKind | None = None
    segments: list[Segment] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)
    keys_where: Column | None = field(default=None, compare=False)
    regions: Sequence[int] | None = None
    sieve: RowFilter | None = None

    @classmethod
    def from_json(
        cls,
        spark: SparkSession,
        path: str,
        commit_number: int,
        metadata: dict[str, Any],
    ) -> Snapshot:
        kind = metadata["kind"] and RowKind(**metadata["kind"])
        segments = [Segment(*entry) for entry in metadata["segments"]]
        return cls(
            spark,
            path,
            commit_number,
            Layout(**metadata["layout"]),
            kind,
            segments,
            metadata["steps"],
        )

    def to_json(self) -> dict[str, Any]:
        kind = self.kind and asdict(self.kind)
        return {
            "layout": asdict(self.layout),
            "kind": kind,
            "segments": self.segments,
            "steps": self.steps,
        }

    @property
    def is_mixed(self) -> bool:
        """Whether this is a cell table that also contains segments of event rows."""
        return any(segment.kind_name != self.kind.name for segment in self.segments)

    @property
    def has_versions(self) -> bool:
        """Whether a key can have multiple stored versions."""
        return len(self.segments) > 1 or any(
            segment.attached for segment in self.segments
        )

    @property
    def bytes(self) -> int:
        return sum(segment.bytes for segment in self.segments)

    def includes(self, step: WriteStep | None) -> bool:
        return step is not None and step.number <= self.steps.get(step.writer, -1)

    def location(self, segment: Segment) -> str:
        return segment.path if segment.attached else f"{self.path}/{segment.path}"

    def taking(self, kind: RowKind) -> Snapshot:
        """Return a snapshot that accepts `kind`. Only event rows and cells can be mixed; the result is read as cells."""
        if self.kind in (None, kind):
            return replace(self, kind=kind)
        if (self.kind, kind) in ((EVENT_ROWS, CELLS), (CELLS, EVENT_ROWS)):
            return replace(self, kind=CELLS)
        raise ValueError(
            f"the table at {self.path} holds {self.kind.name} and cannot take these {kind.name}"
        )

    def only(self, kind: RowKind) -> Snapshot:
        """Restrict the snapshot to segments of the given kind."""
        return replace(
            self,
            kind=kind,
            segments=[
                segment for segment in self.segments if segment.kind_name == kind.name
            ],
        )

    def by_kind(self) -> list[Snapshot]:
        """Return one snapshot per stored row kind."""
        return [self.only(CELLS), self.only(EVENT_ROWS)] if self.is_mixed else [self]

    def since(self, base: Snapshot) -> Snapshot:
        """Restrict the snapshot to segments that are not in `base`."""
        base_segments = set(base.segments)
        return replace(
            self,
            segments=[
                segment for segment in self.segments if segment not in base_segments
            ],
        )

    def where(
        self, key_predicate: Column | None, regions: Sequence[int] | None = None
    ) -> Snapshot:
        """Filter the snapshot by key predicate and regions. Both let Spark skip files."""
        return replace(self, keys_where=key_predicate, regions=regions)

    def sifted(self, row_filter: RowFilter) -> Snapshot:
        """Apply a row filter at scan time. The filter must keep or drop all versions of a key together."""
        return replace(self, sieve=row_filter)

    def narrowed_to(self, keys: KeySet) -> Snapshot:
        """Prefilter by any number of row keys, skipping files that cannot match. False positives are possible."""
        return self.where(*keys.pruning(self.layout)).sifted(keys.narrow)

    def key_filter(self) -> KeyBloomFilter:
        """Build a Bloom filter on the stored keys (just the row key, if present), capped at the size of the files."""
        key_columns = self.kind.keys[:1] if self.kind.by_row_key else self.kind.keys
        return KeyBloomFilter(self.versions().select(*key_columns), self.bytes)

    def read(self) -> DataFrame:
        """Return the current rows."""
        if not self.is_mixed:
            return self.winners().where((self.kind or CELLS).live)
        cells_df, merged_df, events_df = self.sides()
        return union_all([cells_df, merged_df, self._loaded_cells(events_df)]).drop(
            "segment_no"
        )

    def parts(self, overlap_keys: KeySet | None = None) -> list[TablePart]:
        """Return the current rows in their storage format: one part, or two for a mixed table (see `sides`)."""
        family = self.layout.family
        if not self.is_mixed:
            return [TablePart(self.read(), self.kind or CELLS, family)]
        cells_df, merged_df, events_df = self.sides(overlap_keys)
        return [
            TablePart(union_all([cells_df, merged_df]), CELLS, family),
            TablePart(events_df, EVENT_ROWS, family),
        ]

    def sides(self, overlap_keys: KeySet | None = None) -> KeysByStorageFormat:
        """Split an event table's current data by storage format. Only keys in both formats are merged cell by cell.

        Pass `overlap_keys` to avoid computing those keys. Any extra keys in that set are merged as well.
        """
        cells = self.only(CELLS)
        events = self.only(EVENT_ROWS)
        overlap_keys = overlap_keys or self.keys_in_both_forms()
        merged_df = self._merged_cells(
            overlap_keys, events._winners_among(overlap_keys.narrow(events.versions()))
        )
        return KeysByStorageFormat(
            overlap_keys.exclude(cells.read()),
            merged_df,
            overlap_keys.exclude(events.read()),
        )

    def keys_in_both_forms(self) -> KeySet:
        """Return the keys stored both as individual cells and as event rows."""
        smaller, larger = sorted(
            [self.only(CELLS), self.only(EVENT_ROWS)],
            key=lambda snapshot: snapshot.bytes,
        )
        version_dfs = (
            smaller.versions(),
            smaller.key_filter().narrow(larger.versions()),
        )
        tagged_keys_df = union_all(
            df.select("row_key", F.lit(index).alias("side"))
            for index, df in enumerate(version_dfs)
        )
        in_both_formats = (F.min("side") < F.max("side")).alias("twice")
        return KeySet(
            tagged_keys_df.groupBy("row_key")
            .agg(in_both_formats)
            .where("twice")
            .select("row_key")
        )

    def arrivals(self, base: Snapshot) -> IncomingRows:
        """Return the current data for keys that have had event rows written since `base`.

        A single pass over the stored keys finds version conflicts. All other new rows keep their file order.
        """
        cells = self.only(CELLS)
        events = self.only(EVENT_ROWS)
        family = self.layout.family
        new_events = events.since(base)
        tagged_keys_df = union_all(
            snapshot.versions().select(
                "row_key",
                F.lit(snapshot is new_events).alias("is_new"),
                F.lit(snapshot is cells).alias("cell"),
            )
            for snapshot in (new_events, events.since(new_events), cells)
        )
        has_conflict = (F.max("is_new") & (F.count("*") > 1)).alias("has_rival")
        conflicts_df = checkpoint_to_shared_dir(
            tagged_keys_df.groupBy("row_key")
            .agg(has_conflict, F.max("cell").alias("cell"))
            .where("has_rival")
        )
        conflict_keys = KeySet(conflicts_df.select("row_key"))
        overlap_keys = KeySet(conflicts_df.where("cell").select("row_key"))
        resolved_df = conflict_keys.select(
            events._winners_among(conflict_keys.narrow(events.versions()))
        )
        inserts = TablePart(
            conflict_keys.exclude(new_events.versions()).drop("segment_no"),
            EVENT_ROWS,
            family,
        )
        if not overlap_keys.count:
            return IncomingRows(inserts, [TablePart(resolved_df, EVENT_ROWS, family)])
        resolved_df = checkpoint_to_shared_dir(resolved_df)
        merged = TablePart(
            self._merged_cells(overlap_keys, overlap_keys.narrow(resolved_df)),
            CELLS,
            family,
        )
        return IncomingRows(
            inserts,
            [merged, TablePart(overlap_keys.exclude(resolved_df), EVENT_ROWS, family)],
        )

    def winners(self) -> DataFrame:
        """Return the current version of each key, including tombstones.

        If one managed segment is larger than all others combined, only its rows that may have duplicates are shuffled.
        For managed segments of similar size, such as weekly loads, duplicates are detected from key hashes.
        """
        dominant_segments = [
            segment
            for segment in self.segments
            if not segment.attached and 2 * segment.bytes > self.bytes
        ]
        has_export = any(segment.attached for segment in self.segments)
        if (
            not self.has_versions
            or self.sieve
            or (has_export and not dominant_segments)
        ):
            return self._winners_among(self.versions())
        candidates_df, unique_df = (
            self._split_beside(dominant_segments)
            if dominant_segments
            else self._split_by_repeated_keys()
        )
        return union_all(
            [unique_df.drop("segment_no"), self._winners_among(candidates_df)]
        )

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions. `segment_no` increases in commit order."""
        if self.is_mixed:
            cells_df, events_df = (snapshot.versions() for snapshot in self.by_kind())
            return union_all([cells_df, self._loaded_cells(events_df)])
        return self._scan(self.segments)

    def _split_beside(
        self, dominant_segments: list[Segment]
    ) -> tuple[DataFrame, DataFrame]:
        """Split versions into possible duplicates and the largest segment's rows whose keys are definitely unique."""
        remaining = self.since(replace(self, segments=dominant_segments))
        candidates_df, unique_df = remaining.key_filter().split(
            self._scan(dominant_segments)
        )
        return union_all([candidates_df, self._scan(remaining.segments)]), unique_df

    def _split_by_repeated_keys(self) -> tuple[DataFrame, DataFrame]:
        """Split versions into possible duplicates and rows with unique keys, shuffling only one hash per row."""
        hashed_df = self.versions().withColumn("_key", F.xxhash64(*self.kind.keys))
        duplicate_hashes_df = (
            hashed_df.groupBy("_key").count().where("count > 1").select("_key")
        )
        candidates_df, unique_df = KeyBloomFilter(
            duplicate_hashes_df, self.bytes
        ).split(hashed_df)
        return candidates_df.drop("_key"), unique_df.drop("_key")

    def _merged_cells(self, keys: KeySet, current_events_df: DataFrame) -> DataFrame:
        """Merge event rows with the stored cells and return the current cells for the given keys."""
        versions_df = union_all(
            [
                keys.narrow(self.only(CELLS).versions()),
                self._loaded_cells(current_events_df),
            ]
        )
        return keys.select(_resolve_versions(versions_df, CELLS).where(CELLS.live))

    def _winners_among(self, versions_df: DataFrame) -> DataFrame:
        return (
            _resolve_versions(versions_df, self.kind)
            if self.has_versions
            else versions_df.drop("segment_no")
        )

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        """Read the given segments, using one scan for all managed segments and one per attached export."""
        kind = self.kind or CELLS
        schema = f"{kind.schema}, region int" if kind.by_row_key else kind.schema
        dfs = [
            self._scan_export(segment, schema)
            for segment in segments
            if segment.attached
        ]
        if managed_segments := [
            segment for segment in segments if not segment.attached
        ]:
            dfs.append(self._scan_written(managed_segments, schema))
        # limit(0) tells the optimizer that there is nothing to scan.
        df = union_all(
            dfs
            or [self.spark.createDataFrame([], f"{schema}, segment_no int").limit(0)]
        )
        df = (
            with_family_metadata(df, self.layout.family)
            if "family" in kind.keys
            else df
        )
        df = df if self.keys_where is None else df.where(self.keys_where)
        if self.regions is not None and len(self.regions) < self.layout.regions:
            df = df.where(f"region IN ({', '.join(map(str, self.regions)) or 'NULL'})")
        return self.sieve(df) if self.sieve else df

    def _scan_export(self, segment: Segment, schema: str) -> DataFrame:
        df = (
            self.spark.read.schema(schema)
            .options(**_READ_OPTIONS)
            .parquet(segment.path)
        )
        df = (
            df.withColumn("region", self.layout.region_of(F.col("row_key")))
            if self.kind.by_row_key
            else df
        )
        return df.withColumn("segment_no", F.lit(self.segments.index(segment)))

    def _scan_written(self, segments: Sequence[Segment], schema: str) -> DataFrame:
        reader = self.spark.read.schema(f"{schema}, segment_id string")
        df = reader.options(basePath=f"{self.path}/data", **_READ_OPTIONS).parquet(
            *map(self.location, segments)
        )
        segment_ids = ", ".join(
            (
                "NULL"
                if segment.attached
                else repr(segment.path.removeprefix(SEGMENT_PREFIX))
            )
            for segment in self.segments
        )
        segment_no_sql = f"int(array_position(array({segment_ids}), segment_id)) - 1"
        return df.selectExpr("* EXCEPT (segment_id)", f"{segment_no_sql} AS segment_no")

    def _loaded_cells(self, events_df: DataFrame) -> DataFrame:
        cells_df = to_cells(events_df, EVENT_ROWS, self.layout.family, kept=["region"])
        return cells_df.withColumns(
            {"origin": F.lit("load"), "segment_no": F.lit(len(self.segments))}
        )


def _resolve_versions(versions_df: DataFrame, kind: RowKind) -> DataFrame:
    """Deduplicate versions to one row per key.

    A managed segment holds at most one version of a key. An attached export may hold any number, but Spark also
    applies the row number filter before the shuffle, so each input task shuffles only one row per key.
    """
    sort_order = [
        F.expr(expression).desc() for expression in [*kind.precedence, "segment_no"]
    ]
    rank_window = Window.partitionBy(*kind.keys).orderBy(*sort_order)
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        name: F.expr(f"{aggregate}({name})").over(unbounded_window)
        for name, aggregate in kind.totals.items()
    }
    ranked_df = versions_df.withColumns(
        {"_place": F.row_number().over(rank_window), **totals}
    )
    return ranked_df.where("_place = 1").drop("_place", "segment_no")
