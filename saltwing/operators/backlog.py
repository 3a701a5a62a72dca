"""Process a backlog of event loads, publishing each exactly once even if the job is interrupted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.operators.lines import LOAD_KEYS, event_rows, judge_event_lines
from saltwing.operators.load_reports import summarise_line_counts
from saltwing.operators.loading import quarantine, build_quarantine_rows
from saltwing.schema import EVENT_FIELDS
from saltwing.sources.files import HadoopFileSystem
from saltwing.sources.key_sets import KeySet
from saltwing.sources.kinds import CELLS, EVENT_ROWS, REJECTED_LINES, RowKind
from saltwing.sources.snapshots import Segment, WriteStep
from saltwing.sources.tables import Table
from saltwing.sources.workspace import cached, checkpoint_to_shared_dir

LEDGER = RowKind(
    "published loads",
    "fleet string, loaded_at timestamp, lines bigint, headers bigint, rejected bigint, accepted bigint, "
    "row_keys bigint",
    keys=LOAD_KEYS,
)

_WRITER_ID = "backlog"


def list_loads(lines: DataFrame) -> DataFrame:
    """Return the distinct loads in an archive of lines as a checkpointed DataFrame."""
    return checkpoint_to_shared_dir(lines.select(*LOAD_KEYS).distinct())


def filter_lines_for_loads(loads: KeySet, lines: DataFrame) -> DataFrame:
    """Return the lines of the given loads. Their time range is pushed down so the scan skips the rest of the archive."""
    load_micros = F.unix_micros("loaded_at")
    start, end = (
        F.timestamp_micros(F.lit(micros))
        for micros in loads.keys.agg(F.min(load_micros), F.max(load_micros)).first()
    )
    return loads.select(lines.where(F.col("loaded_at").between(start, end)))


class BacklogPublisher:
    """Publishes loads into an event table in batches (waves) and records them in the table's ledger.

    A batch is fully staged (rows, rejects, ledger entries) and recorded in a manifest before any of it is published,
    and the ledger is published last. A restart can therefore finish the batch from its manifest without rereading lines.
    """

    def __init__(self, table: Table) -> None:
        if table.ensure(kind=EVENT_ROWS).kind not in (EVENT_ROWS, CELLS):
            raise ValueError(
                f"a backlog needs an event table, but {table.path} holds {table.kind.name}"
            )
        self.table = table
        self.ledger = table.companion("ledger", LEDGER)
        self._targets = [
            (quarantine(table), REJECTED_LINES),
            (table, EVENT_ROWS),
            (self.ledger, LEDGER),
        ]
        self._files = HadoopFileSystem(table.spark)

    def work_off(
        self,
        lines: DataFrame,
        loads_per_wave: int | None = None,
        loads: DataFrame | None = None,
    ) -> None:
        """Publish any batch staged by an earlier run, then every load in `lines` that is not yet in the ledger."""
        loads = loads or list_loads(lines)
        while self.stage_wave(lines, loads_per_wave, loads):
            self.publish_wave()

    def stage_wave(
        self,
        lines: DataFrame,
        loads_per_wave: int | None = None,
        loads: DataFrame | None = None,
    ) -> bool:
        """Stage the oldest pending loads, unless a batch is already staged. Return False if there is nothing to do.

        Pass the result of `list_loads` as `loads` to avoid an extra scan of the lines.
        """
        step = self._next_step()
        if self._files.exists(self._note_path(step)):
            return True
        pending = (loads or list_loads(lines)).join(
            self.ledger.read(), LOAD_KEYS, "left_anti"
        )
        batch = KeySet(
            pending.orderBy("loaded_at", "fleet").limit(loads_per_wave)
            if loads_per_wave
            else pending
        )
        if not batch.count:
            return False
        validated = judge_event_lines(
            filter_lines_for_loads(batch, lines), self.table.layout.salts
        )
        with cached(validated.drop(*EVENT_FIELDS, "logical_key")) as validated:
            deduplicated = event_rows(validated, ranged=True).drop("lines")
            outputs = [
                build_quarantine_rows(validated, step),
                deduplicated,
                summarise_line_counts(validated, LOAD_KEYS),
            ]
            staged = [
                target.stage(df, kind, ranged=True)
                for (target, kind), df in zip(self._targets, outputs)
            ]
        self._files.write_json(self._note_path(step), staged)
        return True

    def publish_wave(self) -> None:
        """Publish the staged batch. This is a no-op for tables that committed it before an interruption."""
        step = self._next_step()
        for (target, kind), segment in zip(
            self._targets, self._files.read_json(self._note_path(step))
        ):
            target.publish(Segment(*segment), kind, step)

    def account(self) -> DataFrame:
        """Return the ledger with the number of current table rows that came from each load."""
        row_counts = (
            self.table.newest()
            .only(EVENT_ROWS)
            .read()
            .groupBy(*LOAD_KEYS)
            .agg(F.count("*").alias("rows_current"))
        )
        return (
            self.ledger.read()
            .join(row_counts, LOAD_KEYS, "left")
            .fillna(0, "rows_current")
        )

    def _next_step(self) -> WriteStep:
        return WriteStep(_WRITER_ID, self.ledger.newest().steps.get(_WRITER_ID, 0) + 1)

    def _note_path(self, step: WriteStep) -> str:
        return f"{self.ledger.path}/waves/{step.number:08d}.json"
