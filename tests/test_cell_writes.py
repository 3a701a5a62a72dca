"""Test that the number of cells per write task is bounded, however small the shuffled rows are."""

import pytest

from saltwing.layout import Layout
from saltwing.operators.rekeying import resalt
from saltwing.schema import EVENT_QUALIFIERS
from saltwing.sources import key_ranges
from saltwing.sources.exports import read_export
from tests.support import plain
from tests.support.build import START_MS, week, write_dataset
from tests.support.compare import count_rows_per_write_task


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(key_ranges, "UNFOLDED_ROWS_PER_TASK", 200)


def test_resalt_partitions_writes_by_cell_count(spark, warehouse, tmp_path):
    keys = [plain.row_key("F", "A1", START_MS, "7", offset) for offset in range(200)]
    cells = [
        (key, "f", qualifier, week(0), "1")
        for key in keys
        for qualifier in EVENT_QUALIFIERS.values()
    ]
    cells_df = read_export(
        spark, write_dataset(tmp_path, {"event_store": cells}), "event_store"
    )
    cells_per_task = count_rows_per_write_task(
        resalt(cells_df, warehouse.table("moved"), Layout(regions=20)).read()
    )
    assert sum(cells_per_task) == len(cells) and max(cells_per_task) <= 300
