"""End-to-end CLI tests, from text file ingestion to search results. All input is synthetic."""

import json
import shlex

import pyarrow.parquet as pq
import pytest

from saltwing.cli import main
from tests.support import plain
from tests.support.build import make_event_line, make_series_line, week, write_export


@pytest.fixture
def saltwing(spark, warehouse, tmp_path):
    """Run a CLI command against the test warehouse, expanding `~` to the test's temporary directory."""

    def run(command, succeeds=True):
        args = shlex.split(command.replace("~", str(tmp_path)))
        assert main([*args, "--warehouse", warehouse.root]) == (0 if succeeds else 1)

    return run


@pytest.fixture
def result_of(saltwing, tmp_path_factory):
    def run(command, *columns):
        output = tmp_path_factory.mktemp("result") / "rows"
        saltwing(f"{command} --output {output}")
        return sorted(
            tuple(row.values())
            for row in pq.read_table(output, columns=list(columns) or None).to_pylist()
        )

    return run


@pytest.fixture(autouse=True)
def files(tmp_path):
    events = [
        make_event_line(offset=1, ldsdata="chip detector"),
        make_event_line(offset=312, exceedance="1"),
    ]
    events += [make_event_line(sn="B"), "?"]
    for name, lines in {
        "events": events,
        "series": [make_series_line([0, 5], [1, 2])],
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.tsv").write_text("\n".join(lines))


def test_create_load_count_scan(saltwing, result_of, capsys):
    saltwing("create-table RW7:event p 4 5")
    assert "region 3 starts at 000F" in capsys.readouterr().out
    saltwing("create-table RW7:param f 2 2 1000000")
    saltwing(
        "load-events ~/events ~/staging RW7:event p RW7 20 --loaded-at 2025-03-03T02:00"
    )
    saltwing("load-series ~/series ~/staging RW7:param f RW7 4 --strict")
    assert result_of("count") == [("RW7:event", 3, 42), ("RW7:param", 1, 6)]
    assert result_of("count --namespace RW7 --printable") == []
    assert result_of("rejects RW7:event", "reason", "lines") == [("short_line", 1)]
    assert result_of("aircraft RW7:event RW7 B", "sn") == [("B",)]
    prefix = rf"'\x00\x{plain.salt('RW7A1', 20):02x}RW7|A1|'"
    assert result_of(
        f"scan RW7 event --prefix {prefix} --pattern 312 --cells p:X", "p_X", "cells"
    ) == [("1", 14)]
    assert "1 rows, 14 cells" in capsys.readouterr().out
    assert result_of("scan RW7 param --cells f:R", "f_R", "cells") == [(b"1", 6)]


def test_index_and_search(saltwing, result_of, tmp_path):
    for _ in range(2):
        saltwing("load-and-index ~/events RW7:event RW7 docs")
    assert result_of(
        "search docs --where 'exceedence = 0' --facets sn", "facet_value", "hits"
    ) == [("A1", 1), ("B", 1)]
    assert result_of("search docs --text CHIP", "lds_data") == [("chip detector",)]
    (tmp_path / "mapping.json").write_text(
        json.dumps([{"name": "seconds", "qualifier": "D", "type": "int"}])
    )
    saltwing("index RW7:event short --mapping ~/mapping.json")
    assert result_of("search short --rows 2", "position", "seconds", "total_hits") == [
        (1, 12, 3),
        (2, 12, 3),
    ]
    saltwing("search short --rows 1 --output ~/page --format json")
    assert [
        json.loads(page.read_text())["seconds"]
        for page in (tmp_path / "page").glob("*.json")
    ] == [12]


def test_streaming_from_text_files(saltwing, result_of):
    saltwing("follow-events ~/events event --fleet RW7 --progress ~/p1")
    saltwing("follow-series ~/series param merged --fleet RW7 --progress ~/p2")
    saltwing("follow-exceedances ~/events hours --fleet RW7 --progress ~/p3")
    saltwing("follow-status ~/events status --fleet RW7 --progress ~/p4")
    saltwing("follow-operations ~/events ~/series arrivals --fleet RW7 --progress ~/p5")
    assert result_of("show event", "sn") == [("A1",), ("A1",), ("B",)]
    assert result_of("show merged", "offsets") == [([0, 5],)]
    assert result_of("show hours", "events", "exceedances") == [(3, 1)]
    assert result_of("show status", "sn", "operation_events") == [("A1", 2), ("B", 1)]
    assert result_of("show arrivals", "sn", "status") == [
        ("A1", "complete"),
        ("B", "events_only"),
    ]


def test_collection_stays_in_sync_after_streaming_withdrawal_and_archival(
    saltwing, result_of, tmp_path
):
    (tmp_path / "faulty").mkdir()
    (tmp_path / "faulty" / "b.tsv").write_text(make_event_line(sn="B", dur="99"))
    saltwing("follow-and-index ~/events event docs --fleet RW7 --progress ~/progress")
    saltwing("load-withdrawably ~/faulty event RW7 --loaded-at 2999-01-01")
    saltwing("index event docs --update")
    assert result_of("show docs", "sn", "duration") == [
        ("A1", 12),
        ("A1", 12),
        ("B", 99),
    ]
    saltwing(f"withdraw event {result_of('aircraft event RW7 B', 'file_path')[0][0]}")
    saltwing("index event docs --update")
    assert result_of("show docs", "duration") == [(12,)] * 3
    saltwing("archive event old 2025-03-02 --collection docs")
    assert result_of("count") == [("docs", 0, 0), ("event", 0, 0), ("old", 3, 42)]


def test_load_all_fleets_and_batch_read(saltwing, result_of, tmp_path, capsys):
    write_export(
        tmp_path / "lines",
        "event_lines",
        [("a.tsv", fleet, week(1), make_event_line()) for fleet in "XY"],
    )
    write_export(
        tmp_path / "requests",
        "key_requests",
        [(1, "prefix", b"", None), (2, "get", b"absent", None)],
    )
    saltwing("create-table X:event g 2 2")
    saltwing("load-fleets event ~/lines")
    assert result_of(
        "read-batch X event --keys ~/requests --fields dur", "request_id", "dur"
    ) == [(1, "12"), (2, None)]
    assert "1 rows, 14 cells" in capsys.readouterr().out


def test_maintenance_commands_on_attached_export(
    spark, saltwing, result_of, awkward, tmp_path
):
    spark.read.parquet(f"{awkward}/event_changes.parquet").write.parquet(
        str(tmp_path / "feed")
    )
    saltwing(f"attach event {awkward}/event_store.parquet")
    saltwing(
        "follow-changes ~/feed event followed --facets has_lds --progress ~/progress"
    )
    saltwing("apply-changes event ~/feed")
    saltwing("compact event")
    saltwing("index event rebuilt")
    assert result_of("show followed") == result_of("show rebuilt")
    facet_counts = result_of(
        "search rebuilt --facets has_lds", "field", "facet_value", "hits"
    )
    assert result_of("show followed_facets") == facet_counts
    saltwing(f"attach legacy {awkward}/legacy_store.parquet")
    saltwing("resalt event wider 32 8")
    saltwing("migrate legacy wider")
    for (key,) in set(result_of("show wider", "row_key")):
        assert key[:2] == plain.row_key(*plain.parse_row_key(key), salts=256)[:2]


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("create-table event f 10 10", "exists"),
        ("create-table other f 400 100", "40000 salts"),
        ("load-events ~/events ~/staging event f RW7 99", "100 salts"),
        ("load-events ~/events ~/staging event f RW7 100 --strict", "1 malformed"),
        ("load-events ~/events ~/staging absent f RW7 100", "no table"),
        ("load-events ~/nowhere ~/staging event f RW7 100", "nowhere"),
        ("count --namespace unknown", "does not exist"),
        ("scan a b --prefix x --key y", "not several"),
    ],
)
def test_invalid_commands_print_error_and_exit_nonzero(
    saltwing, capsys, line, complaint
):
    saltwing("create-table event f 10 10")
    saltwing(line, succeeds=False)
    assert complaint in capsys.readouterr().err
