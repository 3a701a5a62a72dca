"""Tests for custom collection schemas, relevance ranking and diagnostic text decoding."""

import math
import re

import pytest

from saltwing.operators.cells import Field
from saltwing.operators.diagnostics import decode_diagnostics
from saltwing.operators.documents import (
    ensure_collection,
    read_live_documents,
    rebuild_collection,
)
from saltwing.operators.search import tokenise_query
from saltwing.plans.events.jobs import lds_payload_decode
from saltwing.plans.search.jobs import search_ranked
from saltwing.schema import CELL_SCHEMA, EVENT_QUALIFIERS
from saltwing.sources.kinds import CELLS
from tests.support import plain
from tests.support.build import START_MS, week
from tests.support.compare import assert_same_rows


def test_rebuild_drops_unknown_fields_and_deleted_rows(spark, warehouse):
    def overwrite_event_table(*cells):
        return (
            warehouse.table("event")
            .ensure()
            .switch_to(spark.createDataFrame(list(cells), CELL_SCHEMA), CELLS)
        )

    mapping = [Field("grade", "G", "int", "m"), Field("remark", "R")]
    collection = ensure_collection(
        warehouse.table("docs"), [mapping[0], Field("unfilled", "U")]
    )
    rebuild_collection(
        overwrite_event_table((b"\x01", "m", "G", week(0), "1")), mapping, collection
    )
    updated_table = overwrite_event_table(
        (b"\x02", "m", "G", week(0), "07"), (b"\x02", "f", "R", week(0), "x")
    )
    rebuild_collection(updated_table, mapping, collection)
    assert read_live_documents(collection).columns == ["id", "grade", "unfilled"]
    assert_same_rows(read_live_documents(collection), [("02", 7, None)])


def test_rejects_unknown_field_types_and_empty_queries():
    with pytest.raises(ValueError):
        Field("when", "T", "decimal")
    with pytest.raises(ValueError):
        tokenise_query("温度 !")


def test_ranking_matches_reference_bm25_scores(spark, dataset):
    cells = {
        qualifier: plain.get_current_cell_texts(dataset, qualifier)
        for qualifier in EVENT_QUALIFIERS.values()
    }

    def tokenise_cell(key, qualifier):
        return [
            token.lower()
            for token in re.findall("[A-Za-z0-9]+", cells[qualifier].get(key, ""))
        ]

    docs = {
        key: tokenise_cell(key, "EN") * 2 + tokenise_cell(key, "LD")
        for texts in cells.values()
        for key in texts
    }
    avg_doc_length = sum(map(len, docs.values())) / max(len(docs), 1)
    scores = {}
    for term in ("gearbox", "chip", "detector"):
        term_freqs = {key: doc.count(term) for key, doc in docs.items() if term in doc}
        idf = math.log(
            1 + (len(docs) - len(term_freqs) + 0.5) / (len(term_freqs) + 0.5)
        )
        for key, tf in term_freqs.items():
            term_score = (
                idf
                * tf
                * 2.2
                / (tf + 1.2 * (0.25 + 0.75 * len(docs[key]) / avg_doc_length))
            )
            scores[key] = scores.get(key, 0) + term_score

    hits = sorted(search_ranked(spark, dataset).collect())
    assert [hit.position for hit in hits] == list(range(1, min(len(scores), 100) + 1))
    assert [hit.score for hit in hits] == pytest.approx(
        sorted(scores.values(), reverse=True)[:100]
    )
    assert [hit.score for hit in hits] == pytest.approx(
        [scores[bytes.fromhex(hit.id)] for hit in hits]
    )
    assert all(hit.total_hits == len(scores) for hit in hits)


def test_decodes_latest_diagnostic_text_in_each_format(spark):
    # These diagnostic texts are synthetic test data.
    long_note = "bearing noise\n" * 5000
    cases = {
        "code=4d58;ch=4;margin; a=b;": (
            "decoded",
            "4D58",
            0x4D58,
            4,
            "margin; a=b;",
            3,
        ),
        f"ch= 7;unit=x;CODE=0F;{long_note}": ("decoded", "0F", 15, 7, long_note, 10000),
        "code=zz;ch=1;": ("partial", None, None, 1, "", 0),
        "barcode=1F;Öl": ("partial", None, None, None, "Öl", 1),
        "chip detector seen": ("free_text", None, None, None, "chip detector seen", 3),
    }
    texts = {
        plain.row_key("F", "S", START_MS, "7", n): text
        for n, text in enumerate([*cases, ""])
    }
    cells = [(key, "f", "LD", week(1), text) for key, text in texts.items()]
    stale_cells = [(key, "f", "LD", week(0), "code=1;ch=1;old") for key, *_ in cells]
    decoded_df = decode_diagnostics(
        spark.createDataFrame(cells + stale_cells, CELL_SCHEMA)
    )
    assert_same_rows(
        decoded_df.drop("key_hex"),
        [("F", "S", START_MS, "7", *fields) for fields in cases.values()],
    )


def test_decodes_every_stored_diagnostic_text(spark, dataset):
    def decode_text(text):
        settings, note = {}, text
        while setting := re.match(r"(?a)(\w+)=([^;]*);", note):
            settings.setdefault(setting[1].lower(), setting[2])
            note = note[setting.end() :]
        code = (
            settings["code"].upper()
            if re.fullmatch("[0-9a-fA-F]{1,8}", settings.get("code", ""))
            else None
        )
        channel = plain.parse_int(settings.get("ch", ""))
        status = (
            "free_text"
            if not settings
            else "partial" if code is None or channel is None else "decoded"
        )
        return (
            status,
            code,
            code and int(code, 16),
            channel,
            note,
            len(re.findall("[A-Za-z0-9]+", note)),
        )

    expected = [
        (
            plain.upper_hex(key),
            *(plain.parse_row_key(key) or [None] * 4)[:4],
            *decode_text(text),
        )
        for key, text in plain.get_current_cell_texts(dataset, "LD").items()
        if text
    ]
    assert_same_rows(lds_payload_decode(spark, dataset), expected)
