import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest
import zstandard

from saltwing.llm import jobs, secret_scan
from saltwing.llm.layers import DecodedText
from saltwing.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
)

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "MADEUPFORTEST234"
PASSWORD_ASSIGNMENT = "Password = 'Made-Up_For.The+Test"

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def make_compressed_encoder(compress):
    return lambda text: base64.b64encode(
        compress(f"{text} {'padding ' * 9}".encode())
    ).decode()


ENCODERS = {
    ("url",): lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    ("unicode",): lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    ("base64",): lambda text: base64.urlsafe_b64encode(text.encode()).decode(),
    ("base64", "gzip"): make_compressed_encoder(gzip.compress),
    ("base64", "zlib"): make_compressed_encoder(zlib.compress),
    ("base64", "bzip2"): make_compressed_encoder(bz2.compress),
    ("base64", "xz"): make_compressed_encoder(lzma.compress),
}


def reference_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def find_access_keys(text):
    return [finding for finding in find_secrets(text) if finding.kind == "access"]


def test_plaintext_secrets_match_reference_rules(spark):
    rng = random.Random(1)
    parts = [
        "toKen",
        "api_key",
        "APIKEY",
        "\N{LATIN SMALL LETTER LONG S}ecret",
        "to\N{KELVIN SIGN}en",
        "AKIA",
        "🙂",
    ]
    parts += ["=", ":", " ", "'", '"', "\n", "0123abcd", "ABCDEFG", "f", "%41"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(600)]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                generate_text(rng, 200_000) + " " + FAKE_ACCESS_KEY,
            ]
        ),
        (None, FAKE_ACCESS_KEY),
        (None, FAKE_ACCESS_KEY),
    ]
    actual = Counter(
        (doc_id, *(finding[:3] for finding in findings if not finding.layers))
        for doc_id, findings in scan_secrets(documents(spark, rows)).collect()
    )
    assert actual == Counter((doc_id, *reference_spans(text)) for doc_id, text in rows)


def test_triple_encoded_secrets_are_decoded_and_mapped_to_source_span(spark):
    cases = {}
    for encodings in permutations(ENCODERS, 3):
        encoded = FAKE_ACCESS_KEY
        for layers in reversed(encodings):
            encoded = ENCODERS[layers](encoded)
        cases[len(cases)] = (
            f"🙂 see {encoded} there",
            [layer for layers in encodings for layer in layers],
        )
    actual = scan_secrets(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in cases.items()])
    ).collect()
    for doc_id, findings in actual:
        text, layers = cases[doc_id]
        detected_layers = [
            finding.layers
            for finding in findings
            if finding.kind == "access"
            and finding.start == 6
            and finding.end <= len(text) - 6
        ]
        assert layers in detected_layers


@pytest.mark.parametrize(
    "disguised",
    [
        "%41%4bI%252541" + FAKE_ACCESS_KEY[4:-1] + "%34",
        "&#65;&#x4B;\\x49\\u{41}\\U0000004d%u0041" + FAKE_ACCESS_KEY[6:],
        FAKE_ACCESS_KEY[:3]
        + "\N{ZERO WIDTH SPACE}\N{SOFT HYPHEN}"
        + FAKE_ACCESS_KEY[3:],
        "".join(chr(ord(char) + 0xFEE0) for char in FAKE_ACCESS_KEY),
    ],
)
def test_obfuscated_secret_maps_to_exact_source_span(disguised):
    text = f"%20é&#33; {disguised} \\x21"
    assert [
        text[finding.start : finding.end] for finding in find_access_keys(text)
    ] == [disguised]


@pytest.mark.parametrize("before", range(6))
def test_base64_span_covers_only_the_encoded_secret(before):
    encoded = base64.encodebytes(
        f"{'.' * (100 + before)}{FAKE_ACCESS_KEY}{'.' * 100}".encode()
    ).decode()
    text = "files/"[:before] + encoded
    (finding,) = find_access_keys(text)
    assert (
        "\n" in text[finding.start : finding.end] and finding.end - finding.start <= 29
    )
    for offset in (finding.start + 1, finding.end - 12):
        assert not find_access_keys(text[:offset] + "/" + text[offset + 1 :])


def test_detects_secrets_in_utf16_zstandard_and_corrupt_streams():
    rng = random.Random(2)
    noise = "".join(rng.choices("xyz ", k=4000))
    payload = f"{noise[:900]} {FAKE_ACCESS_KEY} {noise}".encode()
    truncated = gzip.compress(payload)[:-200]
    bad_checksum = zlib.compress(payload)[:-1] + b"?"
    for data in (
        FAKE_ACCESS_KEY.encode("utf-16"),
        zstandard.compress(payload),
        truncated,
        bad_checksum,
    ):
        assert find_access_keys(base64.b64encode(data).decode())


def test_large_binary_attachment_is_fully_scanned():
    noise = random.Random(3).randbytes(6_000_000)
    assert [
        finding.kind
        for finding in find_secrets(
            base64.b64encode(noise + FAKE_ACCESS_KEY.encode()).decode()
        )
    ] == ["access"]


def test_deeply_nested_encoding_is_fully_decoded():
    (finding,) = find_access_keys("%" + "25" * 300 + "41" + FAKE_ACCESS_KEY[1:])
    assert finding.layers == ["url"] * 301


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def reverse_text(text, budget):
        yield DecodedText(
            "mirror",
            text[::-1],
            lambda start, end: (len(text) - end, len(text) - start),
        )

    monkeypatch.setattr(secret_scan, "unwrap", reverse_text)
    assert find_secrets(f"{FAKE_ACCESS_KEY[::-1]} and so on") == [
        ("access", 0, len(FAKE_ACCESS_KEY), ["mirror"])
    ]


def test_decompression_bomb_is_reported_as_opaque():
    bomb = base64.b64encode(bz2.compress(b"z" * (40 << 20))).decode().rstrip("=")
    findings = find_secrets(f"see {bomb} and {FAKE_ACCESS_KEY}")
    assert [finding.kind for finding in findings] == ["opaque", "access"]
    assert findings[0][1:3] == (4, 4 + len(bomb))


def test_redaction_removes_all_secrets_and_preserves_other_content(spark):
    encoded = ENCODERS["url",](FAKE_ACCESS_KEY)
    redactions = {
        f"{FAKE_ACCESS_KEY} é {PASSWORD_ASSIGNMENT}' {encoded}.": "[REDACTED] é [REDACTED]' [REDACTED].",
        "token=" + "ab" * 9: "[REDACTED]",
    }
    rows = list(enumerate([*EDGE_CASE_TEXTS[:-1], *redactions]))
    docs_df = documents(spark, rows).selectExpr("*", "-1L AS n_chars")
    redacted_df = redact_secrets(docs_df, length_col="n_chars")
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and get_executed_plan(redacted_df).count("redact(") == 1
    )
    assert sorted(redacted_df.select("doc_id", "text", "n_chars").collect()) == [
        (
            doc_id,
            redactions.get(text, text),
            len(redactions[text]) if text in redactions else -1,
        )
        for doc_id, text in rows
    ]
    assert scan_secrets(redacted_df).where("size(findings) > 0").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(documents(spark, [])).collect()
        == redact_secrets(documents(spark, [])).collect()
        == []
    )


def test_secret_report_job_counts_and_hashes_plaintext_spans(spark, sample):
    texts = dict(
        jobs.read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    report = jobs.secret_report(spark, sample).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = reference_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind, *_ in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
