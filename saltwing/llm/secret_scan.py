"""Detect and redact credentials, including those inside nested encodings."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import quote_identifier
from saltwing.llm.inputs import normalize_text, prepare_texts
from saltwing.llm.layers import ANY_ENCODING_PATTERN, DecodedText, Span, unwrap


class SecretRule(NamedTuple):
    """A regex whose matches count as secrets if the last capture group has at least `shortest` characters."""

    pattern: str
    shortest: int = 0


RULES = {
    "assign": SecretRule(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": SecretRule(r"(AKIA[A-Z0-9]{14,})"),
    "hex": SecretRule(r"([0-9a-f]{16,})"),
}

# Finding kind for a span that could not be scanned because it exceeds the document's decoding budget.
OPAQUE = "opaque"
KINDS = [*RULES, OPAQUE]

# Per-document decoding budget in characters: a fixed base plus a multiple of the document's length.
MAX_DECODED_CHARS = 32 << 20
MAX_EXPANSION_RATIO = 16

PLACEHOLDER = "[REDACTED]"

_PATTERNS = {kind: re.compile(rule.pattern, re.ASCII) for kind, rule in RULES.items()}
_PREFILTER_PATTERN = "|".join(
    [*(rule.pattern for rule in RULES.values()), ANY_ENCODING_PATTERN]
)

# Fixed overhead per decoded layer, so that many tiny layers also exhaust the budget.
_LAYER_CHARS = 8

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "layers": pa.list_(pa.string()),
    }
)


class Finding(NamedTuple):
    """A secret at code point offsets [`start`, `end`), with its encoding `layers` listed outermost first."""

    kind: str
    start: int
    end: int
    layers: list[str]


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's `doc_id` and `findings`, an array of `Finding` sorted by start, kind and end.

    Plaintext secrets have no layers. An encoded secret spans the characters that encode it, or the entire stream if
    it was compressed. Null and empty texts have no findings. Each row is scanned independently and in full, without
    a shuffle, so long texts, duplicate rows and null ids need no special handling.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings = [
                find_secrets(text) if text else []
                for text in _prefilter_texts(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "findings": pa.array(findings, pa.list_(_FINDING_TYPE)),
                }
            )

    schema = "doc_id long, findings array<struct<kind: string, start: int, end: int, layers: array<string>>>"
    return prepare_texts(docs, id_col, text_col).mapInArrow(scan, schema)


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each run of overlapping or adjacent findings with one placeholder, preserving all rows and columns.

    If given, `length_col` is updated to the new character count of each redacted text. All other rows are unchanged,
    including those with null text.
    """

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _redact_text(text, placeholder) if text else None
                for text in _prefilter_texts(texts)
            ],
            pa.string(),
        )

    redacted = F.arrow_udf(redact, "string")(normalize_text(text_col))
    updates = {
        text_col: redacted,
        **({length_col: F.length(redacted)} if length_col else {}),
    }
    return docs.withColumns(
        {
            name: F.coalesce(value, F.col(quote_identifier(name)))
            for name, value in updates.items()
        }
    )


def find_secrets(text: str) -> list[Finding]:
    """Scan a text and its decoded layers for secrets until no decoder produces new output.

    Layers are deduplicated by text and source span, which breaks cycles and merges paths that differ only in
    decoding order. Traversal is breadth-first, so each secret is reported with the fewest layers.
    """
    remaining_budget = MAX_DECODED_CHARS + MAX_EXPANSION_RATIO * len(text)
    worklist: deque[tuple[str, tuple[DecodedText, ...]]] = deque([(text, ())])
    seen = {(text, (0, len(text)))}
    paths_by_finding = {}
    while worklist:
        layer, path = worklist.popleft()
        for kind, pattern in _PATTERNS.items():
            for match in pattern.finditer(layer):
                if len(match[match.lastindex]) >= RULES[kind].shortest:
                    paths_by_finding.setdefault(
                        (kind, *_resolve_source_span(path, match.span())), path
                    )
        for decoded in unwrap(layer, remaining_budget):
            decoded_path = (*path, decoded)
            if (
                not decoded.text
                or (
                    decoded.text,
                    source_span := _resolve_source_span(
                        decoded_path, (0, len(decoded.text))
                    ),
                )
                in seen
            ):
                continue
            if len(decoded.text) + _LAYER_CHARS > remaining_budget:
                # The rest of this layer cannot be decoded within the budget, so report the entire layer.
                paths_by_finding.setdefault(
                    (OPAQUE, *_resolve_source_span(path, (0, len(layer)))), path
                )
                break
            remaining_budget -= len(decoded.text) + _LAYER_CHARS
            seen.add((decoded.text, source_span))
            worklist.append((decoded.text, decoded_path))
    findings = (
        Finding(*span, [step.encoding for step in path])
        for span, path in paths_by_finding.items()
    )
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _resolve_source_span(path: tuple[DecodedText, ...], span: Span) -> Span:
    for step in reversed(path):
        span = step.source(*span)
    return span


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text, or None if a fast regex pass finds no match for any secret rule or encoding."""
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return (
        texts[i].as_py() if is_candidate else None
        for i, is_candidate in enumerate(candidate_mask)
    )


def _redact_text(text: str, placeholder: str) -> str | None:
    clean_segments, last_end = [], 0
    for finding in find_secrets(text):
        if finding.start > last_end or not clean_segments:
            clean_segments.append(text[last_end : finding.start])
        last_end = max(last_end, finding.end)
    return (
        placeholder.join([*clean_segments, text[last_end:]]) if clean_segments else None
    )
