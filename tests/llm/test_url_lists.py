import random
from datetime import datetime, timedelta, timezone
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from saltwing.llm.url_lists import (
    ACTIONS,
    SCOPES,
    classify_captures,
    build_validity_intervals,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support.settings import cluster_like

ENTRY_SCHEMA = "list_name string, scope string, pattern string, action string, effective_at timestamp, expires_at timestamp"
MAX_TIMESTAMP = datetime.max.replace(tzinfo=timezone.utc)


def day(epoch_days):
    return (
        None
        if epoch_days is None
        else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(days=epoch_days)
    )


def classify_test_captures(spark, entries, captures):
    captures_df = with_conflicting_columns(
        table(spark, captures, "page_id long, url string, fetched_at timestamp")
    )
    return classify_captures(
        captures_df,
        build_validity_intervals(
            table(spark, entries, ENTRY_SCHEMA).withColumn("block", F.lit(1))
        ),
    )


def reference_verdict(entries, url, fetched_at):
    parts, latest_actions = urlsplit(url), {}
    sorted_entries = sorted(
        entries,
        key=lambda entry: (
            entry[4],
            ACTIONS.index(entry[3]),
            entry[5] or MAX_TIMESTAMP,
        ),
    )
    for name, scope, pattern, action, start, end in sorted_entries:
        if start <= fetched_at:
            latest_actions[name, scope, pattern] = (
                action if fetched_at < (end or MAX_TIMESTAMP) else "remove"
            )
    matchers = {
        "domain": lambda pattern: f".{parts.hostname}".endswith(f".{pattern}"),
        "host": lambda pattern: parts.hostname == pattern,
        "path": lambda pattern: f"{parts.hostname}{parts.path}/".startswith(
            f"{pattern}/"
        ),
        "url": lambda pattern: url.split("://")[1] == pattern,
    }
    matching_rules = [
        (SCOPES.index(scope), len(pattern), action, name)
        for (name, scope, pattern), action in latest_actions.items()
        if action != "remove" and matchers[scope](pattern)
    ]
    return max(matching_rules)[2:] if matching_rules else ("unlisted", None)


@pytest.mark.parametrize("large", [False, True])
def test_verdicts_match_reference_for_random_list_histories(spark, large):
    rng = random.Random(1)
    hosts = [
        "example.org",
        "a.example.org",
        "b.a.example.org",
        "notexample.org",
        "example.net",
    ]
    paths = ["", "/x", "/x/y", "/xy"]

    def random_address(scope):
        path = rng.choice(paths) if scope in ("path", "url") else ""
        return (
            rng.choice(hosts)
            + path
            + (rng.choice(["", "?q=1"]) if scope == "url" else "")
        )

    def random_timestamp():
        return day(
            rng.randint(-20, 20) * rng.choice([1 / 86_400_000_000, 1 / 24, 1, 1, 400])
        )

    entries = [
        (
            rng.choice("AB"),
            scope,
            random_address(scope),
            rng.choice(ACTIONS),
            random_timestamp(),
            rng.choice([None, random_timestamp()]),
        )
        for scope in rng.choices(SCOPES, k=400)
    ]
    captures = [
        (page_id, f"https://{random_address('url')}", random_timestamp())
        for page_id in range(800)
    ]
    with cluster_like(spark, large):
        actual = classify_test_captures(
            spark, entries + entries[:50], captures + captures[:50]
        ).collect()
    assert sorted((row.page_id, row.verdict, row.list_name) for row in actual) == [
        (page_id, *reference_verdict(entries, url, fetched_at))
        for page_id, url, fetched_at in captures
    ]
    assert {(row.verdict, row.kept) for row in actual} == {
        ("block", False),
        ("allow", True),
        ("unlisted", True),
    }


def test_builds_validity_intervals_and_ignores_invalid_entries(spark):
    history = [
        ("block", 1, None),
        ("remove", 40, None),
        ("allow", 90, 95),
        ("allow", 99, None),
        ("block", 99, None),
    ]
    valid_rows = [
        ("A", "host", "HTTP://Example.ORG./x", action, day(start), day(end))
        for action, start, end in history
    ]
    invalid_rows = [
        (*valid_rows[1][:i], value, *valid_rows[1][i + 1 :])
        for i, value in [(1, "?"), (2, "/"), (3, "?")]
    ]
    null_rows = [(*valid_rows[0][:i], None, *valid_rows[0][i + 1 :]) for i in range(5)]
    intervals_df = build_validity_intervals(
        table(spark, valid_rows + invalid_rows + null_rows, ENTRY_SCHEMA)
    )
    day_cols = (F.unix_seconds(name) / 86_400 for name in ("valid_from", "valid_to"))
    assert sorted(intervals_df.select(*day_cols, "action", "pattern").collect()) == [
        (1, 40, "block", "example.org"),
        (90, 95, "allow", "example.org"),
        (99, None, "block", "example.org"),
    ]


def test_handles_url_variants_invalid_urls_and_null_timestamps(spark):
    entries = [
        ("A", "domain", "bad.example", "block", day(0), None),
        ("A", "path", "ok.example/private/", "block", day(0), None),
        ("A", "host", "[::1]", "block", day(0), day(9)),
    ]
    expected = {
        " HTTPS://user:pass@WWW.Bad.Example.:8080/a?b#c\n": "block",
        "bad.example": "block",
        "http://ok.example@bad.example": "block",
        "http://bad.example@ok.example/bad.example?bad.example": "unlisted",
        "http://ok.example//private//" + "deep/" * 50_000: "block",
        "http://ok.example/privateer": "unlisted",
        "http://[::1]:80/": "block",
        **dict.fromkeys(
            [None, "", "http://", "file:///x", "no url", "http://x:y/"], "invalid"
        ),
    }
    undated_captures = [(1, "bad.example/", None), (1, "http://[::1]", None)]
    actual = classify_test_captures(
        spark, entries, [(None, url, day(5)) for url in expected] + undated_captures
    ).collect()
    assert {row.url: row.verdict for row in actual} == expected | {
        "bad.example/": "block",
        "http://[::1]": "unlisted",
    }


def test_hot_host_with_long_history_avoids_join_explosion(spark):
    entries_df = spark.range(100_000).selectExpr(
        "'A' AS list_name",
        "'host' AS scope",
        "'hot.example' AS pattern",
        "if(id % 2 = 0, 'block', 'allow') AS action",
        "timestamp_seconds(60 * id) AS effective_at",
    )
    captures_df = spark.range(100_000).selectExpr(
        "id AS page_id",
        "'hot.example' AS url",
        "timestamp_seconds(60 * id + 7) AS fetched_at",
    )
    result_df = classify_captures(captures_df, build_validity_intervals(entries_df))
    assert result_df.where("kept = (page_id % 2 = 1)").count() == 100_000


def test_empty_lists_and_empty_captures(spark):
    assert [
        row.verdict
        for row in classify_test_captures(
            spark, [], [(1, "example.org", day(1))]
        ).collect()
    ] == ["unlisted"]
    assert classify_test_captures(
        spark, [("A", "host", "example.org", "block", day(0), None)], []
    ).isEmpty()
