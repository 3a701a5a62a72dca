"""Point-in-time classification of captured URLs against the blocklists and allowlists in effect at fetch time."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import (
    quote_identifier,
    named_struct,
    with_columns_computed_once,
)
from saltwing.llm.inputs import normalize_id
from saltwing.llm.skew import SkewAwareLookup
from saltwing.operators.ordering import RunningAggregate, with_running_aggregates
from saltwing.sources.workspace import checkpoint_to_shared_dir

# Rule scopes, from least to most specific: a host and its subdomains, an exact host, a path and its subpaths on one
# host, or an exact URL including its query.
SCOPES = ("domain", "host", "path", "url")

# Actions in ascending order of precedence, which breaks ties between entries with the same rule and timestamp.
ACTIONS = ("remove", "allow", "block")

# Verdicts for a capture that matches no rule, and for one whose URL has no host.
UNLISTED, INVALID = "unlisted", "invalid"

# Matches an optional scheme and user, the host, an optional port, the path and the query. The fragment is ignored.
_URL_PATTERN = (
    r"(?s)^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?"
    r"(\[[0-9A-Fa-f:.]+\]|[^\s/?#:@\[\]]+)(?::[0-9]*)?(/[^?#]*)?(\?[^#]*)?(?:#.*)?\z"
)

# Sentinel end time for open-ended intervals, in epoch microseconds; later than any real timestamp.
_MAX_TIME_MICROS = 1 << 62

# Each rule's history is sorted in blocks of 2^40 microseconds, about two weeks.
_HISTORY_BLOCK_BITS = 40

# Each time grid has cells 2^4 times as wide as those of the previous grid.
_GRID_BITS = 4

_RULE_KEY = ["scope", "pattern"]


class _ParsedUrl(NamedTuple):
    """URL components, excluding scheme, user, port and fragment. The host is lowercased, or null if missing."""

    host: Column
    path: Column
    query: Column

    @classmethod
    def of(cls, url: Column) -> _ParsedUrl:
        host, path, query = (
            F.regexp_extract(F.btrim(url, F.lit(" \t\r\n")), _URL_PATTERN, group)
            for group in (1, 2, 3)
        )
        host = F.nullif(F.btrim(F.lower(host), F.lit(".")), F.lit(""))
        return cls(
            host,
            F.rtrim(F.regexp_replace(path, "//+", "/"), F.lit("/")),
            F.rtrim(query, F.lit("?")),
        )


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Convert timestamped list entries into validity intervals for each block or allow rule.

    An entry has `list_name`, `scope` (one of `SCOPES`), `pattern` (a host or URL), `action` (one of `ACTIONS`),
    `effective_at` and, optionally, `expires_at`. It is valid from `effective_at` (inclusive) until it expires or is
    superseded by a later entry for the same list and rule (exclusive). Entries with a missing required value or an
    invalid scope, action or pattern are ignored. Duplicate entries have no effect.

    The result has `list_name`, `scope`, the normalised `pattern`, `action`, `valid_from` and `valid_to`, which is
    null for open-ended intervals. Intervals for the same list and rule never overlap.
    """
    parsed_url = _ParsedUrl.of(F.col("pattern"))
    scope = F.col("scope")
    path = F.when(scope.isin("path", "url"), parsed_url.path).otherwise("")
    pattern = F.concat(
        parsed_url.host, path, F.when(scope == "url", parsed_url.query).otherwise("")
    )
    expiry = _to_epoch_micros(
        F.col("expires_at") if "expires_at" in entries_df.columns else F.lit(None)
    )
    normalized_df = entries_df.where(
        scope.isin(*SCOPES) & F.col("action").isin(*ACTIONS)
    ).select(
        "list_name",
        "scope",
        pattern.alias("pattern"),
        _to_epoch_micros(F.col("effective_at")).alias("start"),
        named_struct(
            precedence=F.array_position(F.lit(list(ACTIONS)), F.col("action")),
            action=F.col("action"),
            expiry=F.coalesce(expiry, F.lit(_MAX_TIME_MICROS)),
        ).alias("entry"),
    )
    key_cols = ["list_name", *_RULE_KEY]
    history_df = checkpoint_to_shared_dir(
        normalized_df.dropna()
        .groupBy(*key_cols, "start")
        .agg(F.max("entry").alias("entry"))
    )
    history_df = history_df.withColumn(
        "block", F.shiftright("start", _HISTORY_BLOCK_BITS)
    )
    versions_df = with_running_aggregates(
        history_df,
        key_cols,
        ["start"],
        superseded=RunningAggregate("min", F.col("start"), "after"),
    )
    end = F.least("superseded", "entry.expiry")
    return versions_df.where(
        (F.col("entry.action") != "remove") & (F.col("start") < end)
    ).select(
        *key_cols,
        "entry.action",
        F.timestamp_micros("start").alias("valid_from"),
        F.timestamp_micros(F.nullif(end, F.lit(_MAX_TIME_MICROS))).alias("valid_to"),
    )


def classify_captures(
    captures_df: DataFrame,
    intervals_df: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Return each capture's `page_id`, `url`, `fetched_at`, `verdict`, `kept` flag and the rule interval applied.

    Matching intervals from `build_validity_intervals` that are active at fetch time are ranked by most specific scope,
    then longest pattern, then block over allow, then greatest list name. The verdict is the top match's action,
    `UNLISTED` if there is no match, or `INVALID` if the URL is null or has no host. `kept` is false for blocked and
    invalid captures. A capture with a null fetch time is matched against open-ended intervals. Duplicate rows are
    deduplicated, and null ids get no special handling.
    """
    intervals_df = checkpoint_to_shared_dir(intervals_df)
    capture_cols = ["page_id", "url", "fetched_at"]
    normalized_df = captures_df.select(
        normalize_id(id_col),
        F.col(quote_identifier(url_col)).cast("string"),
        F.col(quote_identifier(time_col)).cast("timestamp"),
    ).toDF(*capture_cols)
    parsed_df = with_columns_computed_once(
        normalized_df, **_ParsedUrl.of(F.col("url"))._asdict()
    )
    matches_df = _point_in_time_join(
        _explode_candidate_rules(parsed_df, intervals_df), intervals_df
    )
    ranked_rule = F.struct(
        F.array_position(F.lit(list(SCOPES)), F.col("scope")),
        F.length("pattern"),
        *("action", "list_name", *_RULE_KEY, "valid_from", "valid_to"),
    )
    # Union in every capture with a null rule to avoid joining the matches back to the captures.
    ranked_matches_df = matches_df.select(
        *capture_cols, "host", ranked_rule.alias("ruling")
    )
    combined_df = ranked_matches_df.unionByName(
        parsed_df.select(*capture_cols, "host"), allowMissingColumns=True
    )
    best_match_df = combined_df.groupBy(*capture_cols, "host").agg(
        F.max("ruling").alias("ruling")
    )
    verdict = F.when(F.col("host").isNull(), INVALID).otherwise(
        F.coalesce("ruling.action", F.lit(UNLISTED))
    )
    return best_match_df.select(
        *capture_cols,
        verdict.alias("verdict"),
        verdict.isin("allow", UNLISTED).alias("kept"),
        *(
            f"ruling.{name}"
            for name in ("list_name", *_RULE_KEY, "valid_from", "valid_to")
        ),
    )


def _to_epoch_micros(timestamp: Column) -> Column:
    return F.unix_micros(timestamp.cast("timestamp"))


def _explode_candidate_rules(
    parsed_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Explode each capture into every `scope` and `pattern` that could match it, up to the maximum depth in any list."""

    def max_depth(scope: str, separator: str) -> Column:
        return F.coalesce(
            F.max(
                F.when(F.col("scope") == scope, F.size(F.split("pattern", separator)))
            ),
            F.lit(1),
        )

    def depth_range(parts_col: str, limit: int) -> Column:
        return F.sequence(F.lit(1), F.least(F.size(parts_col), F.lit(limit)))

    def join_slice(
        parts_col: str, start: Column | int, length: Column, separator: str
    ) -> Column:
        return F.array_join(F.slice(parts_col, start, length), separator)

    def build_rule_key(scope: str, pattern: Column) -> Column:
        return named_struct(scope=F.lit(scope), pattern=pattern)

    max_domain_depth, max_path_depth = intervals_df.agg(
        max_depth("domain", "[.]"), max_depth("path", "/")
    ).first()
    host_path = F.concat("host", "path")
    split_df = with_columns_computed_once(
        parsed_df.dropna(subset="host"),
        labels=F.split("host", "[.]"),
        steps=F.split(host_path, "/"),
    )
    rule_keys = F.concat(
        F.transform(
            depth_range("labels", max_domain_depth),
            lambda n: build_rule_key("domain", join_slice("labels", -n, n, ".")),
        ),
        F.transform(
            depth_range("steps", max_path_depth),
            lambda n: build_rule_key("path", join_slice("steps", 1, n, "/")),
        ),
        F.array(
            build_rule_key("host", F.col("host")),
            build_rule_key("url", F.concat(host_path, "query")),
        ),
    )
    return split_df.select("page_id", "url", "fetched_at", "host", F.inline(rule_keys))


def _point_in_time_join(candidates_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Join each candidate to the intervals with the same rule key that are active at `fetched_at`.

    Each interval is indexed in the finest time grid whose cells are at least as long as the interval, so it spans at
    most two cells. A candidate probes one cell in each grid its rule uses, and each cell has at most 17 intervals per
    list. This bounds the work per capture regardless of a rule's history length or the number of captures per host.
    """
    start = _to_epoch_micros(F.col("valid_from"))
    end = F.coalesce(_to_epoch_micros(F.col("valid_to")), F.lit(_MAX_TIME_MICROS))
    fetch_time = F.coalesce(
        _to_epoch_micros(F.col("fetched_at")), F.lit(_MAX_TIME_MICROS - 1)
    )

    def to_cell(epoch_micros: Column) -> Column:
        return F.call_function("shiftright", epoch_micros, F.col("grid"))

    grid = F.least(
        _GRID_BITS * F.ceil(F.length(F.bin(end - start - 1)) / _GRID_BITS), F.lit(63)
    ).cast("int")
    cells = F.explode(F.sequence(to_cell(start), to_cell(end - 1)))
    interval_lookup = SkewAwareLookup(
        intervals_df.withColumn("grid", grid).withColumn("cell", cells)
    )
    grid_lookup = SkewAwareLookup(
        interval_lookup.table.select(*_RULE_KEY, "grid").distinct()
    )
    probes_df = grid_lookup.join(candidates_df, _RULE_KEY, "page_id").withColumn(
        "cell", to_cell(fetch_time)
    )
    return interval_lookup.join(
        probes_df, [*_RULE_KEY, "grid", "cell"], "page_id"
    ).where((start <= fetch_time) & (fetch_time < end))
