"""Filter web captures against the blocklist and allowlist rules in effect at fetch time.

The rules are a timestamped change log, which is converted to validity intervals and matched to
captures with an as-of join. Captures and intervals share one timeline per pattern. Long timelines
are sliced so that neither a popular host nor a frequently updated rule causes task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    instr,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    to_json,
    try_url_decode,
)

from depotflow.llm.columns import digest, row_struct
from depotflow.operators.hot_keys import skew_aware_join
from depotflow.operators.sliced_window import SlicedWindow
from depotflow.session import Steps, materialize

# Rule actions in ascending precedence, which breaks ties for the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Matches an optional scheme and user, the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)

_MAX_TIMESTAMP = "timestamp_ntz'9999-12-31 23:59:59.999999'"
_DECISION_COLUMNS = ["pattern", "action", "valid_from", "valid_to"]


def build_validity_intervals(rules_df: DataFrame) -> DataFrame:
    """Build intervals from rules with `pattern`, `action`, `listed_at` and optional `expires_at`.

    A pattern is a host with an optional path, and also matches subdomains and subpaths. A 'block'
    or 'allow' rule applies in [`valid_from`, `valid_to`). `valid_to` is the earlier of its expiry
    and the pattern's next rule (such as a 'remove'), or null if neither exists. Rules without a
    host, timestamp or known action are ignored. Duplicates are merged, keeping the latest expiry.
    """
    has_expiry = "expires_at" in rules_df.columns
    expiry = col("expires_at").cast("timestamp_ntz") if has_expiry else lit(None)
    rule_struct = struct(
        array_position(lit(list(ACTIONS)), col("action")).alias("precedence"),
        coalesce(expiry, expr(_MAX_TIMESTAMP)).alias("expiry"),
        "action",
    )
    valid_rules_df = rules_df.select(
        _build_pattern(
            _extract_host_labels("pattern"), _extract_path_segments("pattern")
        ).alias("pattern"),
        col("listed_at").cast("timestamp_ntz").alias("valid_from"),
        rule_struct.alias("terms"),
    ).filter(
        "pattern not like '/%' and valid_from is not null and terms.precedence > 0"
    )
    with Steps() as steps:
        changes_df = valid_rules_df.groupBy("pattern", "valid_from").agg(
            F.max("terms").alias("terms")
        )
        changes_df = steps.store(changes_df.select("pattern", "valid_from", "terms.*"))
        valid_to = (
            f"nullif(least(expiry, next.valid_from), {_MAX_TIMESTAMP}) as valid_to"
        )
        return materialize(
            SlicedWindow(changes_df, ["pattern"])
            .with_next()
            .filter("action != 'remove' and valid_from < expiry")
            .selectExpr("pattern", "action", "valid_from", valid_to)
        )


def apply_url_rules(
    captures_df: DataFrame, rules_df: DataFrame, keep_unlisted: bool = True
) -> DataFrame:
    """Add the applicable rule interval and a `kept` flag to rows with `url` and `fetched_at`.

    Among the rules in effect at fetch time, the longest host takes precedence, then the longest
    path. Matching ignores scheme, user, port, query, fragment, host case and percent-encoding.
    If no rule applies (e.g. for a null URL or timestamp), `pattern`, `action`, `valid_from` and
    `valid_to` are null and `kept` is set to `keep_unlisted`.

    Duplicate rows are preserved. Existing columns with the output names are overwritten, and all
    others pass through. Empty input gives an empty result; with no rules, every capture is unlisted.
    """
    intervals_df = build_validity_intervals(rules_df)
    fetch_time = col("fetched_at").cast("timestamp_ntz").alias("time")
    visit_key = digest(to_json(array("url", fetch_time.cast("string")))).alias("visit")
    visits_df = captures_df.select(visit_key, "url", fetch_time).dropna()
    with Steps() as steps:
        matches_df = _as_of_join(
            _match_listed_patterns(visits_df, intervals_df), intervals_df, steps
        )
        specificity = [instr("pattern", "/"), length("pattern")]
        most_specific_rule = F.max(struct(*specificity, *_DECISION_COLUMNS)).alias(
            "verdict"
        )
        decisions_df = matches_df.groupBy("visit").agg(most_specific_rule)
        decisions_df = materialize(
            decisions_df.select(
                "visit", *(f"verdict.{name}" for name in _DECISION_COLUMNS)
            )
        )
    passthrough_struct = (
        row_struct().dropFields(*_DECISION_COLUMNS, "kept").alias("row")
    )
    is_allowed = coalesce(col("action") == "allow", lit(keep_unlisted)).alias("kept")
    joined_df = skew_aware_join(
        captures_df.select(passthrough_struct, visit_key), decisions_df, ["visit"]
    )
    return joined_df.select("row.*", *_DECISION_COLUMNS, is_allowed)


def _match_listed_patterns(visits_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Return one row per visit and listed pattern matching its URL, regardless of validity period."""
    # Cap candidate patterns at the longest listed host and path to bound the work for long URLs.
    max_labels, max_segments = intervals_df.agg(
        F.max(size(_extract_host_labels("pattern"))),
        F.max(regexp_count("pattern", lit("/"))),
    ).first()
    labels = col("labels")
    segments = col("segments")
    n_labels = col("n_labels")
    n_segments = col("n_segments")
    host = reverse(
        F.slice(reverse(_extract_host_labels("url")), 1, max_labels or 0)
    ).alias("labels")
    path = F.slice(_extract_path_segments("url"), 1, max_segments or 0).alias(
        "segments"
    )
    pattern = _build_pattern(
        F.slice(labels, -n_labels, n_labels), F.slice(segments, 1, n_segments)
    )
    candidates_df = (
        visits_df.select("visit", "time", inline(array(struct(host, path))))
        .filter(size(labels) > 0)
        .withColumn("n_labels", explode(sequence(lit(1), size(labels))))
        .withColumn("n_segments", explode(sequence(lit(0), size(segments))))
        .select(pattern.alias("pattern"), "time", "visit")
    )
    return skew_aware_join(
        candidates_df, intervals_df.select("pattern").distinct(), ["pattern"], "semi"
    )


def _as_of_join(
    visits_df: DataFrame, intervals_df: DataFrame, steps: Steps
) -> DataFrame:
    """Join each visit to its pattern's next interval to end, if that interval has already started."""
    interval_expr = "struct(action, valid_from, valid_to) as span"
    interval_ends_df = intervals_df.selectExpr(
        "pattern", f"nvl(valid_to, {_MAX_TIMESTAMP}) as time", interval_expr
    )
    # End rows have a null `visit` and sort before visits at the same time, so `valid_to` is exclusive.
    timeline_df = steps.store(
        visits_df.unionByName(interval_ends_df, allowMissingColumns=True)
    )
    window = SlicedWindow(
        timeline_df.select("pattern", "time", "visit", "span"), ["pattern"]
    )
    return (
        window.with_first_after(window.rows, "coming", col("span"))
        .filter("visit is not null and coming.valid_from <= time")
        .select("visit", "pattern", "coming.*")
    )


def _extract_host_labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _extract_path_segments(url_col: str) -> Column:
    path = regexp_extract(url_col, _URL_PATTERN, 2)
    decoded = try_url_decode(replace(path, lit("+"), lit("%2B")))
    return array_remove(split(coalesce(decoded, path), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat(array_join(labels, "."), lit("/"), array_join(segments, "/"))
