"""Point-in-time filtering of captured pages against URL blocklists and allowlists.

Lists change: a domain can be blocked, cleared, sold and blocked again. Timestamped entries are converted to
validity intervals, and an as-of join matches each capture to the intervals active at its fetch time. The join sorts
captures and intervals into one evenly partitioned timeline, so it scales linearly regardless of how many captures
a host has or how often a rule changed. The implementation uses only column expressions.

A rule is a host with an optional path prefix, such as ``example.com`` or ``example.com/ads``, and also matches
subdomains and subpaths. Scheme, user info, port, query and fragment are ignored. Hosts are case-insensitive
and paths are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import lookup_join
from claimloom.operators.ordered import with_running_totals, with_lag
from claimloom.session import checkpoint, checkpoint_with_metrics

# Supported entry actions, from lowest to highest precedence.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_RULE_KEYS = ["rule", "list_name"]


def _extract_host_labels(url_column: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_column, _URL_PATTERN, 1)), r"\."), ""
    )


def _extract_path_segments(url_column: str) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url_column, _URL_PATTERN, 2)), "/"), ""
    )


def _format_rule(host_labels: Column, path_segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(host_labels, "."), path_segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``[valid_from, valid_to)`` intervals with the ``action`` in effect for each ``rule`` and ``list_name``.

    ``entries`` has ``list_name``, ``rule``, ``action``, ``effective_at`` and optionally ``expires_at``. An entry is
    valid until it expires or is superseded by the next entry for the same list and rule; a null ``valid_to`` is
    open-ended. Timestamp ties are broken by action precedence, then latest expiry, so duplicates have no effect.
    Entries missing a host, a timestamp or a known action are ignored. A null list name is treated as a separate list.
    """
    expires_at = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    normalized = entries.filter(F.size(_extract_host_labels("rule")) > 0).select(
        _format_rule(
            _extract_host_labels("rule"), _extract_path_segments("rule")
        ).alias("rule"),
        "list_name",
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        F.lower(F.trim("action")).alias("action"),
        expires_at.cast("timestamp").alias("expires_at"),
    )
    precedence = F.struct(
        F.array_position(F.lit(list(ACTIONS)), F.col("action")),
        F.isnull("expires_at"),
        "expires_at",
    )
    changes = (
        normalized.filter(F.col("action").isin(*ACTIONS) & F.isnotnull("valid_from"))
        .groupBy(*_RULE_KEYS, "valid_from")
        .agg(F.max_by(F.struct("action", "expires_at"), precedence).alias("entry"))
        .select(
            *_RULE_KEYS,
            "valid_from",
            "entry.*",
            (-F.unix_micros("valid_from")).alias("age"),
        )
    )
    with_next_change = with_lag(
        changes, _RULE_KEYS, ["age"], "valid_from", "replaced_at"
    )
    intervals = with_next_change.select(
        *_RULE_KEYS,
        "action",
        "valid_from",
        F.least("expires_at", "replaced_at").alias("valid_to"),
    )
    return intervals.filter(
        "action <> 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe (``rule``, ``list_name``, ``url``, ``at``) to the rule's interval active at that time.

    In the combined timeline, the running count of interval starts identifies the latest one and serves as a join key.
    """
    start_events = intervals.withColumn("at", F.col("valid_from"))
    is_start = F.isnotnull("valid_from")
    events = start_events.unionByName(probes, allowMissingColumns=True)
    timeline = checkpoint(
        with_running_totals(
            events, _RULE_KEYS, ["at", ~is_start, "url"], begun=is_start.cast("long")
        )
    )
    indexed_intervals = timeline.filter(is_start).select(
        *intervals.columns, "running_begun"
    )
    indexed_probes = timeline.filter(~is_start).select(*probes.columns, "running_begun")
    joined = lookup_join(
        indexed_probes,
        indexed_intervals,
        [*_RULE_KEYS, "running_begun"],
        "inner",
        null_safe=True,
    )
    return joined.filter("valid_to IS NULL OR at < valid_to").drop("running_begun")


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the applied rule's interval to each capture (``url``, ``fetched_at``).

    Active matching rules are ranked by longest host, then longest path, then block over allow, then the list name
    that sorts last. If none match, the capture is not blocked and ``list_name``, ``rule``, ``action``, ``valid_from``
    and ``valid_to`` are null. The same applies to null or unparseable URLs and null timestamps. Duplicate captures
    are preserved. All columns pass through one shuffle, so drop large columns first.
    """
    intervals, max_depths = checkpoint_with_metrics(
        build_validity_intervals(entries),
        labels=F.max(F.size(_extract_host_labels("rule"))),
        segments=F.max(F.size(_extract_path_segments("rule"))),
    )
    keyed_captures = captures.select(
        F.struct("*").dropFields("blocked", *intervals.columns).alias("row"),
        "url",
        F.col("fetched_at").cast("timestamp").alias("at"),
    )

    # Cap candidates at the maximum rule depth, which bounds the number of lookups even for very long URLs.
    depths = (
        F.explode(
            F.expr(f"sequence(1, least(size(labels), {max_depths['labels'] or 1}))")
        ).alias("n_labels"),
        F.explode(
            F.expr(f"sequence(0, least(size(segments), {max_depths['segments'] or 0}))")
        ).alias("n_segments"),
    )
    candidate_rule = _format_rule(
        F.expr("slice(labels, -n_labels, n_labels)"),
        F.expr("slice(segments, 1, n_segments)"),
    )
    candidates = (
        keyed_captures.select(
            "url",
            "at",
            _extract_host_labels("url").alias("labels"),
            _extract_path_segments("url").alias("segments"),
        )
        .filter("at IS NOT NULL AND size(labels) > 0")
        .select("*", *depths)
        .select("url", "at", candidate_rule.alias("rule"))
    )
    probes = checkpoint(
        lookup_join(
            candidates, intervals.select(*_RULE_KEYS).distinct(), "rule", "inner"
        ).distinct()
    )

    precedence = F.struct(
        F.size(_extract_host_labels("rule")),
        F.size(_extract_path_segments("rule")),
        F.col("action") == "block",
        "list_name",
    )
    best_interval = F.max_by(F.struct(*intervals.columns), precedence).alias("interval")
    best_matches = as_of_join(probes, intervals).groupBy("url", "at").agg(best_interval)
    joined = lookup_join(keyed_captures, best_matches, ["url", "at"])
    return joined.select(
        "row.*", F.expr("interval.action <=> 'block'").alias("blocked"), "interval.*"
    )
