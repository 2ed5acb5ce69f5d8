"""Tests for URL blocklists and allowlists. The hosts and lists are synthetic test data."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from claimloom.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.corpora import to_row_counter, with_conflicting_columns

NEVER = 10**6


def table(spark, rows, string_cols, timestamp_cols):
    """Build a DataFrame with string columns followed by timestamp columns given in epoch seconds."""
    schema = pa.schema(
        {
            **dict.fromkeys(string_cols, pa.string()),
            **dict.fromkeys(timestamp_cols, pa.int64()),
        }
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.withColumns({name: F.timestamp_seconds(name) for name in timestamp_cols})


def make_entries_df(spark, rows):
    return table(
        spark, rows, ("list_name", "rule", "action"), ("effective_at", "expires_at")
    )


def get_block_decisions(spark, captures, entries):
    captures_df = with_conflicting_columns(
        table(spark, captures, ["url"], ["fetched_at"])
    )
    flagged_df = flag_blocked_captures(
        captures_df, with_conflicting_columns(make_entries_df(spark, entries))
    )
    return to_row_counter(
        flagged_df.selectExpr("url", "unix_seconds(fetched_at)", "blocked", "rule")
    )


def replay_entries(url, fetched_at, entries):
    """Return the expected (blocked, rule) pair for a URL by replaying all entries up to its fetch time."""
    state = {}
    for list_name, rule, action, start, end in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or NEVER)
    ):
        if start <= fetched_at:
            state[list_name, rule] = action if fetched_at < (end or NEVER) else "remove"
    host, _, path = url.removeprefix("https://").partition("/")
    matching_rules = [
        (rule.count("."), rule.count("/"), action == "block", rule)
        for (_, rule), action in state.items()
        if action != "remove" and f".{host}".endswith("." + rule.partition("/")[0])
        if "/" not in rule or f"{path}/".startswith(rule.partition("/")[2] + "/")
    ]
    return max(matching_rules)[2:] if matching_rules else (False, None)


def test_validity_intervals_end_at_expiry_or_next_entry(spark):
    rows = [
        ("l", "A.test", "block", 10, None),
        ("l", "https://a.test/", " Block ", 10, None),
        ("l", "a.test", "remove", 20, None),
        ("l", "a.test", "block", 30, 35),
        ("l", "a.test", "allow", 40, None),
        (None, "a.test", "block", 15, None),
        ("l", "b.test", "block", 50, 50),
        *(
            ("l", *invalid)
            for invalid in [
                (None, "block", 1),
                ("", "block", 1),
                ("c", "?", 1),
                ("c", "block", None),
            ]
        ),
    ]
    intervals_df = build_validity_intervals(make_entries_df(spark, rows))
    assert to_row_counter(
        intervals_df.selectExpr(
            "list_name", "action", "bigint(valid_from)", "bigint(valid_to)"
        )
    ) == Counter(
        [
            ("l", "block", 10, 20),
            ("l", "block", 30, 35),
            ("l", "allow", 40, None),
            (None, "block", 15, None),
        ]
    )


def test_block_decisions_match_entry_replay_without_python_udfs(
    spark, as_if_large, without_python
):
    rng = random.Random(0)
    hosts = ["a.test", "x.a.test", "xa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]

    def make_url():
        return rng.choice(hosts) + rng.choice(paths)

    starts = [rng.randint(1, 60) for _ in range(250)]
    entries = [
        (
            rng.choice("lm"),
            make_url(),
            rng.choice(ACTIONS),
            t,
            rng.choice([None, t + 4]),
        )
        for t in starts
    ]
    captures = [(f"https://{make_url()}", rng.randint(0, 70)) for _ in range(1000)] + [
        ("https://a.test/p", 30)
    ] * 500
    expected = Counter(
        (*capture, *replay_entries(*capture, entries)) for capture in captures
    )
    assert get_block_decisions(spark, captures, entries) == expected


def test_handles_edge_case_urls_and_timestamps(spark):
    blocked = [
        " HTTP://me:x@WWW.Bad.Test.:80/a?b#c ",
        "bad.test",
        "//" + "a." * 5000 + "bad.test" + "/b" * 5000,
    ]
    allowed = [
        None,
        "",
        "://",
        "http://good.test/?u=bad.test",
        "http://bad.test@good.test",
        "http://[::1]/bad.test",
    ]
    captures = [
        *((url, 5) for url in blocked + allowed),
        ("bad.test", None),
        ("bad.test", 4),
    ]
    expected = [
        (
            url,
            ts,
            *((True, "bad.test") if url in blocked and ts == 5 else (False, None)),
        )
        for url, ts in captures
    ]
    assert get_block_decisions(
        spark, captures, [(None, "bad.test", "block", 5, None)]
    ) == Counter(expected)


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    assert get_block_decisions(spark, [("a.test", 1)], []) == {
        ("a.test", 1, False, None): 1
    }
    assert not get_block_decisions(spark, [], [("l", "a.test", "block", 0, None)])
