"""Tests for secret scanning. All credentials are fake and grant no access."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from claimloom.llm.jobs import secret_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_row_counter,
    documents,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}
BASE_COLUMNS = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")


def brute_force(rows):
    def summarize_spans(text):
        spans = sorted(
            (match.start(), pattern_index, kind, match.end())
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                REFERENCE_PATTERNS.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        return (
            *map(serialized.count, REFERENCE_PATTERNS),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    return Counter((doc_id, *summarize_spans(text or "")) for doc_id, text, *_ in rows)


def test_base_spans_match_reference_patterns_without_python_udfs(spark, without_python):
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "Q7" * 3, "c0de" * 4]
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(fragments, k=80)), "a") for n in range(400)),
    ]
    rows += [
        (9, "😀 token=Zq81mmPx " * 20_000, None),
        (None, "secret=" + "ab" * 16, "b"),
    ] * 2
    result_df = secret_spans(
        spark, {"documents": with_conflicting_columns(documents(spark, rows))}
    )
    assert to_row_counter(result_df, *BASE_COLUMNS) == brute_force(rows)


def test_sample_data_matches_brute_force(spark, sample_dir, sample_rows):
    assert to_row_counter(
        secret_spans(spark, sample_dir), *BASE_COLUMNS
    ) == brute_force(sample_rows)


def test_reports_heuristic_matches_unless_widely_duplicated(spark):
    unique_secret = "ftp://me:Tr0ub4dor3@host"
    common_token = "Bearer 0123456789.abcdefghij"
    rows = [
        (0, f"{unique_secret} {common_token} passwd=hunter222", "a"),
        *((n, common_token, f"owner{n}") for n in range(1, 6)),
    ]
    rows.append(
        (
            6,
            "key Qw3rTy7uIo1pAs5dFg9hJk2lZx and Donaudampfschifffahrtsgesellschaft",
            "a",
        )
    )
    spans = dict(
        secret_spans(spark, {"documents": documents(spark, rows)})
        .select("doc_id", "spans")
        .collect()
    )
    assert spans == {
        0: "url:9:19,assign:54:70",
        **dict.fromkeys(range(1, 6), ""),
        6: "opaque:4:30",
    }
