from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import partial

import pytest

from claimloom.definitions import read_function_sql
from claimloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_candidates,
)
from claimloom.llm.jobs import exact_duplicate_groups
from claimloom.operators.sieve import Sieve
from tests.comparison import assert_same_rows, connect
from tests.llm.corpora import EDGE_CASE_ROWS, to_row_counter, documents, min_doc_id


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, min_doc_id(ids), len(ids), doc_id == min_doc_id(ids))
        for ids in groups.values()
        for doc_id in ids
    )


@pytest.mark.parametrize("prefix_chars", [1, 256])
def test_edge_case_groups_match_brute_force(odd_docs, prefix_chars):
    assert to_row_counter(find_exact_duplicates(odd_docs, prefix_chars)) == brute_force(
        EDGE_CASE_ROWS
    )


def test_duplicate_candidates_require_same_length_and_prefix(spark):
    rows = [
        (1, "abcd x"),
        (2, "abcd\t\n x"),
        (3, "abcd y"),
        (4, "zbcd x"),
        (5, "abcd x "),
        (6, "abcd longer"),
    ]
    assert to_row_counter(
        find_duplicate_candidates(documents(spark, rows), prefix_chars=4)
    ) == Counter([(1,), (2,), (3,)])
    assert to_row_counter(
        find_exact_duplicates(documents(spark, rows), prefix_chars=4)
    ) == brute_force(rows)


def test_keeps_one_full_row_per_distinct_text(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    duplicate_rows = Counter([EDGE_CASE_ROWS[index] for index in (1, 6, 8, 12, 14)])
    assert deduplicated_df.columns == odd_docs.columns
    assert (
        to_row_counter(deduplicated_df, "doc_id", "text", "source")
        == Counter(EDGE_CASE_ROWS) - duplicate_rows
    )


def test_skewed_text_forms_single_group(spark):
    docs_df = spark.range(9000, numPartitions=4).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 2, -1, id)) AS text"
    )
    assert to_row_counter(
        find_exact_duplicates(docs_df).filter("group_size > 1"), "keep_id", "group_size"
    ) == {(2, 3000): 3000}


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )


def test_saturated_sieve_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr("claimloom.llm.exact_dedup.Sieve", partial(Sieve, words=1))
    rows = [(doc_id, str(doc_id % 700)) for doc_id in range(1000)]
    assert to_row_counter(find_exact_duplicates(documents(spark, rows))) == brute_force(
        rows
    )
    assert to_row_counter(
        drop_exact_duplicates(documents(spark, rows)), "doc_id", "text"
    ) == Counter(rows[:700])


def test_job_matches_reference_sql(spark, sample_dir):
    result = exact_duplicate_groups(spark, sample_dir).toArrow()
    assert_same_rows(
        result, connect(sample_dir), read_function_sql(exact_duplicate_groups)
    )
