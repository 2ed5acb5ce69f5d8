"""Test that results stay exact when partially read shuffle output is lost, as happens on executor failure."""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
import pytest

from claimloom.definitions import get_sql_definition
from claimloom.reports.payments import claim_adjudication
from claimloom.reports.spend import payer_allowed_reprice
from tests.comparison import (
    assert_same_rows,
    connect,
    simulate_shuffle_loss,
    count_shuffled_rows,
)


@pytest.mark.parametrize("query", [payer_allowed_reprice, claim_adjudication])
def test_salted_joins_and_running_totals_are_correct_after_shuffle_loss(
    spark, configure, as_if_large, skewed_dir, query
):
    configure(
        {
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.files.maxPartitionBytes": "40k",
        }
    )
    row_iterator = query(spark, skewed_dir).toLocalIterator()
    rows = list(islice(row_iterator, 1000))
    simulate_shuffle_loss(spark)
    assert count_shuffled_rows(spark, lambda: rows.extend(row_iterator)) >= len(rows)
    assert_same_rows(
        pa.Table.from_pylist([row.asDict() for row in rows]),
        connect(skewed_dir),
        get_sql_definition(query),
    )
