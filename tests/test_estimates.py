"""Check approximate aggregations against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from claimloom.definitions import wrap_with_clean_views
from claimloom.reports.estimates import (
    QUANTILES,
    approx_charge_percentiles,
    approx_distinct_members,
)
from tests.comparison import connect

EXACT_MEMBERS_SQL = """
SELECT payer_type, period, count(*), count(DISTINCT member_id)
FROM header_rows, unnest([strftime(service_from_date, '%Y-%m'), strftime(service_from_date, '%Y'), 'all']) t(period)
WHERE member_id IS NOT NULL AND service_from_date IS NOT NULL
GROUP BY ALL
"""

SORTED_CHARGES_SQL = """
SELECT procedure_code, list(line_charge ORDER BY line_charge)
FROM line_rows
WHERE claim_id IS NOT NULL AND line_charge IS NOT NULL
GROUP BY ALL
"""


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, sample_root, awkward_dir, empty_dir):
    return {
        "sample": str(sample_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def run_reference_query(data_dir, query):
    return connect(data_dir).sql(wrap_with_clean_views(query)).fetchall()


def test_approx_distinct_members_within_five_percent(spark, folder):
    exact = {
        (payer, period): counts
        for payer, period, *counts in run_reference_query(folder, EXACT_MEMBERS_SQL)
    }
    estimates = approx_distinct_members(spark, folder).collect()
    assert len(estimates) == len(exact)
    for payer, period, row_count, estimate in estimates:
        exact_rows, exact_members = exact[payer, period]
        assert (
            row_count == exact_rows
            and estimate >= 1
            and abs(estimate - exact_members) <= max(0.05 * exact_members, 3)
        )


def test_approx_percentile_rank_error_within_half_percent(spark, folder):
    exact = dict(run_reference_query(folder, SORTED_CHARGES_SQL))
    estimates = approx_charge_percentiles(spark, folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        charges = exact[row.procedure_code]
        assert (row.line_count, row.min_charge, row.max_charge) == (
            len(charges),
            charges[0],
            charges[-1],
        )
        assert row.min_charge <= row.p50 <= row.p90 <= row.p99 <= row.max_charge
        for name, quantile in QUANTILES.items():
            assert (
                bisect_left(charges, row[name]) <= (quantile + 0.005) * len(charges) + 1
            )
            assert (
                bisect_right(charges, row[name])
                >= (quantile - 0.005) * len(charges) - 1
            )
