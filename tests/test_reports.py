"""Tests for report calculations and parameters, using examples small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from claimloom.definitions import wrap_with_clean_views
from claimloom.plans.gold import build_gold
from claimloom.plans.runs import Run
from claimloom.plans.silver import run_silver
from claimloom.quality import checks, feeds
from claimloom.reports import clinical, members, payments, providers, rankings, spend
from claimloom.sources.claims import ClaimsData
from claimloom.sources.schemas import ELIGIBILITY_DATES
from claimloom.sources.warehouse import Layer
from tests.comparison import connect, rows_of
from tests.samples import header, line, load, make_single_claim_tables, write_tables


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes the single-claim tables, with optional overrides, and returns their directory."""
    return lambda **overrides: write_tables(
        tmp_path, make_single_claim_tables() | overrides
    )


def test_fanout_view_multiplies_charges_by_diagnosis_count(spark, tables):
    assert rows_of(
        checks.claim_header_view_fanout(spark, tables()), "LINE_CHARGE", "UNITS"
    ) == [(4250, 5)]


def test_ranking_breaks_ties_by_smallest_code(spark, tables):
    ranking_df = rankings.top_diagnoses_by_charge(spark, tables(), limit=2)
    assert rows_of(ranking_df, "rank", "diagnosis_code", "line_charge") == [
        (1, "A01.1", 850),
        (2, "B02.2", 850),
    ]


def test_ranking_matches_star_schema_join(spark, warehouse, awkward_dir):
    star_tables = [
        "dim_procedures_codes",
        "fact_claim_header",
        "fact_claim_line",
        "bridge_claim_diagnosis",
    ]
    build_gold(Run(warehouse), ClaimsData.open(spark, awkward_dir), star_tables)
    warehouse.gold.register_views("star_")
    expected_df = spark.sql("""
        SELECT procedure_code, count(*), count(DISTINCT claim_fact_header_key), sum(line_charge)
        FROM star_fact_claim_header
        JOIN star_bridge_claim_diagnosis USING (claim_fact_header_key)
        JOIN star_fact_claim_line USING (claim_fact_header_key)
        JOIN star_dim_procedures_codes USING (procedure_code_key)
        GROUP BY procedure_code
    """)
    ranking_df = rankings.top_procedures_by_charge(spark, awkward_dir, limit=100)
    assert (
        rows_of(ranking_df, "procedure_code", "total_rows", "claims", "line_charge")
        == rows_of(expected_df)
        != []
    )


def test_drilldown_filters_by_member_id(spark, tables):
    data_dir = tables(
        claims_header=[
            header("C1"),
            header("C1", 2),
            *[header("C2", member_id="M2")] * 3,
        ]
    )
    counts_df = (
        members.member_drilldown(spark, data_dir, "M1").groupBy("record_type").count()
    )
    assert rows_of(counts_df) == [
        ("diagnosis", 5),
        ("header", 2),
        ("line", 1),
        ("member", 1),
    ]


def test_reserves_use_development_factors_from_earlier_months(spark, tables):
    triangle = {1: {1: 100, 2: 100, 3: 50, 4: 999}, 2: {2: 50, 3: 50}, 3: {3: 40}}
    data_dir = tables(
        claims_header=[
            header(f"C{month}", service_from_date=f"2025-0{month}-05")
            for month in triangle
        ],
        claims_lines=[
            line(f"C{month}", str(paid), paid_date=f"2025-0{paid_month}-20")
            for month, amounts in triangle.items()
            for paid_month, paid in amounts.items()
        ],
    )
    reserves_df = payments.unpaid_claim_reserves(
        spark, data_dir, valuation=date(2025, 3, 31)
    )
    assert rows_of(
        reserves_df, "service_month", "paid_to_date", "completion", "reserve"
    ) == [
        ("2025-01", 250, 1.0, 0.0),
        ("2025-02", 100, 0.8, 25.0),
        ("2025-03", 40, 0.4, 60.0),
    ]


def test_reserves_include_undated_payments_and_lags_over_two_years(spark, tables):
    data_dir = tables(
        claims_header=[
            header("old", service_from_date="2022-01-05"),
            header("young", service_from_date="2023-01-05"),
        ],
        claims_lines=[
            line("old", "100", paid_date="2022-01-20"),
            line("old", "50", paid_date="unknown"),
            line("young", "10", paid_date="2023-01-20"),
        ],
    )
    reserves_df = payments.unpaid_claim_reserves(
        spark, data_dir, valuation=date(2025, 3, 31)
    )
    assert rows_of(reserves_df, "months_developed", "paid_to_date", "reserve") == [
        (26, 10, 5.0),
        (38, 150, 0.0),
    ]


@pytest.mark.parametrize(
    "day", [date(2024, 12, 31), date(2025, 3, 31), date(2025, 6, 30)]
)
def test_reserves_are_within_20_percent_of_actual_runout(spark, sample_root, day):
    data_dir = str(sample_root / "sf0.1")
    runout_sql = f"""SELECT sum(line_paid) FROM lines JOIN claims USING (claim_id)
        WHERE service_from_date <= '{day}' AND coalesce(paid_date, lines.ingestion_timestamp::DATE) > '{day}'"""
    [(actual_runout,)] = (
        connect(data_dir).sql(wrap_with_clean_views(runout_sql)).fetchall()
    )
    [(total_reserve,)] = (
        payments.unpaid_claim_reserves(spark, data_dir, day)
        .groupBy()
        .sum("reserve")
        .collect()
    )
    assert total_reserve == pytest.approx(float(actual_runout), rel=0.2)


def test_cost_share_applies_deductible_coinsurance_and_out_of_pocket_max(spark, tables):
    allowed = {"A": "400", "B": "200.03", "C": "20000", "D": "-20000", "E": "-1000"}
    data_dir = tables(
        claims_header=[
            *map(header, allowed),
            header("F", service_from_date="2026-01-01"),
        ],
        claims_lines=[*(line(*claim) for claim in allowed.items()), line("F", "70")],
    )
    cost_shares = [
        claim.member_cost_share
        for claim in sorted(payments.claim_adjudication(spark, data_dir).collect())
    ]
    assert cost_shares == list(
        map(Decimal, ["400", "120.01", "2479.99", "-2479.99", "-520.01", "70"])
    )


def test_denial_is_overturned_only_if_latest_version_is_paid(spark, tables):
    versions = {
        "won": ["5", "0", "0", "7", "9"],
        "lost again": [None, "0", "3", "0"],
        "never denied": ["4"],
    }
    data_dir = tables(
        claims_header=list(map(header, versions)),
        claims_lines=[
            line(claim, paid, n)
            for claim in versions
            for n, paid in enumerate(versions[claim], 1)
        ],
    )
    assert rows_of(payments.denial_recovery(spark, data_dir)) == [
        ("Medicaid", "2025-02", 2, 200, 1, 9, 0.5, 59.0)
    ]


def test_column_profile_is_computed_per_load(spark, tables):
    codes = {1: [None, " ", " P1", "P" * 300], 2: ["P1"]}
    data_dir = tables(
        claims_lines=[
            line("A", number=n, procedure_code=code) for n in codes for code in codes[n]
        ]
    )
    profile_df = feeds.dq_column_profile(spark, data_dir).filter(
        "column_name = 'procedure_code'"
    )
    assert rows_of(profile_df.drop("table_name", "column_name")) == [
        ("load-1", 2, 1, 1, 300, 4, 0.5, 0.0),
        ("load-2", 0, 0, 0, 2, 1, 0.0, 0.5),
    ]


def test_header_corrections_count_only_changed_values(spark, tables):
    resent = [
        header("A", 2, payer_type="Medicare"),
        header("B", 2, payer_type=" Medicaid"),
        header("C", 2),
    ]
    corrections_df = feeds.dq_header_corrections(
        spark, tables(claims_header=[header("A"), header("B"), *resent * 2])
    )
    assert rows_of(corrections_df.filter("changed_claims > 0")) == [
        ("load-2", "payer_type", 2, 1)
    ]


def test_reversed_payment_is_not_flagged_as_duplicate(spark, tables):
    claim_payments = [("C1", "10"), ("C2", "10"), ("C3", "10"), ("C3", "-10")]
    data_dir = tables(
        claims_header=[
            header(claim_id, rendering_npi="1") for claim_id, _ in claim_payments
        ],
        claims_lines=[
            line(claim_id, amount, procedure_code="P1")
            for claim_id, amount in claim_payments
        ],
    )
    assert rows_of(
        payments.duplicate_payments(spark, data_dir), "claim_id", "first_claim_id"
    ) == [("C2", "C1")]


def test_spend_change_is_decomposed_into_drivers(spark, tables):
    usage = {
        "2024": {"cheap": (3, 30), "dear": (1, 50), "old": (1, 7)},
        "2025": {"cheap": (4, 48), "dear": (4, 200)},
    }
    data_dir = tables(
        claims_header=[
            header(year, service_from_date=f"{year}-06-01") for year in usage
        ],
        claims_lines=[
            line(year, str(paid), procedure_code=code, units=str(units))
            for year, procedures in usage.items()
            for code, (units, paid) in procedures.items()
        ],
    )
    assert spend.spend_change_drivers(spark, data_dir).first()[1:] == pytest.approx(
        (87, 248, 80.0, 80.0, 8.0, 0, -7)
    )


def test_continuous_enrollment_merges_spans_within_max_gap(spark, tables):
    spans = [
        ("2025-01-01", "2025-01-31"),
        ("2025-02-01", "2025-02-28"),
        ("2025-04-01", "9999-12-31"),
    ]
    data_dir = tables(
        members=[dict(zip(ELIGIBILITY_DATES, span), member_id="M1") for span in spans]
    )
    assert rows_of(
        members.continuous_enrollment(spark, data_dir), "days", "gap_days"
    ) == [(59, None), (275, 31)]
    assert rows_of(
        members.continuous_enrollment(spark, data_dir, max_gap_days=45), "days", "spans"
    ) == [(365, 3)]


def test_episode_ends_after_30_day_clean_period(spark, tables):
    days = {"C1": "2025-01-01", "C2": "2025-02-01", "C3": "2025-03-05"}
    data_dir = tables(
        claims_header=[
            header(claim_id, service_from_date=day) for claim_id, day in days.items()
        ],
        claims_diagnosis=[
            {"claim_id": claim_id, "diagnosis_seq": "1", "diagnosis_code": "A01.1"}
            for claim_id in days
        ],
    )
    episodes = rows_of(
        clinical.episodes_of_care(spark, data_dir),
        "category",
        "episode",
        "claims",
        "line_paid",
    )
    assert episodes == [("A01", 1, 2, 527), ("A01", 2, 1, 0)]


def test_same_day_emergency_claims_count_as_one_visit(spark, tables):
    er_headers = [
        header(claim_id, place_of_service_code="23")
        for claim_id in ("facility", "physician")
    ]
    enrollment = dict(
        zip(ELIGIBILITY_DATES, ("2025-01-01", "2025-06-30")),
        member_id="M1",
        payer_type="Medicaid",
    )
    data_dir = tables(
        claims_header=make_single_claim_tables()["claims_header"] + er_headers,
        members=[enrollment] * 2,
    )
    assert rows_of(clinical.hospital_use_per_thousand(spark, data_dir)) == [
        ("Medicaid", 2025, 6, 1, 2, 1, 2e3, 4e3, 2e3)
    ]


def test_overcount_includes_all_but_latest_line_version(spark, tables):
    lines = [
        line("C1", "10"),
        line("C1", "10"),
        line("C1", "7", 2),
        line("C1", "99", service_line_number="2"),
    ]
    overcount_df = checks.repeated_line_overcount(spark, tables(claims_lines=lines))
    assert rows_of(overcount_df) == [("Medicaid", "2025-03", 1, 2, 200, 20)]


def test_unchanged_provider_record_does_not_create_new_version(spark, tables):
    records = [
        {"rendering_npi": "1", "billing_npi": biller, **load(n)}
        for n, biller in enumerate("aaba", start=1)
    ]
    history_df = providers.provider_history(spark, tables(providers=records))
    versions_df = history_df.selectExpr(
        "version", "billing_npi", "month(valid_from)", "month(valid_to)"
    )
    assert rows_of(versions_df) == [(1, "a", 1, 3), (2, "b", 3, 4), (3, "a", 4, None)]


def test_ambiguous_dates_from_day_first_biller_are_flagged(spark, tables):
    paid_dates = {
        "day": ["25/04/2025", "03/04/2025", "04/04/2025"],
        "month": ["04/25/2025", "03/04/2025"],
    }
    data_dir = tables(
        claims_header=[header(biller, billing_npi=biller) for biller in paid_dates],
        claims_lines=[
            line(biller, paid_date=value)
            for biller, values in paid_dates.items()
            for value in values
        ],
    )
    billers_df = feeds.dq_paid_date_layouts(spark, data_dir)
    flagged = rows_of(
        billers_df, "billing_npi", "ambiguous_lines", "likely_misread_lines"
    )
    assert flagged == [("day", 1, 1), ("month", 1, 0)]


def test_reports_match_across_raw_silver_and_typed_sources(
    spark, warehouse, awkward_dir
):
    silver = warehouse.silver
    run_silver(Run(warehouse), Layer(spark, awkward_dir), batch="all")
    typed_tables = {**silver, "claims_lines": silver["claims_clean"]}
    for report, source in [
        (checks.dq_unmatched_keys, silver.path),
        (members.claims_outside_eligibility, silver.path),
        (spend.spend_subtotals, typed_tables),
        (payments.payment_lag_triangle, typed_tables),
    ]:
        assert rows_of(report(spark, source)) == rows_of(report(spark, awkward_dir))
