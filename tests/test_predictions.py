"""Test that the models outperform simple baselines on the holdout year without data leakage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimloom.definitions import wrap_with_clean_views
from claimloom.ml import predictions
from claimloom.ml.rating import RatingSpec
from tests import samples
from tests.comparison import assert_same_rows, connect, rows_of

MODELS = {
    predictions.claim_cost_prediction: "predicted_charge",
    predictions.procedure_cost_prediction: "predicted_charge",
    predictions.denial_prediction: "denial_probability",
    predictions.member_risk_adjustment: "risk_score",
}

# Expected output rows for each model, excluding the score column.
SCORED_ROWS_SQL = {
    predictions.claim_cost_prediction: """
        SELECT claim_id, line_charge AS actual_charge
        FROM claim_totals
        WHERE line_count > 0 AND year(service_from_date) = 2025
    """,
    predictions.procedure_cost_prediction: """
        SELECT claim_id, service_line_number, procedure_code, units, line_charge
        FROM lines JOIN claims USING (claim_id)
        WHERE line_charge > 0 AND units > 0 AND year(service_from_date) = 2025
    """,
    predictions.denial_prediction: """
        SELECT claim_id, service_line_number, line_paid = 0 AS denied
        FROM line_rows JOIN claims USING (claim_id)
        WHERE line_charge > 0 AND line_paid IS NOT NULL AND year(service_from_date) = 2025
    """,
    predictions.member_risk_adjustment: """
        SELECT
            member_id,
            sha256(member_id) < '4' AS held_out,
            coalesce(sum(line_paid) FILTER (year(service_from_date) = 2025), 0) AS paid_2025
        FROM claim_totals
        WHERE member_id IS NOT NULL
        GROUP BY member_id
        HAVING bool_or(year(service_from_date) = 2024)
    """,
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, sample_root):
    return str(sample_root / request.param)


def collect_predictions(spark, model, data_dir):
    predictions_df = model(spark, data_dir)
    double_casts = {
        name: F.col(name).cast("double")
        for name, dtype in predictions_df.dtypes
        if dtype.startswith("decimal")
    }
    return predictions_df.withColumns(double_casts).toArrow().to_pandas()


def run_reference_query(data_dir, query):
    return connect(data_dir).sql(wrap_with_clean_views(query)).fetchall()


def test_claim_cost_model_beats_median_baseline(spark, folder):
    claims = collect_predictions(spark, predictions.claim_cost_prediction, folder)
    training_sql = (
        "FROM claim_totals WHERE line_count > 0 AND year(service_from_date) = 2024"
    )
    [(median,)] = run_reference_query(
        folder, f"SELECT median(line_charge::DOUBLE) {training_sql}"
    )
    mae = (claims.predicted_charge - claims.actual_charge).abs().mean()
    assert mae <= 0.9 * (median - claims.actual_charge).abs().mean()


def test_procedure_cost_model_halves_unit_price_baseline_error(spark, folder):
    lines = collect_predictions(spark, predictions.procedure_cost_prediction, folder)
    training_sql = (
        "FROM lines JOIN claims USING (claim_id) WHERE year(service_from_date) = 2024"
    )
    [(unit_price,)] = run_reference_query(
        folder,
        f"SELECT median(line_charge / units) {training_sql} AND line_charge > 0 AND units > 0",
    )
    log_mae = np.log(lines.predicted_charge / lines.line_charge).abs().mean()
    assert (
        log_mae
        <= 0.5 * np.log(unit_price * lines.units / lines.line_charge).abs().mean()
    )


def test_denial_model_meets_auc_and_calibration_thresholds(spark, folder):
    lines = collect_predictions(spark, predictions.denial_prediction, folder)
    denied_count = lines.denied.sum()
    ranks = lines.denial_probability.rank()
    roc_auc = (ranks[lines.denied].mean() - (denied_count + 1) / 2) / (
        len(lines) - denied_count
    )
    assert roc_auc >= 0.65
    assert abs(lines.denial_probability.mean() - lines.denied.mean()) <= 0.03
    assert lines.denial_probability.between(0, 1, inclusive="neither").all()


def test_risk_scores_correlate_with_held_out_member_spend(spark, folder):
    members = collect_predictions(spark, predictions.member_risk_adjustment, folder)
    held_out = members[members.held_out]
    spearman_corr = held_out.risk_score.rank().corr(held_out.paid_2025.rank())
    assert spearman_corr >= (0.25 if len(members) - len(held_out) >= 5000 else 0.15)
    assert members.risk_score.mean() == pytest.approx(1)


@pytest.mark.parametrize("model", MODELS)
def test_all_eligible_edge_case_rows_are_scored(spark, awkward_dir, as_if_large, model):
    result_df = (
        model(spark, awkward_dir).dropna(subset=MODELS[model]).drop(MODELS[model])
    )
    assert_same_rows(
        result_df.toArrow(),
        connect(awkward_dir),
        wrap_with_clean_views(SCORED_ROWS_SQL[model]),
    )


@pytest.fixture(scope="module")
def altered_dir(tmp_path_factory, awkward_dir):
    """Write the edge-case tables with altered amounts on held-out members' 2025 claims and return the directory."""
    holdout_sql = "SELECT claim_id FROM claims WHERE year(service_from_date) = 2025 AND sha256(member_id) < '4'"
    claim_ids = {
        claim_id for (claim_id,) in run_reference_query(awkward_dir, holdout_sql)
    }
    tables = samples.make_edge_case_tables()
    replacements = {
        "line_charge": {"100.00": "7777"},
        "line_paid": {"0": "5000", "100.00": "0"},
    }
    altered_lines = [
        (
            row
            | {
                name: value_map.get(row[name], row[name])
                for name, value_map in replacements.items()
            }
            if row.get("claim_id") in claim_ids
            else row
        )
        for row in tables["claims_lines"]
    ]
    assert altered_lines != tables["claims_lines"]
    return samples.write_tables(
        tmp_path_factory.mktemp("altered"), tables | {"claims_lines": altered_lines}
    )


@pytest.mark.parametrize("model", MODELS)
def test_scores_are_finite_and_free_of_target_leakage(
    spark, awkward_dir, altered_dir, model
):
    original, altered = (
        np.sort(collect_predictions(spark, model, data_dir)[MODELS[model]])
        for data_dir in (awkward_dir, altered_dir)
    )
    assert (
        len(set(original)) > 1 and np.isfinite(original).all() and (original >= 0).all()
    )
    assert altered == pytest.approx(original)


@pytest.mark.parametrize("model", MODELS)
def test_empty_tables_produce_no_scores(spark, empty_dir, model):
    assert model(spark, empty_dir).isEmpty()


def test_rare_categories_shrink_toward_baseline_and_unseen_categories_use_baseline(
    spark,
):
    training_rows = [("common", 2.0)] * 9 + [("rare", 2.0)] + [(None, 0.0)] * 10
    spec = RatingSpec("gaussian", [F.lit(1)], {"code": 1}, fallback=7.0)
    training_df = samples.make_df_from_tuples(
        spark, training_rows, "code string, cost double"
    )
    codes_df = samples.make_df_from_tuples(
        spark, [("common",), ("rare",), ("unseen",), (None,)], "code string"
    )
    prediction_by_code = dict(
        rows_of(spec.fit(training_df, F.col("cost")).transform(codes_df))
    )
    assert prediction_by_code == pytest.approx(
        {"common": 1.9, "rare": 1.5, "unseen": 1.0, None: 1.0}
    )
    assert (
        rows_of(
            spec.fit(training_df.limit(0), F.col("cost")).transform(codes_df),
            "prediction",
        )
        == [(7.0,)] * 4
    )
