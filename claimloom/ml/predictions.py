"""Prediction jobs for claim charges, line charges, denials and member risk.

Each job trains on one service year and scores the next, so payments and charges from the scored year cannot
leak into the model.
"""

from __future__ import annotations

from datetime import date
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.dates import age_in_years
from claimloom.functions.keys import surrogate_key
from claimloom.functions.measures import money_total
from claimloom.functions.rules import (
    COMMON_PLACES_OF_SERVICE,
    PAYERS,
    is_billed,
    is_denied,
    is_priced,
    is_rx_claim,
)
from claimloom.ml.rating import RatingSpec, one_hot_encode
from claimloom.operators.joins import salted_lookup
from claimloom.reports.members import get_member_demographics, with_eligibility_gap
from claimloom.session import checkpoint, checkpoint_with_metrics
from claimloom.sources.claims import ClaimsData
from claimloom.sources.warehouse import Source

TRAINING_YEAR = 2024

# Hold out a quarter of the members from training, selected by the first digit of their surrogate key.
HELD_OUT_DIGITS = ("0", "1", "2", "3")

_CARE_SETTING_COLUMNS = ("claim_type", "place_of_service_code")


def _care_setting_features() -> list[Column]:
    return [
        *one_hot_encode(F.upper("claim_type"), ("I", "P")),
        is_rx_claim(),
        *one_hot_encode(F.col("place_of_service_code"), COMMON_PLACES_OF_SERVICE),
    ]


def _filter_two_years(rows: DataFrame, first: int) -> DataFrame:
    return rows.filter(F.year("service_from_date").between(first, first + 1))


def _train_test_split_by_year(
    rows: DataFrame, training_year: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the training year and the following year, computing the input only once."""
    both_years = checkpoint(_filter_two_years(rows, training_year))
    in_training_year = F.year("service_from_date") == training_year
    return both_years.filter(in_training_year), both_years.filter(~in_training_year)


def claim_cost_prediction(
    spark: SparkSession, source: Source, training_year: int = TRAINING_YEAR
) -> DataFrame:
    """Predict each claim's total charge from its header and diagnoses, and return it with the actual charge.

    The model is fitted to log charges, so it estimates the typical charge and is not skewed by large outliers.
    """
    data = ClaimsData.open(spark, source)
    primary_diagnosis = F.min(
        F.struct(F.isnull("diagnosis_seq"), "diagnosis_seq", "diagnosis_code")
    )["diagnosis_code"]
    diagnoses_by_claim = data.diagnoses("diagnosis_seq").groupBy("claim_id")
    diagnoses = diagnoses_by_claim.agg(
        F.count("*").alias("diagnoses"), F.upper(primary_diagnosis).alias("diagnosis")
    )
    columns = (
        *_CARE_SETTING_COLUMNS,
        "rendering_npi",
        "service_from_date",
        "service_to_date",
    )
    claims = (
        data.claims_with_totals(columns, ("line_charge",), "inner")
        .join(diagnoses, "claim_id", "left")
        .withColumn("chapter", F.substring("diagnosis", 1, 1))
    )
    train_df, test_df = _train_test_split_by_year(claims, training_year)
    length_of_stay = F.greatest(
        F.datediff("service_to_date", "service_from_date"), F.lit(0)
    )
    spec = RatingSpec(
        "gaussian",
        [*_care_setting_features(), F.log1p(length_of_stay), F.log1p("diagnoses")],
        {"chapter": 10, "diagnosis": 100, "rendering_npi": 30},
    )
    model = spec.fit(train_df.filter(F.col("line_charge") > 0), F.log("line_charge"))
    return model.transform(test_df).select(
        "claim_id",
        F.col("line_charge").alias("actual_charge"),
        F.exp("prediction").alias("predicted_charge"),
    )


def procedure_cost_prediction(
    spark: SparkSession, source: Source, training_year: int = TRAINING_YEAR
) -> DataFrame:
    """Predict each line's charge from its procedure, units, provider and setting, alongside the actual charge."""
    line_columns = ("service_line_number", "procedure_code", "units", "line_charge")
    claim_columns = (*_CARE_SETTING_COLUMNS, "rendering_npi", "service_from_date")
    lines = ClaimsData.open(spark, source).claim_lines(
        line_columns, claim_columns, where=is_priced()
    )
    train_df, test_df = _train_test_split_by_year(lines, training_year)
    spec = RatingSpec(
        "gaussian",
        _care_setting_features(),
        {"procedure_code": 0.25, "rendering_npi": 2},
    )
    model = spec.fit(train_df, F.log("line_charge") - F.log("units"))
    predicted_charge = F.exp("prediction") * F.col("units")
    return model.transform(test_df).select(
        "claim_id", *line_columns, predicted_charge.alias("predicted_charge")
    )


def denial_prediction(
    spark: SparkSession, source: Source, training_year: int = TRAINING_YEAR
) -> DataFrame:
    """Predict each billed line's denial probability from its payer, eligibility, procedure and provider."""
    data = ClaimsData.open(spark, source)
    claims = with_eligibility_gap(
        data,
        data.claims("member_id", "payer_type", "service_from_date", "rendering_npi"),
    )
    billed_lines = data.lines(
        "service_line_number",
        "procedure_code",
        "line_charge",
        "line_paid",
        where=is_billed(),
    )
    lines = salted_lookup(
        billed_lines,
        claims.drop("member_id"),
        "claim_id",
        data.hot_keys("claims_lines"),
        "inner",
    )
    train_df, test_df = _train_test_split_by_year(
        lines.withColumn("denied", is_denied()).drop("line_paid"), training_year
    )
    features = [
        *one_hot_encode(F.col("payer_type"), PAYERS.values()),
        *one_hot_encode(
            F.col("reason"), ("UNKNOWN_MEMBER", "NOT_ELIGIBLE", "OTHER_PAYER")
        ),
    ]
    model = RatingSpec(
        "binomial", features, {"procedure_code": 1.5, "rendering_npi": 5}
    ).fit(train_df, F.col("denied"))
    probability = F.col("prediction").alias("denial_probability")
    return model.transform(test_df).select(
        "claim_id", "service_line_number", "denied", probability
    )


def member_risk_adjustment(
    spark: SparkSession, source: Source, base_year: int = TRAINING_YEAR
) -> DataFrame:
    """Score each member's expected payments in the year after ``base_year``, normalized to a mean of 1.

    Members with a claim in the base year are scored on age, gender, and that year's utilization and diagnoses.
    ``held_out`` members are excluded from training so they can be used for evaluation.

    Payments are heavy-tailed and often zero, so the model is fitted to their square root. The expected
    payment is then the squared prediction plus the variance of the training residuals.
    """
    data = ClaimsData.open(spark, source)
    year_end = date(base_year, 12, 31)
    target_column = f"paid_{base_year + 1}"
    chapter_index = F.ascii(F.upper("diagnosis_code")) - ord("A")
    diagnoses_by_claim = (
        data.diagnoses()
        .filter(chapter_index.between(0, len(ascii_uppercase) - 1))
        .groupBy("claim_id")
    )
    claims = (
        _filter_two_years(
            data.claims_with_totals(("member_id", "service_from_date"), ("line_paid",)),
            base_year,
        )
        .dropna(subset="member_id")
        .join(
            diagnoses_by_claim.agg(
                F.bit_or(F.pow(2, chapter_index).cast("int")).alias("chapters")
            ),
            "claim_id",
            "left",
        )
    )
    in_base_year = F.year("service_from_date") == base_year
    history = claims.groupBy("member_id").agg(
        F.count_if(in_base_year).alias("claims"),
        money_total(F.when(in_base_year, F.col("line_paid"))).alias("paid"),
        F.bit_or(F.when(in_base_year, F.col("chapters"))).alias("chapters"),
        F.min(F.when(in_base_year, F.col("service_from_date"))).alias("first_claim"),
        F.max(F.when(in_base_year, F.col("service_from_date"))).alias("last_claim"),
        money_total(F.when(~in_base_year, F.col("line_paid"))).alias(target_column),
    )
    members = checkpoint(
        history.filter(F.col("claims") > 0)
        .join(get_member_demographics(data), "member_id", "left")
        .withColumn(
            "held_out",
            F.substring(surrogate_key("member_id"), 1, 1).isin(*HELD_OUT_DIGITS),
        )
    )
    features = [
        F.log("claims"),
        F.log1p(F.greatest("paid", F.lit(0))),
        F.log1p(F.bit_count("chapters")),
        F.datediff(F.lit(year_end), "first_claim") / 365,
        F.datediff(F.lit(year_end), "last_claim") / 365,
        F.least(age_in_years("birth_date", year_end), F.lit(100))
        * F.isnotnull("birth_date").cast("int")
        / 100,
        F.isnull("birth_date"),
        F.col("gender") == "F",
    ]
    sqrt_target = F.sqrt(F.greatest(target_column, F.lit(0)))
    model = RatingSpec("gaussian", features, ridge=0.05, fallback=1.0).fit(
        members.filter(~F.col("held_out")), sqrt_target
    )
    squared_prediction = F.pow(F.greatest("prediction", F.lit(0.0)), 2)
    scores, metrics = checkpoint_with_metrics(
        model.transform(members).select(
            "member_id", "held_out", target_column, "prediction"
        ),
        mean=F.avg(squared_prediction),
        spread=F.avg(
            F.when(~F.col("held_out"), F.pow(sqrt_target - F.col("prediction"), 2))
        ),
    )
    mean = metrics["mean"] or 0.0
    residual_variance = metrics["spread"] or 0.0
    risk_score = (
        (squared_prediction + residual_variance) / (mean + residual_variance)
        if mean + residual_variance
        else F.lit(1.0)
    )
    return scores.withColumn("risk_score", risk_score).drop("prediction")
