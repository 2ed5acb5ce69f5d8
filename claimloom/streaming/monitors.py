"""Streaming updates to gold tables: the payer-month mart, late claims, and spend alerts."""

from __future__ import annotations

import hashlib
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.measures import MONEY_TOTAL_TYPE, sum_amounts
from claimloom.operators.columns import union_by_name
from claimloom.operators.latest import get_latest_records, count_rows_by_load
from claimloom.operators.sieve import Sieve
from claimloom.plans.incremental import CURRENT_MART, IncrementalMart
from claimloom.plans.runs import RowCounts, Run, Step
from claimloom.session import checkpoint
from claimloom.sources.claims import ClaimsData
from claimloom.sources.tables import IdempotencyKey
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.batches import AVAILABLE_NOW, Trigger, start_foreach_batch

LATE_CLAIMS = "late_claims_by_week"
SPEND_ALERTS = "member_spend_alerts"
RUNNING_SPEND = "member_running_spend"
CLAIM_MEMBERS = "claim_member_years"

_MEMBER_YEAR = ("member_id", "service_year")


def start_payer_month_mart(
    lines: DataFrame,
    headers: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Refresh the stored mart after each batch of lines. Late lines are never dropped, and each claim is counted once.

    ``headers`` is a static table. Its new loads are applied on every start, adding or reassigning claims.
    """
    mart = IncrementalMart.of(warehouse)
    mart.catch_up(headers)

    def write_batch(batch: DataFrame, run: Run) -> RowCounts:
        return RowCounts(None, mart.apply(run.mark, lines=batch))

    return start_foreach_batch(
        lines, warehouse, Step("gold", "stream", CURRENT_MART), write_batch, trigger
    )


def start_late_claims(
    headers: DataFrame,
    warehouse: Warehouse,
    late_after_days: int = 60,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain total and late-arriving header row counts by service week and payer.

    No watermark is set, since it would drop the late rows being counted. The state is one row per week and payer.
    """
    typed_headers = ClaimsData({"claims_header": headers}).typed(
        "claims_header", "payer_type", "service_from_date", "ingestion_timestamp"
    )
    delay_days = F.datediff(
        F.col("ingestion_timestamp").cast("date"), "service_from_date"
    )
    week_start = F.date_sub("service_from_date", F.weekday("service_from_date"))
    weekly_counts = (
        typed_headers.dropna(subset="service_from_date")
        .groupBy(week_start.alias("week_start"), "payer_type")
        .agg(
            F.count("*").alias("header_rows"),
            F.count_if(delay_days > late_after_days).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )

    def write_batch(batch: DataFrame, run: Run) -> RowCounts:
        return RowCounts(
            None, warehouse.gold.table(LATE_CLAIMS).write(batch, mark=run.mark)
        )

    return start_foreach_batch(
        weekly_counts,
        warehouse,
        Step("gold", "stream", LATE_CLAIMS),
        write_batch,
        trigger,
        "complete",
    )


def update_running_spend(
    totals: DataFrame | None, payments: DataFrame, threshold: Decimal
) -> DataFrame:
    """Return the running ``line_paid`` total for each member and year after applying payments in load order.

    ``alert`` is set only when the total first reaches the threshold; ``alerted`` records whether it ever
    has. The window operates on one pre-aggregated row per load and member-year, never on individual lines.
    """
    previous_totals = (
        [] if totals is None else [totals.select(*_MEMBER_YEAR, "line_paid", "alerted")]
    )
    history = union_by_name(
        [*previous_totals, payments.withColumn("alerted", F.lit(False))]
    )
    window = Window.partitionBy(*_MEMBER_YEAR).orderBy(
        F.asc_nulls_first("ingestion_timestamp")
    )
    running_totals = history.withColumn(
        "paid_at_alert", F.sum("line_paid").over(window).cast(MONEY_TOTAL_TYPE)
    )
    alert_struct = F.struct(
        F.col("ingestion_timestamp").alias("alerted_at"), "paid_at_alert"
    )
    first_breach = F.min(F.when(F.col("paid_at_alert") >= threshold, alert_struct))
    return running_totals.groupBy(*_MEMBER_YEAR).agg(
        *sum_amounts("line_paid"),
        F.when(~F.bool_or("alerted"), first_breach).alias("alert"),
        (F.bool_or("alerted") | first_breach.isNotNull()).alias("alerted"),
    )


def _get_claim_member_lookup(headers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the claim to member-year lookup table, stored sorted by claim id and rewritten only when loads change."""
    current_claims = (
        ClaimsData({"claims_header": headers})
        .claims("member_id", "service_from_date")
        .dropna()
    )
    lookup_df = current_claims.select(
        "claim_id", "member_id", F.year("service_from_date").alias("service_year")
    )
    loads_hash = hashlib.sha256(
        repr(sorted(count_rows_by_load(headers).items(), key=repr)).encode()
    ).hexdigest()
    table = warehouse.silver.table(CLAIM_MEMBERS)
    table.write(
        lookup_df.sortWithinPartitions("claim_id"), mark=IdempotencyKey(loads_hash)
    )
    return table.read()


def start_member_spend_alerts(
    lines: DataFrame,
    headers: DataFrame,
    warehouse: Warehouse,
    threshold: Decimal = Decimal(25_000),
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write one alert when a member's payments for a service year first reach ``threshold``.

    Loads must arrive complete and in order; ``headers`` is a static table. Later reversals neither retract nor
    repeat an alert. Totals are stored in a table rather than in per-key state so that each batch is pre-aggregated
    by load before the shuffle, which avoids skew from members with many lines. Each batch reads only the claims
    and totals for its own keys, and appends the updated totals.
    """
    lookup_df = _get_claim_member_lookup(headers, warehouse)
    totals_table = warehouse.gold.table(RUNNING_SPEND)
    alerts_table = warehouse.gold.table(SPEND_ALERTS)

    def get_previous_totals(payments: DataFrame) -> DataFrame | None:
        if not totals_table.exists():
            return None
        return get_latest_records(
            Sieve(payments.select(*_MEMBER_YEAR)).caught(totals_table.read()),
            _MEMBER_YEAR,
            ["batch"],
        )

    def write_batch(batch: DataFrame, run: Run) -> RowCounts:
        claim_totals = checkpoint(
            ClaimsData({"claims_lines": batch}).line_totals(
                "line_paid", by=("ingestion_timestamp",)
            )
        )
        enriched_df = claim_totals.join(
            Sieve(claim_totals.select("claim_id")).caught(lookup_df), "claim_id"
        )
        payments = checkpoint(
            enriched_df.groupBy(*_MEMBER_YEAR, "ingestion_timestamp").agg(
                *sum_amounts("line_paid")
            )
        )
        updated_totals = update_running_spend(
            get_previous_totals(payments), payments, threshold
        )
        totals_table.write(
            updated_totals.withColumn("batch", F.lit(run.mark.number)),
            "append",
            mark=run.mark,
        )
        new_alerts = totals_table.read().filter(
            (F.col("batch") == run.mark.number) & F.isnotnull("alert")
        )
        return RowCounts(
            None,
            alerts_table.write(
                new_alerts.select(*_MEMBER_YEAR, "alert.*"), "append", mark=run.mark
            ),
        )

    return start_foreach_batch(
        lines, warehouse, Step("gold", "stream", SPEND_ALERTS), write_batch, trigger
    )
