"""Incrementally maintained tables: the latest headers, the latest lines, and the payer-month mart."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.dates import timestamp_literal
from claimloom.functions.measures import count_total, sum_amounts
from claimloom.functions.rules import PAYERS
from claimloom.model.marts import MART_COLUMNS, MART_KEYS, build_payer_month_mart
from claimloom.model.star import StarSchema
from claimloom.operators.columns import union_by_name
from claimloom.operators.latest import (
    ALL,
    LATEST,
    count_rows_by_load,
    select_batch,
    split_by_ingestion_time,
)
from claimloom.operators.merge import upsert
from claimloom.operators.sieve import Sieve
from claimloom.plans.runs import RowCounts, Run, Step
from claimloom.sources.claims import HEADER_VERSION_ORDER, ClaimsData
from claimloom.sources.constants import create_literal_df
from claimloom.sources.schemas import DELIVERED_CLAIM_ID, LINE_AMOUNTS, LINE_MEASURES
from claimloom.sources.tables import IdempotencyKey, Table
from claimloom.sources.warehouse import Layer, Source, Warehouse, open_tables

CURRENT_HEADER_COLUMNS = (
    "member_id",
    "claim_type",
    "payer_type",
    "service_from_date",
    "place_of_service_code",
    "rendering_npi",
    "run_id",
)
LINE_KEYS = ("claim_id", "service_line_number")

CURRENT_HEADERS = "claims_header_current"
CURRENT_LINES = "claims_lines_current"
CURRENT_MART = "mart_payer_month_current"

_LOAD_SIZE_SCHEMA = "run_id string, row_count bigint"


def merge_headers(
    table: Table, headers: DataFrame, idempotency_key: IdempotencyKey | None = None
) -> int:
    """Upsert a load into the current headers table. An older version never overwrites a newer one."""
    versions = ClaimsData({"claims_header": headers}).header_versions(
        *CURRENT_HEADER_COLUMNS
    )
    updates = versions.withColumns(
        dict.fromkeys(("first_ingested", "last_ingested"), F.col("ingestion_timestamp"))
    )
    order_by = ("last_ingested", DELIVERED_CLAIM_ID)
    first_ingested = F.min("first_ingested")
    return upsert(
        table,
        updates.drop("ingestion_timestamp"),
        ["claim_id"],
        order_by,
        idempotency_key,
        first_ingested=first_ingested,
    )


def merge_lines(
    table: Table, lines: DataFrame, idempotency_key: IdempotencyKey | None = None
) -> int:
    """Upsert a load into the current lines table. Ties within a load resolve to the higher amounts."""
    columns = (
        *LINE_KEYS,
        "procedure_code",
        *LINE_AMOUNTS,
        F.col("ingestion_timestamp").alias("last_ingested"),
    )
    updates = (
        ClaimsData({"claims_lines": lines})
        .typed("claims_lines", *columns)
        .dropna(subset=LINE_KEYS)
    )
    return upsert(
        table,
        updates,
        LINE_KEYS,
        ("last_ingested", *LINE_AMOUNTS, "procedure_code"),
        idempotency_key,
    )


class IncrementalMart:
    """The payer-month mart, refreshed incrementally from each new load.

    An append-only ledger stores each load's header version and line totals per claim. A refresh re-aggregates
    only the claims with new entries, subtracting each from its previous payer-month and adding it to its current
    one. Lines with a late-arriving header stay in the ledger and are counted once it arrives. Only a change to
    ``payers`` triggers a full recompute from the ledger.
    """

    _SUMS = ("line_count", *LINE_MEASURES)

    def __init__(
        self,
        layer: Layer,
        name: str = CURRENT_MART,
        payers: Collection[str] = PAYERS.values(),
    ):
        self.mart = layer.table(name)
        self.ledger = layer.table(f"{name}_ledger")
        self._header_loads = layer.table(f"{name}_header_loads")
        self._payers = sorted(payers)
        self._writer = (
            f"ledger {hashlib.sha256(repr(self._payers).encode()).hexdigest()}"
        )

    @classmethod
    def of(cls, warehouse: Warehouse) -> IncrementalMart:
        """Return the warehouse's current mart, using the payers listed in its bronze layer."""
        return cls(
            warehouse.gold,
            payers=StarSchema(warehouse.spark, ClaimsData(warehouse.bronze)).payers,
        )

    def apply(
        self,
        idempotency_key: IdempotencyKey,
        headers: DataFrame | None = None,
        lines: DataFrame | None = None,
    ) -> int:
        """Idempotently record a load, refresh the mart, and return the number of ledger entries added."""
        rows_written = self.record(idempotency_key, headers, lines)
        self.refresh()
        return rows_written

    def catch_up(self, headers: DataFrame) -> None:
        """Ingest the header loads that are new or whose row count has changed, and refresh the mart.

        Only a claim's latest header is used, so reprocessing a load after a crash is safe.
        """
        is_first_run = not self._header_loads.exists()
        pending_loads = count_rows_by_load(headers).items() - set(
            () if is_first_run else self._header_loads.read().collect()
        )
        if pending_loads or is_first_run:
            self.record(
                None,
                headers.filter(
                    F.col("run_id").isin([load_id for load_id, _ in pending_loads])
                ),
            )
            processed_loads = (
                {"run_id": load_id, "row_count": row_count}
                for load_id, row_count in pending_loads
            )
            self._header_loads.write(
                create_literal_df(
                    headers.sparkSession, processed_loads, _LOAD_SIZE_SCHEMA
                ),
                "append",
            )
        self.refresh()

    def record(
        self,
        idempotency_key: IdempotencyKey | None,
        headers: DataFrame | None = None,
        lines: DataFrame | None = None,
    ) -> int:
        """Append a load's header versions and line totals to the ledger."""
        data = ClaimsData({"claims_header": headers, "claims_lines": lines})
        dfs = []
        if headers is not None:
            version = F.struct(*HEADER_VERSION_ORDER, "payer_type", "service_from_date")
            versions = data.header_versions("payer_type", "service_from_date")
            dfs.append(versions.groupBy("claim_id").agg(F.max(version).alias("header")))
        if lines is not None:
            dfs.append(data.line_totals(*LINE_MEASURES))
        entries = union_by_name(dfs).withColumn(
            "entry", F.lit(self.ledger.version().number + 1)
        )
        return self.ledger.write(entries, "append", mark=idempotency_key)

    def refresh(self) -> None:
        """Apply pending ledger entries to the mart, leaving unaffected payer-months unchanged."""
        latest_version = self.ledger.version().number
        applied_version = self._applied()
        ledger = self.ledger.read()
        if latest_version == applied_version or not {"header", "line_count"} <= set(
            ledger.columns
        ):
            return
        deltas = build_payer_month_mart(
            self._moves(ledger, applied_version), self._payers
        )
        measures = [name for name in MART_COLUMNS if name not in MART_KEYS]
        has_changes = F.greatest(*(F.col(name) != 0 for name in measures))
        dfs = [
            deltas.filter(has_changes).withColumn("last_entry", F.lit(latest_version))
        ]
        if applied_version:
            dfs.append(self.mart.read())
        by_payer_month = union_by_name(dfs).groupBy(*MART_KEYS)
        refreshed = by_payer_month.agg(
            count_total("claims_cnt").alias("claims_cnt"),
            *sum_amounts(
                "billed_amount", "line_allowed", "paid_amount", "unpaid_amount"
            ),
            count_total("units").alias("units"),
            F.max("last_entry").alias("last_entry"),
        )
        self.mart.write(
            refreshed.filter(F.col("claims_cnt") > 0),
            mark=IdempotencyKey(self._writer, latest_version),
        )

    def read(self) -> DataFrame:
        """Return the mart, with ``changed`` flagging the rows inserted or updated by the last refresh."""
        return self.mart.read().select(
            *MART_COLUMNS, (F.col("last_entry") == self._applied()).alias("changed")
        )

    def _applied(self) -> int:
        return self.mart.version().marks.get(self._writer, [0])[0]

    def _moves(self, ledger: DataFrame, applied_version: int) -> DataFrame:
        """Return the deltas for each claim with new entries: its previous contribution, negated, and its current one.

        The key filter allows a few false positives, which are harmless because their two contributions cancel out.
        """
        is_applied = F.col("entry") <= applied_version
        if applied_version:
            ledger = Sieve(ledger.filter(~is_applied).select("claim_id")).caught(ledger)

        def aggregate_contribution(condition: Column, sign: int) -> Column:
            return F.struct(
                F.max(F.when(condition, F.col("header"))).alias("header"),
                F.lit(sign).alias("claims_cnt"),
                *(
                    (F.sum(F.when(condition, F.col(name))) * sign).alias(name)
                    for name in self._SUMS
                ),
            )

        contributions = F.array(
            aggregate_contribution(is_applied, -1),
            aggregate_contribution(F.lit(True), 1),
        )
        deltas = (
            ledger.groupBy("claim_id")
            .agg(contributions.alias("moves"))
            .select(F.inline("moves"))
        )
        return deltas.dropna(subset=["header", "line_count"]).select(
            "header.*", "claims_cnt", *LINE_MEASURES
        )


def apply_load(run: Run, batch: str = LATEST) -> None:
    """Apply one bronze load to the current headers, the current lines and the mart."""
    bronze = run.warehouse.bronze
    silver = run.warehouse.silver
    if batch == ALL:
        raise ValueError(
            "Loads are applied one at a time, so that none is counted twice"
        )
    with run.logging_failure(
        Step("silver", "claims_lines", CURRENT_LINES, batch=batch)
    ):
        tables = bronze["claims_header"], bronze["claims_lines"]
        _, batch = select_batch(
            union_by_name(tables), batch, "claims_header with claims_lines"
        )
        headers, lines = (df.filter(F.col("run_id") == batch) for df in tables)

    def build_step(layer: str, target: str, write_fn: Callable[[], int]) -> Step:
        return Step(layer, "bronze", target, lambda: RowCounts(None, write_fn()), batch)

    mart = IncrementalMart.of(run.warehouse)
    run.perform_together(
        [
            build_step(
                "silver",
                CURRENT_HEADERS,
                lambda: merge_headers(silver.table(CURRENT_HEADERS), headers, run.mark),
            ),
            build_step(
                "silver",
                CURRENT_LINES,
                lambda: merge_lines(silver.table(CURRENT_LINES), lines, run.mark),
            ),
            build_step(
                "gold",
                CURRENT_MART,
                lambda: mart.apply(IdempotencyKey(f"load {batch}"), headers, lines),
            ),
        ]
    )


def claim_header_upsert(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    merges: int = 3,
) -> DataFrame:
    """Upsert all header loads, oldest first, into the current headers table and return it."""
    table = Warehouse.at(spark, warehouse_dir).silver.table(CURRENT_HEADERS)
    for batch_df in split_by_ingestion_time(
        open_tables(spark, source)["claims_header"], merges
    ):
        merge_headers(table, batch_df)
    return table.read().select(
        "claim_id", *CURRENT_HEADER_COLUMNS, "first_ingested", "last_ingested"
    )


def claim_line_upsert(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    merges: int = 3,
) -> DataFrame:
    """Upsert all line loads, oldest first, into the current lines table and return it."""
    table = Warehouse.at(spark, warehouse_dir).silver.table(CURRENT_LINES)
    for batch_df in split_by_ingestion_time(
        open_tables(spark, source)["claims_lines"], merges
    ):
        merge_lines(table, batch_df)
    return table.read().select(
        *LINE_KEYS, "procedure_code", *LINE_AMOUNTS, "last_ingested"
    )


def mart_incremental_refresh(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    cutoff: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Build the mart as of ``cutoff``, apply the rows ingested since, and flag the payer-months that changed."""
    bronze = open_tables(spark, source)
    mart = IncrementalMart(Warehouse.at(spark, warehouse_dir).gold)
    headers = bronze["claims_header"]
    lines = bronze["claims_lines"]
    is_before_cutoff = F.col("ingestion_timestamp") < timestamp_literal(cutoff)
    mart.apply(
        IdempotencyKey(f"before {cutoff}"),
        headers.filter(is_before_cutoff),
        lines.filter(is_before_cutoff),
    )
    mart.apply(
        IdempotencyKey(f"since {cutoff}"),
        headers.filter(~is_before_cutoff),
        lines.filter(~is_before_cutoff),
    )
    return mart.read()
