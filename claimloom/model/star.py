"""Definitions of the fifteen gold tables and their dependencies on the claim tables and each other."""

from __future__ import annotations

import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.errors import InputError
from claimloom.functions.dates import REPORTING_HORIZON
from claimloom.functions.rules import PAYERS
from claimloom.model import dimensions, facts, marts
from claimloom.model.dimensions import SOURCE_DIMENSIONS
from claimloom.operators.cleaning import get_measure_columns
from claimloom.operators.joins import Join, CoPartitionedJoin, salted_lookup
from claimloom.sources.claims import ClaimsData, sum_lines
from claimloom.sources.schemas import LINE_MEASURES, REFERENCE_TABLES

# Tables within a group can be built in parallel and depend only on earlier groups.
BUILD_ORDER = (
    (*SOURCE_DIMENSIONS, "dim_payers"),
    ("fact_claim_header", "fact_membership"),
    ("fact_claim_header_view", "fact_claim_line", "dim_date"),
    ("fact_claim_line_view", "bridge_claim_diagnosis", "mart_payer_month"),
)
GOLD_TABLES = tuple(name for group in BUILD_ORDER for name in group)

# Header columns that the denormalized tables output or use as join keys.
ENRICHED_CLAIM_COLUMNS = (*facts.CLAIM_BUSINESS_KEYS, "service_from_date", "claim_type")

# Payers are inlined as literals in query plans, so the list must stay small.
MAX_PAYERS = 10_000

_LINE_COLUMNS = ("service_line_number", "procedure_code", "revenue_code")

_DENORMALIZED_TABLES = {"fact_claim_header_view", "fact_claim_line_view"}


def _with_line_totals(lines: DataFrame, claims: DataFrame) -> DataFrame:
    return claims.join(sum_lines(lines, *LINE_MEASURES), "claim_id")


class StarSchema:
    """Defines each gold table over ``data``.

    Each table reuses the materialized tables in ``stored`` and computes other dependencies on demand. A full build
    thus deduplicates the headers and aggregates the lines once, and any table can also be built on its own.
    """

    def __init__(
        self, spark: SparkSession, data: ClaimsData, horizon: date = REPORTING_HORIZON
    ):
        self.spark = spark
        self.data = data
        self.horizon = horizon
        self.stored: dict[str, DataFrame] = {}
        self._sharers: set[str] = set()
        self._shared: CoPartitionedJoin | None = None
        self._lock = threading.Lock()

    @contextmanager
    def building(self, names: Collection[str]) -> Iterator[None]:
        """Let the line-based tables in ``names`` reuse the line fact's shuffle within this context."""
        if "fact_claim_line" in names:
            self._sharers = {*_DENORMALIZED_TABLES, "mart_payer_month"}.intersection(
                names
            )
        try:
            yield
        finally:
            if self._shared:
                self._shared.release()
            self._sharers, self._shared = set(), None

    def shared_lines(self) -> CoPartitionedJoin | None:
        """Return lines and claims, co-partitioned by claim on the first call, or None if no tables share them."""
        with self._lock:
            if self._sharers and not self._shared:
                if self._sharers & _DENORMALIZED_TABLES:
                    claims = self._described(self._claims(*ENRICHED_CLAIM_COLUMNS))
                else:
                    claims = self._claims("payer_type", "service_from_date")
                measures = dict.fromkeys(
                    (
                        *get_measure_columns(self.data.table("claims_lines")),
                        *LINE_MEASURES,
                    )
                )
                lines = self.data.lines(*_LINE_COLUMNS, *measures, "run_id")
                row_count = max(
                    self.data.table(name).count()
                    for name in ("claims_lines", "claims_header")
                )
                self._shared = CoPartitionedJoin(lines, claims, "claim_id", row_count)
            return self._shared

    def table(self, name: str) -> DataFrame:
        if name in self.stored:
            return self.stored[name]
        if name in SOURCE_DIMENSIONS:
            return dimensions.build_source_dimension(self.data, name, self.horizon)
        return getattr(self, name)()

    def inputs(self, name: str) -> list[str]:
        """Return the materialized gold tables and claim tables that a table reads, with its driving table first."""
        if name in self.stored or name not in GOLD_TABLES:
            return [name]
        if name in SOURCE_DIMENSIONS:
            return [REFERENCE_TABLES[SOURCE_DIMENSIONS[name][0]].table]
        claims = (
            "fact_claim_header"
            if "fact_claim_header" in self.stored
            else "claims_header"
        )
        header_view = (
            ["fact_claim_header_view"]
            if "fact_claim_header_view" in self.stored
            else []
        )
        enrichment_inputs = [claims, "dim_members", "dim_providers"]
        code_dims = ["dim_procedures_codes", "dim_revenue_codes"]
        membership_inputs = (
            ["membership_month", "dim_members"]
            if self.data.has("membership_month")
            else ["members"]
        )
        attribute_inputs = (
            enrichment_inputs if self._sharers else header_view or enrichment_inputs
        )
        dependencies = {
            "dim_payers": ["payers"] if self.data.has("payers") else [],
            "dim_date": [claims],
            "fact_membership": [*membership_inputs, "dim_payers"],
            "fact_claim_header": [
                *enrichment_inputs,
                "dim_place_of_service",
                "dim_payers",
            ],
            "fact_claim_line": ["claims_lines", claims, *code_dims],
            "bridge_claim_diagnosis": [
                "claims_diagnosis",
                claims,
                "dim_diagnosis_codes",
            ],
            "fact_claim_header_view": [
                "claims_lines",
                *enrichment_inputs,
                "dim_place_of_service",
                "dim_payers",
            ],
            "fact_claim_line_view": [
                "claims_lines",
                *attribute_inputs,
                *code_dims,
                "dim_place_of_service",
            ],
            "mart_payer_month": [
                *(header_view or ["claims_lines", claims]),
                "dim_payers",
            ],
        }
        return list(
            dict.fromkeys(
                table
                for dependency in dependencies[name]
                for table in self.inputs(dependency)
            )
        )

    @cached_property
    def payers(self) -> facts.Payers:
        if not self.data.has("payers"):
            return {name: payer_id for payer_id, name in PAYERS.items()}
        payer_rows = (
            self.table("dim_payers")
            .select("payer_type", "payer_id")
            .take(MAX_PAYERS + 1)
        )
        if len(payer_rows) > MAX_PAYERS:
            raise InputError(f"payers lists more than {MAX_PAYERS} names")
        return dict(payer_rows)

    def dim_payers(self) -> DataFrame:
        return dimensions.build_payer_dimension(self.spark, self.data)

    def dim_date(self) -> DataFrame:
        return dimensions.build_date_dimension(self._claims("service_from_date"))

    def fact_membership(self) -> DataFrame:
        if not self.data.has("membership_month"):
            return facts.build_membership_fact(
                self.data.spans(), self.payers, self.horizon
            )
        months = self.data.typed(
            "membership_month", "member_id", "payer_type", "date_id"
        )
        return facts.build_membership_fact_from_months(
            months, self.table("dim_members"), self.payers
        )

    def fact_claim_header(self) -> DataFrame:
        unmatched_dfs = map(self._unlisted, ("dim_members", "dim_providers"))
        places = self.table("dim_place_of_service")
        claims = self._claims(*facts.CLAIM_COLUMNS, header_rows=F.count("*"))
        hot = self.data.hot_keys("claims_header")
        return self._flagged_if_typed(
            facts.build_claim_fact(claims, *unmatched_dfs, places, self.payers, hot),
            "is_rx_claim",
        )

    def fact_claim_line(self) -> DataFrame:
        dimension_dfs = [
            self.table(name) for name in ("dim_procedures_codes", "dim_revenue_codes")
        ]
        if shared_join := self.shared_lines():
            return shared_join.apply(
                lambda lines, claims: facts.build_line_fact(
                    lines, claims, *dimension_dfs, DataFrame.join
                )
            )
        lines = self._lines(
            *get_measure_columns(self.data.table("claims_lines")), "run_id"
        )
        return facts.build_line_fact(
            lines,
            self._claims("service_from_date"),
            *dimension_dfs,
            self._salted_join(),
        )

    def bridge_claim_diagnosis(self) -> DataFrame:
        diagnoses = self.data.spread("claims_diagnosis", "claim_id").diagnoses(
            "diagnosis_seq"
        )
        claims = self._claims("service_from_date")
        codes = self.table("dim_diagnosis_codes")
        return facts.build_diagnosis_bridge(
            diagnoses, claims, codes, self.data.hot_keys("claims_diagnosis")
        )

    def fact_claim_header_view(self) -> DataFrame:
        # Join the totals last to keep them out of the shuffles by member and provider.
        if shared_join := self.shared_lines():
            totals = shared_join.apply(_with_line_totals)
        else:
            totals = _with_line_totals(
                self.data.lines(*LINE_MEASURES),
                self._described(self._claims(*ENRICHED_CLAIM_COLUMNS)),
            )
        return marts.build_claim_header_view(
            totals, self.table("dim_place_of_service"), self.payers
        )

    def fact_claim_line_view(self) -> DataFrame:
        dimension_dfs = [
            self.table(name)
            for name in (
                "dim_procedures_codes",
                "dim_revenue_codes",
                "dim_place_of_service",
            )
        ]
        if shared_join := self.shared_lines():
            view = shared_join.apply(
                lambda lines, claims: marts.build_claim_line_view(
                    lines, claims, *dimension_dfs, DataFrame.join
                )
            )
            return self._flagged_if_typed(view, "IS_RX_CLAIM")
        if "fact_claim_header_view" in self.stored:
            enriched_claims = self._stored_header_view()
        else:
            enriched_claims = self._described(self._claims(*ENRICHED_CLAIM_COLUMNS))
        view = marts.build_claim_line_view(
            self._lines(*LINE_MEASURES),
            enriched_claims,
            *dimension_dfs,
            self._salted_join(),
        )
        return self._flagged_if_typed(view, "IS_RX_CLAIM")

    def mart_payer_month(self) -> DataFrame:
        if "fact_claim_header_view" in self.stored:
            return marts.build_payer_month_mart(self._stored_header_view(), self.payers)
        if shared_join := self.shared_lines():
            return marts.build_payer_month_mart(
                shared_join.apply(_with_line_totals), self.payers
            )
        return marts.build_payer_month_mart(
            self.claim_totals("payer_type", "service_from_date"), self.payers
        )

    def claim_totals(self, *columns: str) -> DataFrame:
        """Return the claims that have lines, with the given columns and their summed line measures."""
        return self._claims(*columns).join(
            self.data.line_totals(*LINE_MEASURES), "claim_id"
        )

    def header_view_of(self, claim_totals: DataFrame) -> DataFrame:
        """Build the denormalized header view from the given claim totals."""
        return marts.build_claim_header_view(
            self._described(claim_totals),
            self.table("dim_place_of_service"),
            self.payers,
        )

    def _claims(self, *columns: str, **aggregates: Column) -> DataFrame:
        if "fact_claim_header" in self.stored:
            return self.stored["fact_claim_header"].select(
                "claim_id", *columns, *aggregates
            )
        headers = self.data.table("claims_header")
        if "claim_type" not in headers.columns:
            headers = headers.withColumn("claim_type", F.lit(None).cast("string"))
        return self.data.replacing("claims_header", headers).claims(
            *columns, **aggregates
        )

    def _unlisted(self, dimension: str) -> DataFrame:
        column = SOURCE_DIMENSIONS[dimension][0]
        return facts.find_unmatched_values(
            self.data.typed("claims_header", column), self.table(dimension), column
        )

    def _flagged_if_typed(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Set the flag to null, not 0, if the feed has no ``claim_type`` column to identify pharmacy claims."""
        has_claim_type = "claim_type" in self.data.table("claims_header").columns
        return (
            df
            if has_claim_type
            else df.withColumn(flag_column, F.lit(None).cast("int"))
        )

    def _lines(self, *columns: str) -> DataFrame:
        return self.data.spread("claims_lines", "claim_id").lines(
            *_LINE_COLUMNS, *columns
        )

    def _salted_join(self) -> Join:
        return partial(salted_lookup, hot=self.data.hot_keys("claims_lines"))

    def _described(self, claims: DataFrame) -> DataFrame:
        dimension_dfs = map(self.table, ("dim_members", "dim_providers"))
        return marts.enrich_claims(
            claims, *dimension_dfs, self.data.hot_keys("claims_header")
        )

    def _stored_header_view(self) -> DataFrame:
        """Return the materialized header view with its columns renamed to match the enriched claims."""
        view = self.stored["fact_claim_header_view"]
        return view.toDF(*map(str.lower, view.columns)).withColumnRenamed(
            "claim_date", "service_from_date"
        )
