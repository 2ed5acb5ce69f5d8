"""Typed views of the claim tables, shared by the gold layer and every report.

All views apply the same rules: strings are trimmed, and blank strings and unparseable amounts, counts and
dates become null. A claim is the latest header for its claim id, and its lines are all line rows with
that id. Each view selects only the requested columns to reduce the data scanned and shuffled.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.measures import count_total, money_total
from claimloom.functions.parsing import iso_date, whole_number
from claimloom.functions.text import blank_to_null
from claimloom.operators.cleaning import (
    CODE_COLUMNS,
    COUNT_COLUMNS,
    COLUMN_PARSERS,
    filter_without_pushdown,
)
from claimloom.operators.columns import existing_columns, require_columns
from claimloom.operators.joins import lookup_join, salted_lookup
from claimloom.operators.latest import get_latest_records
from claimloom.operators.partitioning import HotKeys, has_few_splits, hot_keys, spread
from claimloom.sources.schemas import (
    CODE_TABLES,
    DELIVERED_CLAIM_ID,
    ELIGIBILITY_DATES,
    LINE_AMOUNTS,
    REFERENCE_TABLES,
    PASSTHROUGH_COLUMNS,
)
from claimloom.sources.warehouse import Source, open_tables, require_table

# Parsers for columns that are not plain text, keyed by table.
READERS = {
    "claims_header": {
        "service_from_date": iso_date,
        "service_to_date": iso_date,
        "year": whole_number,
    },
    "claims_diagnosis": {"diagnosis_seq": whole_number},
    "claims_lines": {
        **COLUMN_PARSERS,
        **dict.fromkeys(CODE_COLUMNS, lambda code: F.upper(blank_to_null(code))),
    },
    "members": dict.fromkeys(("birth_date", *ELIGIBILITY_DATES), iso_date),
    "membership_month": {"date_id": iso_date},
}

# Claim versions are ordered by ingestion time, with the raw, untrimmed claim id as the tiebreaker.
HEADER_VERSION_ORDER = ("ingestion_timestamp", DELIVERED_CLAIM_ID)

# Service line versions are also ordered by ingestion time; within a load, higher amounts take precedence.
LINE_VERSION_ORDER = ("ingestion_timestamp", *LINE_AMOUNTS)

# Each table's join keys to tables that grow with data volume and may be too large to broadcast.
JOIN_KEYS = {
    "claims_lines": ("claim_id",),
    "claims_diagnosis": ("claim_id",),
    "claims_header": ("member_id", "rendering_npi"),
}


def sum_lines(
    lines_df: DataFrame, *measures: str, by: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate typed lines by claim id and the ``by`` columns, returning ``line_count`` and each measure's sum."""
    sum_exprs = [
        (count_total if name in COUNT_COLUMNS else money_total)(name).alias(name)
        for name in measures
    ]
    return lines_df.groupBy("claim_id", *by).agg(
        F.count("*").alias("line_count"), *sum_exprs
    )


class ClaimsData:
    """Typed views over raw or silver tables, given as a mapping from table name to DataFrame."""

    def __init__(
        self, tables: Mapping[str, DataFrame], lines_table: str = "claims_lines"
    ):
        self.lines_table = lines_table
        self._tables = tables
        self._opened: dict[str, DataFrame] = {}
        self._hot: dict[str, HotKeys] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> ClaimsData:
        """Create an instance from a layer, a directory of extracts or a mapping of DataFrames."""
        return cls(open_tables(spark, source))

    @classmethod
    def with_lines(
        cls,
        tables: Mapping[str, DataFrame],
        lines_df: DataFrame,
        name: str = "claims_clean",
    ) -> ClaimsData:
        """Create an instance whose claim lines are ``lines_df`` from table ``name``, such as a cleaned batch."""
        return cls(ChainMap({"claims_lines": lines_df}, tables), name)

    def replacing(self, name: str, df: DataFrame) -> ClaimsData:
        """Return a copy with table ``name`` replaced by ``df``."""
        return ClaimsData(ChainMap({name: df}, self._tables), self.lines_table)

    def spread(self, table: str, key: str) -> ClaimsData:
        """Return a copy with ``table`` repartitioned across cores, for jobs that widen its rows."""
        return self.replacing(table, spread(self.table(table), key))

    def has(self, name: str) -> bool:
        return name in self._tables

    def table(self, name: str) -> DataFrame:
        """Return a table as stored, without cleaning or casting."""
        if name not in self._opened:
            self._opened[name] = require_table(self._tables, name)
        return self._opened[name]

    def hot_keys(self, table: str) -> HotKeys:
        """Return the table's skewed join key values. The result is cached."""
        if table not in self._hot:
            keys_df = self.typed(table, *JOIN_KEYS[table])
            self._hot[table] = {} if has_few_splits(keys_df) else hot_keys(keys_df)
        return self._hot[table]

    def typed(self, table: str, *columns: str | Column) -> DataFrame:
        """Select ``columns`` from a table. Named columns are cleaned and cast; expressions use the stored values."""
        df = require_columns(
            self.table(table),
            [name for name in columns if isinstance(name, str)],
            table,
        )
        string_columns = {
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name not in PASSTHROUGH_COLUMNS
        }
        parsers = READERS.get(table, {})

        def parse_column(column: str | Column) -> str | Column:
            needs_parsing = isinstance(column, str) and column in string_columns
            return (
                parsers.get(column, blank_to_null)(F.col(column)).alias(column)
                if needs_parsing
                else column
            )

        return df.select(*map(parse_column, columns))

    def header_versions(self, *columns: str) -> DataFrame:
        """Return all header rows with a non-null claim id, including the version ordering columns."""
        stored_columns = self.table("claims_header").columns
        raw_claim_id = F.col(
            DELIVERED_CLAIM_ID if DELIVERED_CLAIM_ID in stored_columns else "claim_id"
        )
        order_columns = ("ingestion_timestamp", raw_claim_id.alias(DELIVERED_CLAIM_ID))
        return self.typed("claims_header", "claim_id", *columns, *order_columns).filter(
            F.isnotnull("claim_id")
        )

    def claims(self, *columns: str, **aggs: Column) -> DataFrame:
        """Return the latest header for each claim, with ``aggs`` computed over all its header rows."""
        if not columns and not aggs:
            return (
                self.typed("claims_header", "claim_id")
                .filter(F.isnotnull("claim_id"))
                .distinct()
            )
        latest_df = get_latest_records(
            self.header_versions(*columns), ["claim_id"], HEADER_VERSION_ORDER, **aggs
        )
        return latest_df.select("claim_id", *columns, *aggs)

    def lines(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return lines that have a claim id and match ``where``, including duplicates. Codes are uppercased."""
        lines_df = self.typed("claims_lines", "claim_id", *columns).filter(
            F.isnotnull("claim_id")
        )
        return lines_df if where is None else filter_without_pushdown(lines_df, where)

    def line_totals(self, *measures: str, by: tuple[str, ...] = ()) -> DataFrame:
        """Aggregate lines by claim id and the ``by`` columns, returning ``line_count`` and each measure's sum."""
        return sum_lines(self.lines(*by, *measures), *measures, by=by)

    def claims_with_totals(
        self, columns: tuple[str, ...], measures: tuple[str, ...], how: str = "left"
    ) -> DataFrame:
        """Join claims to their line totals, which are null for claims without lines.

        Both sides have one row per claim and are already partitioned by claim id, so the join adds no shuffle.
        """
        return self.claims(*columns).join(self.line_totals(*measures), "claim_id", how)

    def claim_lines(
        self,
        line_columns: tuple[str, ...],
        claim_columns: tuple[str, ...],
        where: Column | None = None,
    ) -> DataFrame:
        """Inner join the lines matching ``where`` to their claims, adding ``claim_columns``."""
        lines_df = self.lines(*line_columns, where=where)
        claims_df = self.claims(*claim_columns)
        return salted_lookup(
            lines_df, claims_df, "claim_id", self.hot_keys("claims_lines"), "inner"
        )

    def spans(self) -> DataFrame:
        """Return all eligibility spans with their member and payer, including duplicates."""
        return self.typed("members", "member_id", "payer_type", *ELIGIBILITY_DATES)

    def diagnoses(self, *columns: str) -> DataFrame:
        """Return diagnosis rows with a non-null claim id and code, including duplicates. Codes keep their case."""
        df = self.typed("claims_diagnosis", "claim_id", "diagnosis_code", *columns)
        return df.filter(F.isnotnull("claim_id") & F.isnotnull("diagnosis_code"))

    def primary_diagnoses(self) -> DataFrame:
        """Return diagnosis rows with sequence number 1. A claim may have none or several."""
        return (
            self.diagnoses("diagnosis_seq")
            .filter(F.col("diagnosis_seq") == 1)
            .drop("diagnosis_seq")
        )

    def listed_diagnosis_counts(self) -> DataFrame:
        """Count diagnoses with a valid code per claim id as ``diagnosis_rows``. Claims with none are omitted."""
        valid_df = self.only_listed(self.diagnoses(), "diagnosis_code")
        return valid_df.groupBy("claim_id").agg(F.count("*").alias("diagnosis_rows"))

    def listed_values(self, column: str) -> DataFrame:
        """Return the reference table keys for a claim column, without deduplicating."""
        table, id_column, _ = REFERENCE_TABLES[column]
        return self.typed(table, id_column).toDF(column)

    def listing(self, column: str, *attributes: str) -> DataFrame:
        """Return one row per reference key of ``column``, including null, with ``attributes`` from its latest record.

        The selected record does not depend on the requested attributes, so reports match the dimension tables.
        """
        if not attributes:
            return self.listed_values(column).distinct()
        table, id_column, all_attributes = REFERENCE_TABLES[column]
        order_columns = existing_columns(
            self.table(table), ["ingestion_timestamp", *all_attributes]
        )
        reference_df = self.typed(table, id_column, *order_columns).withColumnRenamed(
            id_column, column
        )
        return get_latest_records(reference_df, [column], order_columns).select(
            column, *attributes
        )

    def only_listed(self, df: DataFrame, column: str) -> DataFrame:
        """Keep rows whose ``column`` is in its reference table. Code tables are too small to be worth deduplicating."""
        keys_df = (
            self.listed_values(column)
            if REFERENCE_TABLES[column].table in CODE_TABLES
            else self.listing(column)
        )
        return lookup_join(df, keys_df, column, "left_semi")
