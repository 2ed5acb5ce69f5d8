"""Tests for the query plan properties that jobs need in order to scale to large, skewed tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from claimloom import catalog
from claimloom.model.star import GOLD_TABLES, StarSchema
from claimloom.operators.graphs import partition_normalized_edges
from claimloom.operators.joins import checkpoint_for_lookup, lookup_join
from claimloom.operators.latest import get_latest_records, select_batch
from claimloom.operators.sieve import Sieve
from claimloom.plans import gold
from claimloom.plans.incremental import IncrementalMart, merge_headers, merge_lines
from claimloom.plans.runs import Run
from claimloom.plans.silver import validate_required_keys
from claimloom.reports import clinical, members, spend
from claimloom.reports.operations import run_log_latest
from claimloom.session import CHECKPOINT_SETTING, new_scratch_path, get_shared_dir
from claimloom.sources.claims import JOIN_KEYS, ClaimsData
from claimloom.sources.tables import IdempotencyKey
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import monitors
from claimloom.streaming.batches import read_inbox
from tests.comparison import assert_matches_reference_sql, count_shuffled_rows
from tests.samples import make_table_df, header, line

pytestmark = pytest.mark.usefixtures("as_if_large")

# These queries run several Spark jobs before returning, so their final plan is not representative.
ITERATIVE_QUERY_PATTERN = re.compile(
    "prediction|risk_adjustment|flow_rank|billing_groups"
)

# One query for each code path that salts hot keys.
SALTED_QUERIES = [
    gold.gold_fact_claim_header,
    gold.gold_fact_claim_line,
    gold.gold_bridge_claim_diagnosis,
    gold.gold_claim_line_view,
    spend.payer_allowed_reprice,
    members.spend_by_age_gender,
    members.member_drilldown,
]


@pytest.fixture
def data(spark, awkward_dir):
    return ClaimsData.open(spark, awkward_dir)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_distributed(df):
    assert not re.findall("Cartesian|NestedLoop|Broadcast|Python", get_query_plan(df))


@pytest.mark.parametrize(
    "name",
    [name for name in catalog.reports() if not ITERATIVE_QUERY_PATTERN.search(name)],
)
def test_reports_avoid_cross_joins_broadcasts_and_python_udfs(spark, awkward_dir, name):
    assert_distributed(catalog.reports()[name](spark, awkward_dir))


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_gold_tables_avoid_single_partition_stages(spark, data, name):
    df = StarSchema(spark, data).table(name)
    assert_distributed(df)
    assert "SinglePartition" not in get_query_plan(df)


def test_mart_shuffles_each_input_once_and_prunes_columns(spark, data):
    plan = get_query_plan(StarSchema(spark, data).mart_payer_month())
    assert (
        plan.count("Exchange hashpartitioning(claim_id") == 2
        and plan.count("Exchange") == 3
    )
    assert not re.findall("procedure_code|paid_date|member_id|source_file", plan)


@pytest.mark.parametrize(
    "report", [spend.spend_subtotals, clinical.hospital_use_per_thousand]
)
def test_reused_claims_are_scanned_once(spark, awkward_dir, report):
    result_df = report(spark, awkward_dir)
    result_df.collect()
    final_plan, _ = get_query_plan(result_df).split("== Initial Plan ==")
    assert len(re.findall("FileScan.*service_from_date", final_plan)) == 1


def test_batch_filter_is_pushed_down(data):
    batch_df, _ = select_batch(data.table("claims_lines"), "load-2", "claims_lines")
    assert "EqualTo(run_id,load-2)" in get_query_plan(batch_df)


def test_rejected_rows_filter_is_pushed_down(data, warehouse):
    rejected_df = validate_required_keys(
        data.table("claims_lines"), Run(warehouse)
    ).rejected
    assert "Or(IsNull(claim_id),LessThan(claim_id,!))" in get_query_plan(rejected_df)


def test_filtered_amount_is_cast_once(data):
    assert (
        get_query_plan(data.lines("line_charge", where=F.col("line_charge") > 0)).count(
            "try_cast(line_charge"
        )
        == 1
    )


def test_run_log_latest_applies_window_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        "WindowGroupLimit.*Partial", get_query_plan(run_log_latest(spark, awkward_dir))
    )


def test_skewed_claim_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "40"})
    lines_df = spark.range(30_000, numPartitions=20).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS claim_id"
    )
    headers_df = spark.range(30_000).selectExpr("string(id) AS claim_id")
    joined_df = ClaimsData(
        {"claims_lines": lines_df, "claims_header": headers_df}
    ).claim_lines((), ())
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


def test_high_degree_node_edges_are_spread_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "20"})
    endpoints = "IF(id % 3 = 0, 0, id) AS source", "IF(id % 3 = 1, 0, id + 1) AS target"
    edges_df = partition_normalized_edges(
        spark.range(30_001).toDF("node"),
        spark.range(30_000).selectExpr(*endpoints, "1 AS weight"),
        2000,
    )
    partition_sizes = [
        count for _, count in edges_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_001 and max(partition_sizes) < 1.5 * 60_001 / 20


def make_claims_df(spark, table, load_num, ids):
    """Build a DataFrame for one load, with one row and a distinct member per claim ID in ``ids``."""
    base_df = make_table_df(
        spark,
        table,
        [
            (
                header("", load_num)
                if table == "claims_header"
                else line("", number=load_num)
            )
        ],
    )
    padded_id = F.format_string("%06d", "id")
    exploded_df = base_df.withColumn(
        "id", F.explode(F.sequence(*map(F.lit, (ids.start, ids[-1], ids.step))))
    )
    return exploded_df.withColumns(
        {"claim_id": padded_id, "member_id": padded_id}
    ).select(*base_df.columns)


def make_stream_runner(start_query):
    def apply_load(warehouse, load_num, headers_df, lines_df):
        if load_num == 1:
            warehouse.bronze.table("claims_header").write(headers_df)
        lines_df.write.parquet(f"{warehouse.root}/inbox/{load_num}")
        line_stream = read_inbox(
            warehouse.spark, f"{warehouse.root}/inbox", "claims_lines"
        )
        start_query(
            line_stream, warehouse.bronze["claims_header"], warehouse
        ).awaitTermination()

    return apply_load


INCREMENTAL_JOBS = {
    "headers": lambda warehouse, load_num, headers, lines: merge_headers(
        warehouse.silver.table("current"), headers
    ),
    "lines": lambda warehouse, load_num, headers, lines: merge_lines(
        warehouse.silver.table("current"), lines
    ),
    "mart": lambda warehouse, load_num, *dfs: IncrementalMart(warehouse.gold).apply(
        IdempotencyKey("loads", load_num), *dfs
    ),
    "streamed mart": make_stream_runner(monitors.start_payer_month_mart),
    "alerts": make_stream_runner(monitors.start_member_spend_alerts),
}


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_incremental_load_shuffle_does_not_grow_with_history(spark, tmp_path, job):
    def measure_shuffle(history_size):
        def apply_load(load_num, ids):
            dfs = (
                make_claims_df(spark, table, load_num, ids)
                for table in ("claims_header", "claims_lines")
            )
            INCREMENTAL_JOBS[job](
                Warehouse(spark, str(tmp_path / str(history_size))), load_num, *dfs
            )

        apply_load(1, range(history_size))
        return count_shuffled_rows(
            spark, lambda: apply_load(2, range(0, history_size, history_size // 50))
        )

    assert 50 <= measure_shuffle(20_000) <= 1.1 * measure_shuffle(2000) < 2000


def test_key_range_filter_is_pushed_down(spark, data):
    key_filter = Sieve(spark.range(3, 6).selectExpr("concat('C', id) AS claim_id"))
    assert "LessThanOrEqual(claim" in get_query_plan(
        key_filter.caught(data.table("claims_lines"))
    )


@pytest.mark.parametrize("query", SALTED_QUERIES)
def test_salted_queries_match_reference_sql(spark, configure, skewed_dir, query):
    configure({"spark.sql.files.maxPartitionBytes": "40k"})
    data = ClaimsData.open(spark, skewed_dir)
    assert all(
        data.hot_keys(table)[key] for table, keys in JOIN_KEYS.items() for key in keys
    )
    assert_matches_reference_sql(spark, query, skewed_dir)


def test_aqe_splits_unsalted_hot_key_when_joining_deduplicated_table(spark, configure):
    limits = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "50",
            **{f"spark.sql.adaptive.{name}": "10k" for name in limits},
        }
    )
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS filler"
    )
    joined_df = lookup_join(
        df,
        get_latest_records(
            spark.range(60_000).selectExpr("id AS k", "-id AS v"), ["k"]
        ),
        "k",
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize(
    ("limit", "broadcast"), [("1MB", True), ("50k", False), ("-1", False)]
)
def test_checkpoint_is_broadcast_only_if_size_is_within_threshold(
    spark, configure, limit, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    lookup_df, _ = checkpoint_for_lookup(
        spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        "Broadcast" in get_query_plan(lookup_join(spark.range(5), lookup_df, "id"))
    ) == broadcast


def test_scratch_path_uses_shared_dir_with_no_local_fallback_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(spark.conf.get(CHECKPOINT_SETTING))
    no_checkpoint_attrs = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(Mock(**no_checkpoint_attrs, **{"sparkContext.master": "yarn"}))
