"""Tests for job resource usage: disk space, shuffle volume and task memory."""

from __future__ import annotations

import csv
import gzip
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from claimloom.model.star import StarSchema
from claimloom.operators.joins import CoPartitionedJoin
from claimloom.plans import silver
from claimloom.plans.gold import LINEAGE_COLUMNS, build_gold
from claimloom.plans.runs import Run
from claimloom.quality.checks import dq_duplicate_grain
from claimloom.quality.dashboards import build_dashboard_rankings
from claimloom.quality.validation import build_layers
from claimloom.session import holding
from claimloom.sources.claims import ClaimsData
from claimloom.sources.warehouse import Layer, Warehouse
from claimloom.streaming.batches import read_inbox
from claimloom.streaming.ingest import start_silver_validation
from tests.comparison import rows_of, count_shuffled_rows
from tests.samples import make_table_dfs, line, make_single_claim_tables, write_tables


def get_total_bytes(directory, pattern):
    return sum(path.stat().st_size for path in directory.rglob(pattern))


def collect_stage_metrics(spark, action):
    """Run ``action`` and return the metrics of the stages it triggers."""
    sc, stages = spark._jsc.sc(), []
    first_job_id = sc.dagScheduler().numTotalJobs()
    action()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, sc.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Skipped stages may already have been evicted from the status store.
        with suppress(Py4JJavaError):
            stages.append(sc.statusStore().lastStageAttempt(stage_id))
    return stages


def assert_writes_do_not_buffer(spark, action):
    assert {
        stage.peakExecutionMemory()
        for stage in collect_stage_metrics(spark, action)
        if stage.outputRecords()
    } == {0}


@pytest.mark.parametrize("hot_lines", [0, 5000])
def test_rankings_shuffle_gold_rows_once_and_preaggregate_hot_claim(spark, hot_lines):
    def make_fact_df(num_rows, *columns):
        claim_key_expr = (
            "sha2(string(IF(id < 2000, id, 0)), 256) AS claim_fact_header_key"
        )
        return spark.range(num_rows, numPartitions=4).selectExpr(
            claim_key_expr, *columns
        )

    gold_tables = {
        "fact_claim_header": make_fact_df(2000, "'aa' AS provider_key"),
        "fact_claim_line": make_fact_df(
            2000 + hot_lines, "'bb' AS procedure_code_key", "2.50 AS line_charge"
        ),
        "bridge_claim_diagnosis": make_fact_df(
            2000, "'cc' AS diagnosis_code_key", "1 AS diagnosis_seq"
        ),
        "dim_providers": spark.sql("SELECT 'aa' AS provider_key"),
        "dim_procedures_codes": spark.sql(
            "SELECT 'bb' AS procedure_code_key, 'P' AS procedure_code"
        ),
        "dim_diagnosis_codes": spark.sql(
            "SELECT 'cc' AS diagnosis_code_key, 'D' AS diagnosis_code"
        ),
    }
    results = []
    assert (
        count_shuffled_rows(
            spark, lambda: results.append(build_dashboard_rankings(gold_tables))
        )
        < 6100
    )
    actual = rows_of(results[0], "item", "total_rows", "claims", "line_charge")
    assert actual == [
        (item, 2000 + hot_lines, 2000, 2.5 * (2000 + hot_lines))
        for item in (*"DDDDPP", "aa")
    ]


@pytest.mark.parametrize(("chosen", "halved"), [(None, True), ("snappy", False)])
def test_hashed_keys_compress_by_half_unless_codec_is_overridden(
    spark, warehouse, tmp_path, chosen, halved
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    warehouse.gold.table("keys").write(
        session.range(20_000).selectExpr("sha2(string(id), 256) AS key")
    )
    assert (get_total_bytes(tmp_path, "*.parquet") < 40 * 20_000) == halved


def test_claim_fact_shuffles_claims_once_with_large_dimensions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    tables = make_table_dfs(spark, make_single_claim_tables())
    replicated_df = tables["claims_header"].withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(10_000)))
    )
    id_exprs = {
        "claim_id": "string(id)",
        "member_id": "string(id % 5 - 1)",
        "rendering_npi": "string(id % 4 - 1)",
    }
    headers_df = replicated_df.withColumns(
        {name: F.expr(expr) for name, expr in id_exprs.items()}
    )
    star = StarSchema(spark, ClaimsData(tables | {"claims_header": headers_df}))
    star.stored["dim_members"] = spark.range(1000).selectExpr("string(id) AS member_id")
    star.stored["dim_providers"] = spark.range(1000).selectExpr(
        "string(id) AS rendering_npi"
    )
    star.stored["dim_place_of_service"] = spark.sql(
        "SELECT '11' AS place_of_service_code"
    )
    key_counts = []

    def count_keys():
        key_counts.extend(
            star.fact_claim_header()
            .agg(F.count("member_key"), F.count("provider_key"))
            .first()
        )

    assert count_shuffled_rows(spark, count_keys) < 13_000 and key_counts == [
        8000,
        7500,
    ]


@pytest.mark.parametrize("earlier", [None, "3"])
def test_config_is_restored_when_last_override_exits(spark, earlier):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if earlier:
        session.conf.set(conf_key, earlier)
    with pytest.raises(OSError), holding(session, conf_key, 9):
        with holding(session, conf_key, 9):
            pass
        assert session.conf.get(conf_key) == "9"
        raise OSError("crash")
    assert session.conf.get(conf_key, None) == earlier


def test_backfill_writes_without_sorting(spark, awkward_dir):
    assert_writes_do_not_buffer(
        spark, lambda: silver.silver_claims_backfill(spark, awkward_dir)
    )


def test_duplicate_check_limits_task_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("claimloom.session.SMALL_TASK_BYTES", 10_000)
    tables = make_table_dfs(spark, make_single_claim_tables())
    replicated_df = (
        tables["claims_lines"]
        .limit(1)
        .withColumn("id", F.explode(F.sequence(F.lit(0), F.lit(40_000))))
    )
    lines_df = replicated_df.withColumn("claim_id", F.expr("string(id % 40000)")).drop(
        "id"
    )
    lines_df.write.option("parquet.block.size", 10_000).parquet(f"{tmp_path}/lines")
    tables["claims_lines"], results = spark.read.parquet(f"{tmp_path}/lines"), []
    stages = collect_stage_metrics(
        spark, lambda: results.append(dq_duplicate_grain(spark, tables))
    )
    assert (
        max(
            stage.shuffleWriteRecords() / stage.numTasks()
            for stage in stages
            if stage.inputRecords()
        )
        < 4000
    )
    assert rows_of(results[0], "claim_id", "row_count") == [("0", 2)]


def test_validation_layers_are_written_with_zstd_without_sorting(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    run = Run(Warehouse(session, str(tmp_path)))
    assert_writes_do_not_buffer(
        spark,
        lambda: build_layers(run, Layer(session, awkward_dir), ["claims_header"], ()),
    )
    assert (
        get_total_bytes(tmp_path, "*.zstd.parquet")
        == get_total_bytes(tmp_path, "*.parquet")
        > 0
    )


def test_streaming_validation_writes_without_sorting(spark, warehouse, tmp_path):
    inbox = write_tables(
        tmp_path / "inbox",
        {"claims_lines": [line("A"), line("B", number=2), line(None)]},
    )
    lines_df = read_inbox(spark, inbox, "claims_lines")
    assert_writes_do_not_buffer(
        spark, lambda: start_silver_validation(lines_df, warehouse).awaitTermination()
    )


def test_silver_claims_clean_writes_without_sorting(spark, awkward_dir):
    assert_writes_do_not_buffer(
        spark, lambda: silver.silver_claims_clean(spark, awkward_dir)
    )


def test_silver_run_writes_without_sorting(spark, awkward_dir):
    assert_writes_do_not_buffer(spark, lambda: silver.silver_run(spark, awkward_dir))


def make_tables_with_lines(spark, claim_id_expr, num_lines=20_000):
    """Build source tables for claims ``0`` to ``99``; ``claim_id_expr`` maps each line's ``id`` to a claim ID."""

    def replicate_row(template_df, num_rows, claim_id_expr):
        replicated_df = spark.range(num_rows, numPartitions=4).crossJoin(
            F.broadcast(template_df.limit(1))
        )
        return replicated_df.withColumn(
            "claim_id", F.expr(f"string({claim_id_expr})")
        ).drop("id")

    tables = make_table_dfs(spark, make_single_claim_tables())
    headers_df = replicate_row(tables["claims_header"], 100, "id")
    lines_df = replicate_row(tables["claims_lines"], num_lines, claim_id_expr)
    return tables | {"claims_header": headers_df, "claims_lines": lines_df}


def test_gold_build_shuffles_lines_once_and_releases_cache(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    tables = make_tables_with_lines(spark, "id")
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert (
        count_shuffled_rows(
            spark, lambda: build_gold(Run(warehouse), ClaimsData(tables))
        )
        < 23_000
    )
    assert [
        warehouse.gold[name].count()
        for name in ("fact_claim_line", "fact_claim_line_view")
    ] == [20_000, 100]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_combined_build_matches_individual_builds_with_skewed_claims(spark, warehouse):
    data = ClaimsData(
        make_tables_with_lines(
            spark, "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN 777 ELSE id % 130 END", 6000
        )
    )
    table_names = ["fact_claim_line", "fact_claim_line_view", "fact_claim_header_view"]
    build_gold(Run(warehouse), data, table_names)
    for name in table_names:
        assert rows_of(warehouse.gold[name].drop(*LINEAGE_COLUMNS)) == rows_of(
            StarSchema(spark, data).table(name)
        )
    assert rows_of(warehouse.issues.read(), "record_count") == [(131,)]


def test_copartitioned_join_spreads_hot_keys_across_partitions(spark, as_if_large):
    key_expr = "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id) END AS key"
    skewed_df = spark.range(30_000, numPartitions=20).selectExpr(key_expr)
    lookup_df = spark.range(30_000)
    copartitioned_join = CoPartitionedJoin(
        skewed_df, lookup_df.selectExpr("string(id) AS key", "id"), "key", 30_000
    )
    joined_df = copartitioned_join.apply(
        lambda left_df, right_df: left_df.join(right_df, "key", "left")
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("id"))
        .collect()
    )
    copartitioned_join.release()
    _, row_counts, match_counts = zip(*partition_counts)
    assert (sum(row_counts), sum(match_counts)) == (30_000, 20_000) and max(
        row_counts
    ) < 10_000
