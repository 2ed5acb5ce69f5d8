"""Stream-stream join of claim lines with headers that may arrive earlier or later."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.operators.columns import union_with_label
from claimloom.operators.joins import lookup_join
from claimloom.operators.partitioning import hot_keys, get_salt_count
from claimloom.plans.runs import RowCounts, Run, Step
from claimloom.sources.claims import ClaimsData
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.batches import (
    AVAILABLE_NOW,
    Trigger,
    get_checkpoint_folder,
    event_time,
    get_or_init_stream_setting,
    get_late_event_watermark,
    start_foreach_batch,
    start_with_quarantine,
)

MATCHED_LINES = "claims_lines_matched"
PENDING_ROWS = f"{MATCHED_LINES}_waiting"
MATCH_COLUMNS = (
    "claim_id",
    "service_line_number",
    "line_paid",
    "member_id",
    "payer_type",
    "line_ingested",
    "header_ingested",
)

_LINE_COLUMNS = ("service_line_number", "line_paid")
_HEADER_COLUMNS = ("member_id", "payer_type")
_SALTED_KEY = ("claim_id", "line_salt", "header_salt")

_DAY_MICROS = 24 * 3600 * 1_000_000
_WEEK_MICROS = 7 * _DAY_MICROS


class HotClaims(NamedTuple):
    """Claim ids with enough lines or header rows to cause skew. Each is salted across ``ways`` state partitions.

    Any other claim may become a hot key later, so its lines use ``usual_ways`` salts, at one header copy per salt.
    """

    lines: Sequence[str] = ()
    headers: Sequence[str] = ()
    ways: int = 16
    usual_ways: int = 4


def find_hot_claims(history: ClaimsData) -> HotClaims:
    """Return the claim ids that account for a large share of the stored lines or headers."""
    lines, headers = (
        history.typed(table, "claim_id").dropna()
        for table in ("claims_lines", "claims_header")
    )
    return HotClaims(
        hot_keys(lines)["claim_id"],
        hot_keys(headers)["claim_id"],
        get_salt_count(lines.sparkSession),
    )


def _add_salt_columns(rows: DataFrame, hot: HotClaims, side: str) -> DataFrame:
    """Assign each row one salt for its own join side and replicate it across all salts of the other side."""

    def build_salt_array(salted_side: str, default_num_salts: int) -> Column:
        num_salts = F.when(
            F.col("claim_id").isin(list(getattr(hot, salted_side))), hot.ways
        ).otherwise(default_num_salts)
        row_salt = F.pmod(
            F.xxhash64(*rows.columns, F.spark_partition_id()), num_salts
        ).cast("int")
        return (
            F.array(row_salt)
            if salted_side == side
            else F.sequence(F.lit(0), num_salts - 1)
        )

    salts_df = rows.withColumns(
        {
            "line_salt": build_salt_array("lines", hot.usual_ways),
            "header_salt": build_salt_array("headers", 1),
        }
    )
    return salts_df.withColumn("line_salt", F.explode("line_salt")).withColumn(
        "header_salt", F.explode("header_salt")
    )


def _new_pairs(
    pending_df: DataFrame, batch: int, gap_micros: int, hot: HotClaims
) -> DataFrame:
    """Return the line-header pairs completed by this batch. AQE handles skew from unexpected hot keys."""

    def prepare_join_side(table: str, side: str, *columns: str) -> DataFrame:
        arrival_columns = (
            F.col(column).alias(f"{side}_{column}")
            for column in ("ingested", "moment", "batch")
        )
        side_df = pending_df.filter(F.col("table_name") == table).select(
            "claim_id", *columns, *arrival_columns
        )
        return _add_salt_columns(side_df, hot._replace(usual_ways=1), f"{side}s")

    lines = prepare_join_side("claims_lines", "line", *_LINE_COLUMNS)
    headers = prepare_join_side("claims_header", "header", *_HEADER_COLUMNS)
    is_within_gap = F.abs(F.col("line_moment") - F.col("header_moment")) <= gap_micros
    is_new = F.greatest("line_batch", "header_batch") == batch
    return (
        lookup_join(lines, headers, _SALTED_KEY, "inner")
        .filter(is_within_gap & is_new)
        .select(*MATCH_COLUMNS)
    )


def _start_bulk_match(
    inputs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    gap_micros: int,
    watermark_delay: str,
    hot: HotClaims,
    trigger: Trigger,
) -> StreamingQuery:
    """Append each batch to a pending table, self-join it, and drop weekly partitions that can no longer match."""
    silver = warehouse.silver
    checkpoint_folder = get_checkpoint_folder(warehouse, MATCHED_LINES)
    pending_table = silver.table(PENDING_ROWS)
    event_micros = F.col("moment")

    def get_expired_weeks(cutoff: Column) -> list[int]:
        if not pending_table.exists():
            return []
        expired_df = (
            pending_table.read()
            .select("week")
            .filter((F.col("week") + 1) * _WEEK_MICROS <= cutoff)
        )
        return [week for (week,) in expired_df.distinct().collect()]

    def write_batch(batch: DataFrame, run: Run) -> RowCounts:
        batch_id = run.mark.number
        observation = Observation()
        incoming_df = batch.withColumn("moment", F.unix_micros("moment"))
        watermark = F.unix_micros(get_late_event_watermark(checkpoint_folder, batch_id))
        is_late = event_micros <= watermark
        metrics = {
            "read": F.count("*"),
            "late": F.count_if(is_late),
            "first": F.min(F.when(~is_late, event_micros)),
        }
        on_time_df = incoming_df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ).filter(~is_late)
        arrival_columns = (
            F.col("ingestion_timestamp").alias("ingested"),
            event_micros,
            F.lit(batch_id).alias("batch"),
            F.expr(f"moment div {_WEEK_MICROS} AS week"),
        )
        columns = (
            "table_name",
            "claim_id",
            *_LINE_COLUMNS,
            *_HEADER_COLUMNS,
            *arrival_columns,
        )
        new_df = (
            ClaimsData({"claims_lines": on_time_df})
            .typed("claims_lines", *columns)
            .dropna(subset="claim_id")
        )
        if pending_table.version().includes(run.mark):
            # Already committed before a crash. Evaluate the batch anyway to collect metrics and advance the watermark.
            new_df.write.format("noop").mode("append").save()
        else:
            pending_table.write(
                new_df,
                "append",
                ["week"],
                run.mark,
                replacing=get_expired_weeks(watermark - gap_micros),
            )
        if observation.get["late"]:
            silver.table(f"{MATCHED_LINES}_late").write(
                incoming_df.filter(is_late).drop("moment"), "append", mark=run.mark
            )
        candidates_df = pending_table.read().filter(
            event_micros >= F.lit(observation.get["first"]).cast("long") - gap_micros
        )
        pairs = _new_pairs(candidates_df, batch_id, gap_micros, hot)
        rows_written = silver.table(MATCHED_LINES).write(pairs, "append", mark=run.mark)
        return RowCounts(observation.get["read"], rows_written, observation.get["late"])

    watermarked_inputs = {
        name: df.withColumn("moment", event_time()).withWatermark(
            "moment", watermark_delay
        )
        for name, df in inputs.items()
    }
    step = Step("silver", "stream", MATCHED_LINES)
    return start_foreach_batch(
        union_with_label(watermarked_inputs, "table_name"),
        warehouse,
        step,
        write_batch,
        trigger,
    )


def start_header_line_match(
    lines: DataFrame,
    headers: DataFrame,
    warehouse: Warehouse,
    max_gap_days: int = 62,
    watermark_delay: str = "1 day",
    hot: HotClaims = HotClaims(),
    trigger: Trigger = AVAILABLE_NOW,
    bulk: bool = False,
) -> StreamingQuery:
    """Join each line to every header row of its claim ingested within ``max_gap_days``, and append the matches.

    Each stream must arrive in ingestion order, within ``watermark_delay``, but either may run ahead of the other.
    A row is evicted from state once both streams pass the end of its join window. A row that arrives behind both
    watermarks goes to the quarantine table ``claims_lines_matched_late``. Streaming joins have no adaptive skew
    handling, so all claims are salted according to ``hot``, which is fixed when the stream first starts.

    By default, rows are buffered in Spark's state store, which suits small, frequent batches but works row by row.
    For batches of whole loads, ``bulk`` buffers them in the silver table ``claims_lines_matched_waiting`` and finds
    the same pairs with one join per batch, without replicating non-hot headers. It is also fixed at the first start.
    """
    hot = HotClaims(
        *get_or_init_stream_setting(warehouse, MATCHED_LINES, "hot_claims", hot)
    )
    inputs = {"claims_lines": lines, "claims_header": headers}
    is_first_start = not get_checkpoint_folder(warehouse, MATCHED_LINES).has("offsets")
    if get_or_init_stream_setting(
        warehouse, MATCHED_LINES, "bulk", bulk and is_first_start
    ):
        return _start_bulk_match(
            inputs, warehouse, max_gap_days * _DAY_MICROS, watermark_delay, hot, trigger
        )
    data = ClaimsData(inputs)

    def prepare_join_side(table: str, side: str, *columns: str) -> DataFrame:
        time_columns = (
            F.col("ingestion_timestamp").alias(f"{side}_ingested"),
            event_time().alias(f"{side}_time"),
        )
        side_df = data.typed(table, "claim_id", *columns, *time_columns).withWatermark(
            f"{side}_time", watermark_delay
        )
        return _add_salt_columns(
            side_df.dropna(subset="claim_id"), hot, f"{side}s"
        ).alias(side)

    def is_within_days(days: int, suffix: str) -> Column:
        gap = F.expr(f"INTERVAL {days} DAYS")
        line_time = F.col(f"line_{suffix}")
        return F.col(f"header_{suffix}").between(line_time - gap, line_time + gap)

    key_conditions = [
        F.col(f"line.{key}") == F.col(f"header.{key}") for key in _SALTED_KEY
    ]
    # A day may be 23 hours in the session time zone (DST), so event times only bound the state, with a one-day margin.
    matches = prepare_join_side("claims_lines", "line", *_LINE_COLUMNS).join(
        prepare_join_side("claims_header", "header", *_HEADER_COLUMNS),
        [
            *key_conditions,
            is_within_days(max_gap_days + 1, "time"),
            is_within_days(max_gap_days, "ingested"),
        ],
    )
    results = matches.select("line.claim_id", *MATCH_COLUMNS[1:])
    return start_with_quarantine(results, inputs, warehouse, MATCHED_LINES, trigger)
