"""Test data builders. All IDs, names and amounts are synthetic, and many values are intentionally malformed."""

from __future__ import annotations

import csv
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.sources.schemas import (
    CODE_TABLES,
    SOURCE_COLUMNS,
    REFERENCE_TABLES,
    LOAD_COLUMNS,
)

COLUMNS = {
    **{table: (*columns, *LOAD_COLUMNS) for table, columns in SOURCE_COLUMNS.items()},
    **{
        table: (code_col, *text_cols)
        for table, code_col, text_cols in REFERENCE_TABLES.values()
        if table in CODE_TABLES
    },
    "icd10_code_file": ("raw_line",),
    "run_log": (
        *(
            "run_id",
            "job_name",
            "layer",
            "source",
            "target",
            "status",
            "start_time",
            "end_time",
        ),
        *(
            "duration_seconds",
            "rows_read",
            "rows_written",
            "rows_rejected",
            "error_message",
        ),
    ),
}
TYPES = {
    **dict.fromkeys(
        ("ingestion_timestamp", "start_time", "end_time"), pa.timestamp("us")
    ),
    **dict.fromkeys(("rows_read", "rows_written", "rows_rejected"), pa.int64()),
    "duration_seconds": pa.float64(),
}


def load(number: int) -> dict:
    """Return the lineage columns for monthly load ``number``, where load 1 is January 2025."""
    ingested_at = datetime(2025 + (number - 1) // 12, (number - 1) % 12 + 1, 15, 2, 30)
    return {
        "run_id": f"load-{number}",
        "ingestion_timestamp": ingested_at,
        "source_file": "made_up.csv",
    }


def header(claim_id: str, number: int = 1, **values: object) -> dict:
    defaults = {
        "member_id": "M1",
        "claim_type": "P",
        "payer_type": "Medicaid",
        "service_from_date": "2025-01-10",
    }
    return {"claim_id": claim_id, **defaults, **load(number), **values}


def line(
    claim_id: str | None, paid: str | None = "10", number: int = 1, **values: object
) -> dict:
    defaults = {
        "service_line_number": "1",
        "units": "1",
        "line_charge": "100",
        "line_allowed": paid,
        "line_paid": paid,
    }
    return {"claim_id": claim_id, **defaults, **load(number), **values}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        [(column, TYPES.get(column, pa.string())) for column in COLUMNS[table_name]]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema (``name type, ...``). Uses Arrow to avoid Python workers."""
    names = [column.split()[0] for column in schema.split(", ")]
    rows = list(rows)
    return spark.createDataFrame(
        pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)}),
        schema,
    )


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    table = make_arrow_table(table_name, rows)
    spark_types = {
        pa.timestamp("us"): "timestamp_ntz",
        pa.int64(): "bigint",
        pa.float64(): "double",
    }
    schema = ", ".join(
        f"{field.name} {spark_types.get(field.type, 'string')}"
        for field in table.schema
    )
    return spark.createDataFrame(table, schema)


def make_table_dfs(
    spark: SparkSession, tables: dict[str, list[dict]]
) -> dict[str, DataFrame]:
    return {name: make_table_df(spark, name, rows) for name, rows in tables.items()}


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error in every task that evaluates its rows."""
    return df.repartition(2).filter(
        F.raise_error(F.spark_partition_id().cast("string")).isNull()
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as ``<name>.parquet``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rows),
            output_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(output_dir)


def write_csv_files(
    output_dir: Path, tables: dict[str, list[dict]], lineage: bool = True
) -> str:
    """Write each table as ``<name>.csv`` to simulate an export from an upstream system."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        columns = [
            column for column in COLUMNS[name] if lineage or column not in LOAD_COLUMNS
        ]
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(rows)
    return str(output_dir)


def make_single_claim_tables() -> dict[str, list[dict]]:
    """Build the source tables for one inpatient claim (one line, five diagnoses), plus a line with a blank claim ID."""
    codes = ["A01.1", "B02.2", "C03.3", "D04.4", "E05.5"]
    stay = {
        "claim_type": "I",
        "service_from_date": "2025-03-18",
        "service_to_date": "2025-03-20",
        "year": "2025",
    }
    eligibility = {
        "eligibility_start_date": "2025-01-15",
        "eligibility_end_date": "2025-03-10",
    }
    return {
        "members": [
            {
                "member_id": "M1",
                "gender": "F",
                "birth_date": "1986-04-12",
                **eligibility,
                **load(1),
            }
        ],
        "providers": [
            {"rendering_npi": "0012", "provider_name": 'Doe, "Jo"\nClinic', **load(1)}
        ],
        "claims_header": [
            header("C1", place_of_service_code="21", rendering_npi="0012", **stay)
        ],
        "claims_diagnosis": [
            {
                "claim_id": "C1",
                "diagnosis_seq": str(seq),
                "diagnosis_code": code,
                **load(1),
            }
            for seq, code in enumerate(codes, start=1)
        ],
        "claims_lines": [
            line("C1", "527.00", line_charge="850.00", procedure_code="p1"),
            line(" "),
        ],
        "ref_icd10_diagnosis": [{"diagnosis_code": code} for code in codes],
        "ref_hcpcs": [{"hcpc": "P1"}],
        "ref_revenue_codes": [{"revenue_code": "0120"}],
        "ref_place_of_service": [
            {"place_of_service_code": "21", "place_of_service_name": "Inpatient"}
        ],
    }


def make_edge_case_tables(seed: int = 7, claims: int = 400) -> dict[str, list[dict]]:
    """Generate random tables with dirty values and key skew: a third of rows share one claim, member or provider."""
    rng = random.Random(seed)

    def add_noise(value: str, *bad_values: str) -> str | None:
        return rng.choices(
            [value, f"  {value} ", rng.choice([None, "", "  ", *bad_values])],
            [16, 2, 2],
        )[0]

    def make_skewed_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def make_date(start: date = date(2023, 12, 1), days: int = 800) -> date:
        return start + timedelta(rng.randrange(days))

    def make_raw_date(value: date) -> str | None:
        return add_noise(
            value.isoformat(),
            "unknown",
            "2025-02-30",
            "03/04/2025",
            "2025-3-4",
            "2025-03-04\n",
            "20250304",
        )

    def make_amount() -> str | None:
        amount = rng.choice(
            [
                "0",
                "100.00",
                "-12.345",
                "+7",
                "0.005",
                f"{rng.uniform(0, 9000):.{rng.randrange(5)}f}",
            ]
        )
        return add_noise(
            amount, "N/A", "$1,200", "1e3", "9" * 20, "\t5", "9999999999999999.995", "٣"
        )

    def make_raw_int(value: int) -> str | None:
        return add_noise(
            rng.choice([str(value), f"0{value}"]),
            "2.0",
            "2.7",
            "each",
            "4000000000",
            "-1",
        )

    def make_payer() -> str | None:
        return add_noise(
            rng.choice(["Medicaid", "Medicaid", "Commercial", "Medicare Supplement"]),
            "medicaid",
            "Other",
        )

    def make_text() -> str | None:
        return add_noise(
            rng.choice(
                ["plain", 'a, "b"', "back\\slash", "two\nlines", "#é 甲", "nan", "null"]
            )
        )

    def make_lineage() -> dict:
        lineage = load(rng.choice([1, 2, 3, 4, 7, 11, 13]))
        return (
            lineage
            if rng.random() < 0.9
            else {**lineage, "run_id": f" {lineage['run_id']}/Ü=%"}
        )

    def make_headers() -> Iterable[dict]:
        versions = {}
        for i in range(claims * 3 // 2):
            claim_id = rng.choice(["{}", "{}", " {}", "{} "]).format(
                make_skewed_key("C", claims) if i % 50 else ""
            )
            start, lineage = make_date(), make_lineage()
            versions[claim_id, lineage["ingestion_timestamp"]] = {
                "claim_id": claim_id,
                "member_id": add_noise(make_skewed_key("M", 150)),
                "claim_type": add_noise(rng.choice("IIP"), "rx", "Pharmacy", "i"),
                "payer_type": make_payer(),
                "service_from_date": make_raw_date(start),
                "service_to_date": make_raw_date(make_date(start - timedelta(1), 12)),
                "place_of_service_code": add_noise(
                    rng.choice(["21", "21", "11", "02"]),
                    "2",
                    "86-92",
                    "pos 11",
                    "OTHER",
                ),
                "billing_npi": (
                    add_noise(f"0{rng.randrange(20, 2000)}")
                    if rng.random() < 0.1
                    else None
                ),
                "rendering_npi": add_noise(make_skewed_key("0", 40)),
                "provider_specialty": add_noise(rng.choice(["Cardiology", "Lab"])),
                "taxonomies_id": make_text(),
                "year": make_raw_int(start.year),
                **lineage,
            }
        return versions.values()

    def make_claim_line() -> dict:
        date_format = rng.choice(["%Y-%m-%d", "%m/%d/%Y", "%d-%m-%Y", "%d/%m/%Y"])
        return {
            "claim_id": add_noise(make_skewed_key("C", claims + 20)),
            "service_line_number": make_raw_int(rng.randrange(1, 5)),
            "procedure_code": add_noise(make_skewed_key("P", 14), "p1", "è" * 300),
            "units": make_raw_int(rng.randrange(4)),
            "revenue_code": add_noise(make_skewed_key("0", 6), "x1"),
            **{
                name: make_amount()
                for name in ("line_charge", "line_allowed", "line_paid")
            },
            "paid_date": add_noise(
                make_date().strftime(date_format),
                "3/4/2025",
                "13/4/2025",
                "31/02/2025",
                "pending",
            ),
            **make_lineage(),
        }

    def make_diagnosis() -> dict:
        code = add_noise(make_skewed_key("D0.", 16), "d0.1", "D01")
        seq = make_raw_int(rng.randrange(1, 4))
        claim_id = add_noise(make_skewed_key("C", claims + 20))
        return {
            "claim_id": claim_id,
            "diagnosis_seq": seq,
            "diagnosis_code": code,
            **make_lineage(),
        }

    def make_member() -> dict:
        start = rng.choice(
            [make_date(), date(2024, 1, 31), date(2024, 2, 29), date(2026, 2, 1)]
        )
        return {
            "member_id": add_noise(make_skewed_key("M", 130)),
            "gender": add_noise(rng.choice("FMU"), "f"),
            "birth_date": make_raw_date(make_date(date(1930, 1, 1), 36_000)),
            "state": add_noise("QA"),
            "zip3": add_noise("007"),
            "payer_type": make_payer(),
            "eligibility_start_date": make_raw_date(start),
            "eligibility_end_date": make_raw_date(
                rng.choice(
                    [make_date(start - timedelta(30), 200)] * 9 + [date(9999, 12, 31)]
                )
            ),
            "enroll_year": make_raw_int(start.year),
            **make_lineage(),
        }

    def make_provider() -> dict:
        npis = {
            "rendering_npi": add_noise(make_skewed_key("0", 35)),
            "billing_npi": add_noise(f"0{rng.randrange(90)}"),
        }
        return {
            **npis,
            "provider_name": make_text(),
            "provider_specialty": make_text(),
            "taxonomies": make_text(),
            **make_lineage(),
        }

    def make_reference_rows(table_name: str, codes: list[str]) -> list[dict]:
        code_col, *text_cols = COLUMNS[table_name]
        return [
            {code_col: add_noise(code), **{column: make_text() for column in text_cols}}
            for code in codes * 2
        ] + [{}]

    def make_run_log_entry(number: int) -> dict:
        end_time = datetime(2025, 3, 9, 2) + timedelta(minutes=rng.randrange(40))
        failed = rng.random() < 0.3
        return {
            "run_id": f"r{number}",
            "job_name": rng.choice(["north", "North", "south"]),
            "layer": rng.choice(["bronze", "bronze", "silver"]),
            "source": "files",
            "target": rng.choice("abcdefghij"),
            "status": "FAILED" if failed else "SUCCESS",
            "start_time": end_time - timedelta(seconds=5),
            "end_time": end_time,
            "duration_seconds": rng.random(),
            **{
                name: rng.choice([None, rng.randrange(99)])
                for name in ("rows_read", "rows_written", "rows_rejected")
            },
            "error_message": make_text() if failed else None,
        }

    def add_duplicates(rows: Iterable[dict]) -> list[dict]:
        rows = list(rows)
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 10), len(rows) + len(rows) // 10
        )

    icd10_lines = [
        "D0.1    listed",
        "D0.99   new",
        " D0.2   shifted",
        "        no code",
        "D0.1",
        "",
        None,
        "É1234567890",
    ]
    return {
        "members": add_duplicates(make_member() for _ in range(claims // 2)),
        "providers": add_duplicates(make_provider() for _ in range(50)),
        "claims_header": add_duplicates(make_headers()),
        "claims_diagnosis": add_duplicates(make_diagnosis() for _ in range(claims * 4)),
        "claims_lines": add_duplicates(make_claim_line() for _ in range(claims * 4))
        + [load(2)],
        "ref_icd10_diagnosis": make_reference_rows(
            "ref_icd10_diagnosis", [f"D0.{i}" for i in range(14)]
        ),
        "ref_hcpcs": make_reference_rows(
            "ref_hcpcs", [f"P{i}" for i in range(11)] + ["p12"]
        ),
        "ref_revenue_codes": make_reference_rows(
            "ref_revenue_codes", ["00", "01", "02", "x1"]
        ),
        "ref_place_of_service": make_reference_rows(
            "ref_place_of_service", ["21", "11", "86-92"]
        ),
        "icd10_code_file": [{"raw_line": raw_line} for raw_line in icd10_lines],
        "run_log": [make_run_log_entry(i) for i in range(200)],
    }
