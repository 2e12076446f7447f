"""Builders for small input tables. All loans, companies and values are synthetic test data."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loanrisk.schemas import (
    EVENT_FIELDS,
    LOAN_FILE_LAYOUT,
    LOAN_FILE_WIDTH,
    TABLE_SCHEMAS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

BASE_LOAN = {
    "loan_id": "000000000001",
    "monthly_reporting_period": "012025",
    "channel": "R",
    "seller_name": "First Seller",
    "servicer_name": "First Servicer",
    "current_interest_rate": 6.0,
    "original_interest_rate": 6.0,
    "original_upb": 300_000.0,
    "current_actual_upb": 200_000.0,
    "original_loan_term": 360,
    "origination_date": "012023",
    "first_payment_date": "032023",
    "loan_age": 23,
    "remaining_months_to_maturity": 337,
    "maturity_date": "022053",
    "original_ltv": 80.0,
    "original_cltv": 80.0,
    "number_of_borrowers": 2,
    "dti": 30.0,
    "borrower_credit_score": 740,
    "first_time_homebuyer_flag": "N",
    "loan_purpose": "P",
    "property_type": "SF",
    "occupancy_status": "P",
    "property_state": "OH",
    "current_loan_delinquency": 0,
}
BASE_BANDS = {
    "credit_score_band": "Very Good",
    "ltv_band": "61-80",
    "dti_band": "21-35",
    "loan_age_band": "13-36 months",
    "upb_band": "100K-249K",
}


def make_record(record_id: int, loan_id, period, delinquency=0, **overrides) -> dict:
    """Build a loan-month record for the panel."""
    return {
        "record_id": record_id,
        "delivered_on": date(2026, 1, 25),
        **BASE_LOAN,
        "loan_id": loan_id,
        "monthly_reporting_period": period,
        "current_loan_delinquency": delinquency,
        **overrides,
    }


def make_loan_history(
    loan_id: str, statuses: list, first_record_id: int = 1, **overrides
) -> list[dict]:
    """Build a loan's monthly records starting in January 2025. A status of '-' skips that month."""
    return [
        make_record(
            first_record_id + i,
            loan_id,
            f"{i % 12 + 1:02d}{2025 + i // 12}",
            status,
            **overrides,
        )
        for i, status in enumerate(statuses)
        if status != "-"
    ]


def make_loan_line(**overrides) -> str:
    """Build a pipe-delimited line of a raw loan file."""
    fields = [""] * LOAN_FILE_WIDTH
    for position, name, _ in LOAN_FILE_LAYOUT:
        value = {**BASE_LOAN, **overrides}[name]
        fields[position] = "" if value is None else str(value)
    return "|".join(fields)


def make_line_rows(
    lines: list[str], file_name: str = "delivery.csv", first_id: int = 1
) -> list[dict]:
    """Convert raw lines to landing table rows."""
    return [
        {"line_id": line_id, "file_name": file_name, "line_text": line}
        for line_id, line in enumerate(lines, first_id)
    ]


def make_event(loan_id, event_time, **overrides) -> dict:
    """Build a new-loan event with all 25 fields."""
    values = {
        **BASE_LOAN,
        **BASE_BANDS,
        "loan_id": loan_id,
        "event_time": event_time,
        **overrides,
    }
    return {name: values[name] for name in EVENT_FIELDS}


def make_event_line(loan_id, event_time, **overrides) -> str:
    """Build a new-loan event serialized as a JSON line."""
    return json.dumps(make_event(loan_id, event_time, **overrides))


def make_arrival(
    arrival_id: int, loan_id, event_time, received_at: str | None = None, **overrides
) -> dict:
    """Build a row of the arrivals table. `received_at` defaults to the event time."""
    arrival_time = datetime.fromisoformat(received_at or event_time)
    return {
        "arrival_id": arrival_id,
        "received_at": arrival_time,
        **make_event(loan_id, event_time, **overrides),
    }


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples, using the named input table's schema."""
    column_types = dict(
        column.split() for column in TABLE_SCHEMAS[table_name].split(", ")
    )
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    """Build a DataFrame from rows, using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def append_input_file(input_dir: Path, table_name: str, rows: list) -> None:
    """Append rows to an input table as a single new Parquet file."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_inputs(input_dir: Path, **tables: list) -> Path:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_input_file(input_dir, table_name, tables.get(table_name, []))
    return input_dir
