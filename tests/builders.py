"""Builders for small test inputs. All visitors, accounts, URLs and orders are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entrylens import Settings, dated_hits
from entrylens.sources.schemas import FEED_LINE_SCHEMA, HIT_SCHEMA, REPORT_SCHEMA

DAY = date(2024, 4, 7)
RUN_DATE = DAY + timedelta(days=1)
EPOCH = datetime(1970, 1, 1)


def micros(seconds: float = 0, day: date = DAY) -> int:
    """Return the epoch timestamp in microseconds for `seconds` after 10:00 UTC on `day`."""
    return ((day - EPOCH.date()).days * 86_400 + 36_000) * 1_000_000 + round(
        seconds * 1_000_000
    )


def entry(key: str | None, value: str | int | float | None) -> dict:
    field = {str: "string_value", int: "int_value", float: "double_value"}.get(
        type(value)
    )
    return {"key": key, "value": {field: value} if field else None}


def hit(
    name: str = "page_view",
    at: float = 0,
    *,
    visitor: str | None = "v",
    session: int | str | None = 1,
    day: date = DAY,
    url: str | None = "/home",
    logged: str | None = None,
    transaction: str | None = None,
    columns: dict | None = None,
    **event_params: str | None,
) -> dict:
    """Build a nested hit record that is in scope by default. `columns` overrides top-level columns."""
    defaults = {
        "ga_session_id": session,
        "page_location": url,
        "univers_affichage": "internet",
        "sous_univers": "fibre",
    }
    return {
        "user_pseudo_id": visitor,
        "event_timestamp": micros(at, day),
        "event_date": day.strftime("%Y%m%d"),
        "event_name": name,
        "event_params": [
            entry(key, value)
            for key, value in (defaults | event_params).items()
            if value is not None
        ],
        "user_properties": [entry("user_logged", logged)] if logged else [],
        "ecommerce": (
            None
            if transaction is None
            else {"transaction_id": transaction, "purchase_revenue": 10.0}
        ),
        "received_at": EPOCH + timedelta(microseconds=micros(at + 1, day)),
    } | (columns or {})


def tracking(code: str | None = "code", at: float = 0, **kwargs) -> dict:
    return hit("debug", at, **{"is_id_tracking": "true", "id_tracking": code, **kwargs})


def purchase(at: float = 0, transaction: str | None = "T1", **kwargs) -> dict:
    return hit("purchase", at, transaction=transaction, **kwargs)


def make_session_hits(visitor: str, has_purchase: bool = False, **kwargs) -> list[dict]:
    """Build a session counted by both funnels: session start, tracking hit, page view and optional purchase."""
    kwargs["visitor"] = visitor
    hits = [
        hit("session_start", 0, **kwargs),
        tracking(at=1, **kwargs),
        hit(at=2, **kwargs),
    ]
    return hits + [purchase(3, f"T-{visitor}", **kwargs)] * has_purchase


def make_group_hits(
    sessions: int, converted: int = 1, label: str = "v", **kwargs
) -> list[dict]:
    """Build the hits for one funnel group."""
    return [
        row
        for i in range(sessions)
        for row in make_session_hits(f"{label}{i}", i < converted, **kwargs)
    ]


def report_row(day: date = DAY, tracked: bool = True, **overrides) -> dict:
    counts = dict.fromkeys(
        [field.name for field in REPORT_SCHEMA if field.name.endswith("_sessions")], 1
    )
    dimensions = {
        "entry_page": "/old",
        "univers_affichage": "mobile",
        "sous_univers": "fibre",
        "id_tracking": "old",
    }
    rates = {"progression_rate": 0.0, "conversion_rate": 0.0}
    tracked_marker = {"average_unique_pages_per_session": 1.0 if tracked else None}
    return (
        {"event_date": day} | dimensions | counts | rates | tracked_marker | overrides
    )


def payload(row: dict) -> str:
    """Serialize a nested hit as a collector's JSON payload."""
    return json.dumps(
        {
            name: value
            for name, value in row.items()
            if name != "received_at" and value is not None
        }
    )


def feed_lines(payloads: Iterable[str | None], first_line: int = 0) -> list[dict]:
    base_time = datetime(2024, 4, 8)
    return [
        dict(
            zip(
                FEED_LINE_SCHEMA.names,
                (
                    line_no,
                    f"f{line_no % 3}",
                    base_time + timedelta(seconds=line_no),
                    text,
                ),
            )
        )
        for line_no, text in enumerate(payloads, first_line)
    ]


def to_arrow_table(rows: list[dict], schema: StructType = HIT_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str = HIT_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def flat(
    spark: SparkSession, rows: list[dict], settings: Settings = Settings()
) -> DataFrame:
    return dated_hits(create_df(spark, rows), settings)


def feed(
    spark: SparkSession, payloads: Iterable[str | None], first_line: int = 0
) -> DataFrame:
    return create_df(spark, feed_lines(payloads, first_line), FEED_LINE_SCHEMA)


def write(path: Path, rows: list[dict], schema: StructType = HIT_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)
