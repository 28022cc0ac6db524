"""Builders for small test tables. All locations, codes and trips are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse import Snapshot
from meterhouse.schemas import (
    CHARGE_COLUMNS,
    FACTS,
    PAYMENT_TYPES,
    RATE_CODES,
    STAGE,
    TRIP_FIELDS,
    ZONES,
    TableSpec,
)

HEADER = ",".join(TRIP_FIELDS)
BASE_LINE = "1,2025-01-06 08:00:10,2025-01-06 08:15:50,1.0,2.50,1.0,N,1,2,1,10.00,0.50,0.50,2.00,0.00,1.00,17.25,2.50,0.00,0.75"

LOOKUPS = {
    ZONES: [
        (1, "North", "Mill Lane", "Central"),
        (2, "North", "Old Quay", "Central"),
        (3, "South", "Airfield", "Airport"),
    ],
    PAYMENT_TYPES: [(1, "Credit card"), (2, "Cash"), (3, "Voucher"), (4, "Other")],
    RATE_CODES: [(code, f"Rate {code}") for code in range(1, 7)],
}


def to_csv_line(row: dict) -> str:
    return ",".join(row[field] or "" for field in TRIP_FIELDS)


def make_fact(trip_id: int, **overrides) -> dict:
    """Build a fact row from default values and the given column overrides."""
    row = {
        "load_id": None,
        "trip_id": trip_id,
        "trip_key": f"key {trip_id}",
        "pickup_datetime_id": 202501060800,
        "dropoff_datetime_id": 202501060815,
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        "payment_type_id": 1,
        "rate_code_id": 1,
        "vendor_id": 1,
        "passenger_count": 1,
        "trip_distance": Decimal("2.50"),
        **dict.fromkeys(CHARGE_COLUMNS, Decimal(0)),
        "fare_amount": Decimal(10),
        "total_amount": Decimal(10),
    }
    assert overrides.keys() <= row.keys()
    return row | overrides


def minute_id(moment: datetime) -> int:
    return int(f"{moment:%Y%m%d%H%M}")


def minute_row(moment: datetime) -> tuple:
    weekday = moment.isoweekday() % 7 + 1
    date_parts = (
        moment.year,
        (moment.month + 2) // 3,
        moment.month,
        moment.day,
        moment.hour,
        moment.minute,
    )
    return (
        minute_id(moment),
        moment,
        moment.date(),
        *date_parts,
        weekday,
        weekday in (1, 7),
    )


def create_df(
    spark: SparkSession, schema: TableSpec | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using a table spec or a DDL string as the schema."""
    struct = (
        schema.schema if isinstance(schema, TableSpec) else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def create_stage_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, STAGE, rows)


def write_table(path: Path, spec: TableSpec, rows: Iterable) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    table = _to_arrow_table(spec.schema, rows)
    # Externally produced facts have no load_id column.
    pq.write_table(table.select(list(FACTS.columns)) if spec is FACTS else table, path)


def write_snapshot(
    spark: SparkSession, folder: Path, tables: Mapping[TableSpec, Iterable]
) -> Snapshot:
    snapshot = Snapshot(spark, str(folder))
    for spec, rows in tables.items():
        write_table(Path(snapshot.path(spec)), spec, rows)
    return snapshot


def write_lines(path: Path, lines: Iterable[str], line_ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order, nulls last."""
    return sorted(
        (row[name] for row in df.collect()), key=lambda value: (value is None, value)
    )


def _to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
