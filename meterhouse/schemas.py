"""Warehouse table definitions: layers, schemas and partitioning."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from meterhouse.functions.keys import key_month, pickup_month

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
MILES = DecimalType(8, 2)
MONEY = DecimalType(10, 2)
SUMMARY_TOTAL = DecimalType(15, 2)

DEFAULT_YEAR = 2025
LAYERS = ("stage", "silver", "gold", "control")

# The statuses of a load attempt.
RUNNING, SUCCESS, FAILED = LOAD_STATUSES = ("RUNNING", "SUCCESS", "FAILED")

# The charges that make up a trip's total, in the fact table's column order.
CHARGE_COLUMNS = (
    "fare_amount",
    "tip_amount",
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# Trip file fields in file order, each mapped to its cleaned column name and type.
TRIP_FIELDS = {
    "vendorid": ("vendor_id", INT),
    "tpep_pickup_datetime": ("pickup_datetime", TIMESTAMP_NTZ),
    "tpep_dropoff_datetime": ("dropoff_datetime", TIMESTAMP_NTZ),
    "passenger_count": ("passenger_count", INT),
    "trip_distance": ("trip_distance", MILES),
    "ratecodeid": ("rate_code_id", INT),
    "store_and_fwd_flag": ("store_and_fwd_flag", TEXT),
    "pulocationid": ("pickup_location_id", INT),
    "dolocationid": ("dropoff_location_id", INT),
    "payment_type": ("payment_type", INT),
    "fare_amount": ("fare_amount", MONEY),
    "extra": ("extra", MONEY),
    "mta_tax": ("mta_tax", MONEY),
    "tip_amount": ("tip_amount", MONEY),
    "tolls_amount": ("tolls_amount", MONEY),
    "improvement_surcharge": ("improvement_surcharge", MONEY),
    "total_amount": ("total_amount", MONEY),
    "congestion_surcharge": ("congestion_surcharge", MONEY),
    "airport_fee": ("airport_fee", MONEY),
    "cbd_congestion_fee": ("cbd_congestion_fee", MONEY),
}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's location and schema.

    ``bookkeeping`` holds metadata columns that are stored but are not part of the business schema. ``partitions``
    holds derived partition columns that exist only as directory names. ``exported_as`` is the table's name in a
    snapshot folder, if different from its name in the warehouse.
    """

    layer: str
    name: str
    columns: Mapping[str, DataType]
    bookkeeping: Mapping[str, DataType] = field(default_factory=dict)
    partitions: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    exported_as: str | None = None

    @property
    def schema(self) -> StructType:
        stored_columns = {**self.bookkeeping, **self.columns}
        return StructType(
            [StructField(name, data_type) for name, data_type in stored_columns.items()]
        )

    @property
    def snapshot_name(self) -> str:
        return self.exported_as or self.name

    @property
    def key(self) -> str:
        """The id column of a dimension, the fact table or the load log."""
        return next(iter(self.columns))


STAGE = TableSpec(
    "stage",
    "yellow_tripdata",
    dict.fromkeys(TRIP_FIELDS, TEXT),
    bookkeeping={"source_file": TEXT},
    exported_as="trip_stage",
)

SILVER = TableSpec(
    "silver",
    "yellow_tripdata_clean",
    {**dict(TRIP_FIELDS.values()), "trip_key": TEXT},
    bookkeeping={"source_file": TEXT},
)

MINUTES = TableSpec(
    "gold",
    "dim_datetime",
    {
        "datetime_id": BIGINT,
        "full_datetime": TIMESTAMP_NTZ,
        "cal_date": DateType(),
        "cal_year": INT,
        "cal_quarter": INT,
        "cal_month": INT,
        "cal_day": INT,
        "cal_hour": INT,
        "cal_minute": INT,
        "day_of_week": INT,
        "is_weekend": BOOLEAN,
    },
)

ZONES = TableSpec(
    "gold",
    "dim_location",
    {"location_id": BIGINT, "borough": TEXT, "zone_name": TEXT, "service_zone": TEXT},
)

PAYMENT_TYPES = TableSpec(
    "gold", "dim_payment_type", {"payment_type_id": BIGINT, "payment_type_name": TEXT}
)

RATE_CODES = TableSpec(
    "gold", "dim_rate_code", {"rate_code_id": BIGINT, "rate_code_name": TEXT}
)

FACTS = TableSpec(
    "gold",
    "fact_trip",
    {
        "trip_id": BIGINT,
        "trip_key": TEXT,
        "pickup_datetime_id": BIGINT,
        "dropoff_datetime_id": BIGINT,
        "pickup_location_id": BIGINT,
        "dropoff_location_id": BIGINT,
        "payment_type_id": BIGINT,
        "rate_code_id": BIGINT,
        "vendor_id": BIGINT,
        "passenger_count": INT,
        "trip_distance": MILES,
        **dict.fromkeys(CHARGE_COLUMNS, MONEY),
        "total_amount": MONEY,
    },
    # The id of the audited load that wrote the row; null for rows written any other way.
    bookkeeping={"load_id": BIGINT},
    partitions={"pickup_month": pickup_month, "key_month": key_month},
)

SUMMARY = TableSpec(
    "gold",
    "fact_trip_summary",
    {
        "year": INT,
        "quarter": INT,
        "month": INT,
        "pickup_borough": TEXT,
        "dropoff_borough": TEXT,
        "payment_type": TEXT,
        "total_trips": BIGINT,
        "total_revenue": SUMMARY_TOTAL,
        "total_tip": SUMMARY_TOTAL,
        "total_distance": SUMMARY_TOTAL,
    },
)

LOAD_LOG = TableSpec(
    "control",
    "etl_loads",
    {
        "load_id": BIGINT,
        "load_year": INT,
        "load_month": INT,
        "load_status": TEXT,
        "rows_loaded": BIGINT,
        "load_date": TIMESTAMP_NTZ,
        "source_file_name": TEXT,
        "error_message": TEXT,
    },
    exported_as="load_events",
)

WAREHOUSE_TABLES = (
    STAGE,
    SILVER,
    MINUTES,
    ZONES,
    PAYMENT_TYPES,
    RATE_CODES,
    FACTS,
    SUMMARY,
    LOAD_LOG,
)

# Externally sourced dimensions. The datetime dimension is derived from the trips instead.
LOOKUP_TABLES = (ZONES, PAYMENT_TYPES, RATE_CODES)
STAR_TABLES = (FACTS, MINUTES, *LOOKUP_TABLES)

# Source files captured as tables, with one row per line.
TRIP_FILE_LINES = TableSpec(
    "stage",
    "trip_file_lines",
    {"line_id": BIGINT, "source_file": TEXT, "line_text": TEXT},
)
ZONE_FILE_LINES = TableSpec(
    "stage", "zone_file_lines", {"line_id": BIGINT, "line_text": TEXT}
)
ZONE_EDITION_LINES = TableSpec(
    "stage",
    "zone_edition_lines",
    {"line_id": BIGINT, "edition_date": DateType(), "line_text": TEXT},
)
