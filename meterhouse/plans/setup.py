"""Create a warehouse and populate its externally sourced dimensions."""

from functools import lru_cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import WarehouseError
from meterhouse.operators.constraints import find_key_violations, require_no_violations
from meterhouse.operators.star import Star
from meterhouse.schemas import (
    LOOKUP_TABLES,
    PAYMENT_TYPES,
    RATE_CODES,
    WAREHOUSE_TABLES,
    ZONES,
    TableSpec,
)
from meterhouse.sources.table import StoredTable
from meterhouse.sources.warehouse import Warehouse
from meterhouse.sources.zone_file import read_zones_csv

# Dimensions up to this size have their ids inlined into a load's query plans. Larger dimensions are joined.
MAX_COLLECTED_IDS = 2_000


def initialize_warehouse(
    warehouse: Warehouse,
    payment_types: DataFrame,
    rate_codes: DataFrame,
    reset: bool = False,
) -> None:
    """Create missing layers and tables and seed both code dimensions. Stored trips are kept unless ``reset`` is set."""
    warehouse.create_layers()
    warehouse.create_tables(reset)
    replace_dimension(warehouse, PAYMENT_TYPES, payment_types)
    replace_dimension(warehouse, RATE_CODES, rate_codes)


def replace_dimension(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame
) -> DataFrame:
    """Overwrite a dimension, raising before the write if the new rows have null or duplicate keys."""
    require_no_violations(
        find_key_violations(df, spec.key), f"the rows for {spec.name}"
    )
    return warehouse.table(spec).replace(df)


def load_zones(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the zone dimension from a zone file. A rejected file raises and leaves the dimension unchanged."""
    return warehouse.table(ZONES).replace(read_zones_csv(warehouse.spark, path))


def require_lookups(warehouse: Warehouse) -> None:
    """Raise if a lookup table was never populated, because a load would then silently drop every trip."""
    missing = [
        spec.name for spec in LOOKUP_TABLES if not warehouse.table(spec).was_written
    ]
    if missing:
        raise WarehouseError(f"fill {', '.join(missing)} before loading trips")


def build_star_for_loading(warehouse: Warehouse) -> Star:
    """Build the star schema with small dimensions' ids cached across loads, to avoid rereading them in each join."""
    tables = map(warehouse.table, LOOKUP_TABLES)
    return Star(
        warehouse,
        {
            table.spec: _collect_dimension_ids(table, tuple(table.bookmark()))
            for table in tables
        },
    )


@lru_cache(maxsize=4 * len(LOOKUP_TABLES))
def _collect_dimension_ids(table: StoredTable, version: tuple) -> list[int]:
    """Collect a dimension's ids, cached per version. Return an empty list if the count exceeds ``MAX_COLLECTED_IDS``."""
    ids = table.read().select(table.spec.key).dropna().take(MAX_COLLECTED_IDS + 1)
    return [value for (value,) in ids] if len(ids) <= MAX_COLLECTED_IDS else []


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the business column count and row count for each of the nine tables."""
    table_stats = []
    for spec in WAREHOUSE_TABLES:
        df = warehouse.read(spec).drop(*spec.bookkeeping)
        table_stats.append(
            df.agg(
                F.lit(spec.layer).alias("layer"),
                F.lit(spec.name).alias("table_name"),
                F.lit(len(df.columns)).alias("column_count"),
                F.count("*").alias("row_count"),
            )
        )
    return reduce(DataFrame.union, table_stats)
