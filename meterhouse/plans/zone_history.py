"""SCD Type 2 history of the zone dimension, so that a trip resolves to the borough its zone had on the trip date."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from meterhouse.operators.joins import broadcast_if_small
from meterhouse.operators.star import DROPOFF_MINUTE, PICKUP_MINUTE, Star
from meterhouse.schemas import ZONES, TableSpec
from meterhouse.sources.warehouse import Warehouse
from meterhouse.sources.zone_file import read_zone_files

logger = logging.getLogger(__name__)

_LABEL_COLUMNS = {
    name: data_type for name, data_type in ZONES.columns.items() if name != ZONES.key
}
_VERSION_KEY = [ZONES.key, "valid_from"]

ZONE_EDITIONS = TableSpec(
    "silver", "zone_editions", {"edition_date": DateType(), **ZONES.columns}
)
ZONE_HISTORY = TableSpec(
    "gold",
    "dim_location_history",
    {
        ZONES.key: ZONES.columns[ZONES.key],
        "valid_from": DateType(),
        "valid_to": DateType(),
        **_LABEL_COLUMNS,
    },
)


def apply_zone_editions(
    warehouse: Warehouse, paths_by_date: Mapping[date, str]
) -> DataFrame:
    """Upsert zone files, keyed by effective date, then rebuild and return the zone history.

    A rejected or empty edition is ignored; any other replaces the stored edition for the same date. Editions are
    persisted, so loading is idempotent and they can arrive in any order, together or one at a time.
    """
    zones, rejections = read_zone_files(
        warehouse.spark, {day.isoformat(): path for day, path in paths_by_date.items()}
    )
    for day, reason in rejections.items():
        logger.warning("the zone edition of %s %s", day, reason)
    accepted_editions = zones.withColumnRenamed("source_file", "edition_date")
    editions = warehouse.table(ZONE_EDITIONS).upsert(accepted_editions, "edition_date")
    return warehouse.table(ZONE_HISTORY).replace(build_zone_versions(editions))


def build_zone_versions(editions: DataFrame) -> DataFrame:
    """Collapse consecutive editions that list a zone with the same labels into one version (gaps and islands).

    ``valid_from`` is the first edition's date. ``valid_to`` (exclusive) is that of the edition after the last, or null.
    """
    edition_dates = editions.agg(F.sort_array(F.collect_set("edition_date"))).scalar()
    labels_window = Window.partitionBy(*ZONES.columns).orderBy("edition")
    return (
        editions.withColumn("dates", edition_dates)
        .withColumn("edition", F.expr("int(array_position(dates, edition_date))"))
        .select(
            *ZONES.columns,
            "edition",
            "edition_date",
            F.get("dates", "edition").alias("next_date"),
        )
        .withColumn("run", F.col("edition") - F.row_number().over(labels_window))
        .groupBy(*ZONES.columns, "run")
        .agg(
            F.min("edition_date").alias("valid_from"),
            F.max_by("next_date", "edition").alias("valid_to"),
        )
        .select(*ZONE_HISTORY.columns)
    )


def join_zones_as_of_trip_date(star: Star, history: DataFrame) -> DataFrame:
    """Add ``pickup_version`` and ``dropoff_version`` to every fact with a point-in-time join; null if unmatched."""
    trips = star.trips(optional=(PICKUP_MINUTE, DROPOFF_MINUTE))
    for role, date_col in (("pickup", "cal_date"), ("dropoff", "dropoff_date")):
        version = F.col(f"{role}_version")
        is_valid = (F.col(date_col) >= version.valid_from) & (
            version.valid_to.isNull() | (F.col(date_col) < version.valid_to)
        )
        versions = broadcast_if_small(
            history.select(F.struct("*").alias(f"{role}_version"))
        )
        trips = trips.join(
            versions,
            (F.col(f"{role}_location_id") == version[ZONES.key]) & is_valid,
            "left",
        )
    return trips


def count_trips_per_version(star: Star, history: DataFrame) -> DataFrame:
    """Return every zone version with the number of ``pickups`` and ``dropoffs`` in its validity period."""
    endpoints = join_zones_as_of_trip_date(star, history).select(
        F.posexplode(F.array("pickup_version", "dropoff_version")).alias(
            "end", "version"
        )
    )
    counts = endpoints.groupBy(
        *[F.col("version")[name].alias(name) for name in _VERSION_KEY]
    ).agg(
        F.count_if(F.col("end") == 0).alias("pickups"),
        F.count_if(F.col("end") == 1).alias("dropoffs"),
    )
    return history.join(counts, _VERSION_KEY, "left").fillna(0, ["pickups", "dropoffs"])
