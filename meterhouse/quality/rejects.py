"""Report where and why source lines and rows are dropped before reaching the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.measures import (
    first_matching_label,
    explode_records,
    decimal_sum,
)
from meterhouse.functions.parsing import remove_suffix
from meterhouse.operators.cleaning import (
    REJECT_REASONS,
    reject_reason,
    get_rejected_trips,
    parse_trips,
    typed,
)
from meterhouse.operators.dedup import HASHED_KEY, dedup_trips, with_key_hash
from meterhouse.operators.joins import materialize_join_side
from meterhouse.operators.star import (
    CODE_ROLES,
    DROPOFF_ZONE,
    PAYMENT,
    PICKUP_ZONE,
    RATE,
    Star,
)
from meterhouse.schemas import CHARGE_COLUMNS, STAGE, TEXT, TRIP_FIELDS, TableSpec
from meterhouse.sources.csv_files import MAX_MALFORMED_LINES
from meterhouse.sources.trip_files import LINE_FAULTS, line_fault
from meterhouse.sources.warehouse import Warehouse

QUARANTINE = TableSpec(
    "stage", "quarantine", {**STAGE.bookkeeping, **STAGE.columns, "reject_reason": TEXT}
)


def trip_file_report(
    lines: DataFrame, max_errors: int = MAX_MALFORMED_LINES
) -> DataFrame:
    """Count each file's data lines and malformed lines by error type, and flag whether a load would accept it."""
    headers = lines.groupBy("source_file").agg(F.min("line_id").alias("header_id"))
    line = remove_suffix(F.col("line_text"), "\r")
    is_data = (F.col("line_id") != F.col("header_id")) & (line != "")
    return (
        lines.join(materialize_join_side(headers), "source_file")
        .select(
            "source_file",
            "line_id",
            is_data.alias("is_data"),
            F.when(is_data, line_fault(line)).alias("fault"),
        )
        .groupBy("source_file")
        .agg(
            F.count_if("is_data").alias("data_lines"),
            *[
                F.count_if(F.col("fault") == fault).alias(f"{fault}_lines")
                for fault in LINE_FAULTS
            ],
            F.min(F.when(F.col("fault").isNotNull(), F.col("line_id"))).alias(
                "first_bad_line_id"
            ),
            (F.count("fault") <= max_errors).alias("accepted"),
        )
    )


def quarantine_rejects(warehouse: Warehouse, staged: DataFrame, year: int) -> DataFrame:
    """Quarantine and return the rows that cleaning drops, replacing any earlier rejects from the staged files."""
    table = warehouse.table(QUARANTINE)
    rejects = table.draft(get_rejected_trips(staged, year))
    if table.was_written:
        staged_files = materialize_join_side(staged.select("source_file").distinct())
        table.replace(
            table.read()
            .join(staged_files, "source_file", "left_anti")
            .unionByName(rejects.rows)
        )
    else:
        table.replace(rejects)
    return rejects.rows


def compute_load_funnel(staged: DataFrame, star: Star, year: int) -> DataFrame:
    """Count the rows dropped at each load step, evaluating each file independently against the stored tables."""
    reason = F.col("reject_reason")
    # Null the key of rejected rows so they collapse to one row per file and reason before the shuffle.
    trips = parse_trips(staged.withColumn("reject_reason", reject_reason(year)))
    trips = trips.withColumn("trip_key", F.when(reason.isNull(), F.col("trip_key")))
    deduped_trips = dedup_trips(
        trips.drop(*CHARGE_COLUMNS), within=["source_file", "reject_reason"]
    )
    stored_keys = (
        with_key_hash(star.facts)
        .groupBy(*HASHED_KEY)
        .agg(F.lit(True).alias("is_stored"))
    )

    outcomes = {
        "unknown_zone": ~(PICKUP_ZONE.found & DROPOFF_ZONE.found),
        "unknown_payment": ~PAYMENT.found,
        "unknown_rate": ~RATE.found,
        "already_stored": F.col("is_stored"),
        "new_facts": F.lit(True),
    }
    row_count = F.col("copies")
    return (
        star.probe(
            deduped_trips.withColumnRenamed("payment_type", PAYMENT.column), *CODE_ROLES
        )
        .join(stored_keys, HASHED_KEY, "left")
        .withColumn("fate", F.coalesce(reason, first_matching_label(outcomes)))
        .groupBy("source_file")
        .agg(
            F.sum(row_count).alias("staged"),
            *[
                F.sum(F.when(reason == name, row_count).otherwise(0)).alias(name)
                for name in REJECT_REASONS
            ],
            F.sum(F.when(reason.isNull(), row_count - 1).otherwise(0)).alias(
                "duplicate"
            ),
            *[F.count_if(F.col("fate") == name).alias(name) for name in outcomes],
        )
    )


def field_parse_profile(staged: DataFrame) -> DataFrame:
    """Count missing, unparseable and parsed values per file and typed field, with the most frequent invalid value."""
    fields = [
        field for field, (_, data_type) in TRIP_FIELDS.items() if data_type != TEXT
    ]
    failure_structs = [
        F.when(
            typed(field).isNull(),
            F.struct(
                F.lit(field).alias("field_name"),
                F.when(F.trim(field) != "", F.col(field)).alias("junk"),
            ),
        )
        for field in fields
    ]
    is_unparseable = F.col("junk").isNotNull()
    count = F.col("count")
    failures = (
        staged.select("source_file", F.inline(F.array(*failure_structs)))
        .filter(F.col("field_name").isNotNull())
        .groupBy("source_file", "field_name", "junk")
        .count()
        .groupBy("source_file", "field_name")
        .agg(
            F.sum(F.when(~is_unparseable, count)).alias("missing_rows"),
            F.sum(F.when(is_unparseable, count)).alias("unreadable_rows"),
            F.min(F.when(is_unparseable, F.struct(-count, "junk")))["junk"].alias(
                "top_unreadable"
            ),
        )
    )
    return (
        staged.groupBy("source_file")
        .count()
        .withColumn("field_name", F.explode(F.lit(fields)))
        .join(failures, ["source_file", "field_name"], "left")
        .fillna(0, ["missing_rows", "unreadable_rows"])
        .withColumn(
            "parsed_rows", count - F.col("missing_rows") - F.col("unreadable_rows")
        )
        .select(
            "source_file",
            "field_name",
            "missing_rows",
            "unreadable_rows",
            "parsed_rows",
            "top_unreadable",
        )
    )


def find_unknown_codes(cleaned_trips: DataFrame, star: Star) -> DataFrame:
    """Return the dropped trip count and lost revenue for each zone or code that is null or not in its dimension."""
    deduped_trips = dedup_trips(cleaned_trips.drop(*CHARGE_COLUMNS)).withColumn(
        PAYMENT.column, F.col("payment_type")
    )
    checks = [
        {
            "column_name": F.lit("payment_type" if role is PAYMENT else role.column),
            "code_value": F.col(role.column),
            "is_known": role.found,
        }
        for role in CODE_ROLES
    ]
    return (
        star.probe(deduped_trips, *CODE_ROLES)
        .select("total_amount", "pickup_datetime", explode_records(*checks))
        .filter(~F.col("is_known"))
        .groupBy("column_name", "code_value")
        .agg(
            F.count("*").alias("trips"),
            decimal_sum("total_amount").alias("lost_revenue"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
