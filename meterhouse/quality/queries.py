"""Entry points for the data quality checks. ``folder`` is a snapshot or, for read-only checks, a warehouse root."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators import constraints, load_log
from meterhouse.operators.cleaning import clean_trips, parse_trips
from meterhouse.operators.star import Star
from meterhouse.plans.queries import load_zone_file
from meterhouse.quality import drift, integrity, reconcile, rejects
from meterhouse.schemas import (
    DEFAULT_YEAR,
    FACTS,
    LOAD_LOG,
    STAGE,
    TRIP_FILE_LINES,
    ZONES,
)
from meterhouse.sources.snapshot import Snapshot
from meterhouse.sources.warehouse import Warehouse, open_tables


def check_unique_keys(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report the values that would violate a primary or unique key if the cleaned batch were appended as is."""
    return integrity.find_duplicate_keys(open_tables(spark, folder), year)


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in every fact column, and verify that the required columns have none."""
    facts = open_tables(spark, folder).read(FACTS).drop(*FACTS.bookkeeping)
    return constraints.check_not_null(facts, constraints.FACT_KEYS)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the foreign key values in the facts that have no matching dimension row."""
    star = Star(open_tables(spark, folder))
    return constraints.check_foreign_keys(star.facts, star)


def check_text_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Check raw fields, labels and keys against their declared widths."""
    return integrity.profile_text_widths(open_tables(spark, folder))


def check_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """List the audit entries whose status is outside the allowed set."""
    return integrity.find_invalid_statuses(open_tables(spark, folder).read(LOAD_LOG))


def check_facts_against_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the stored fact values that differ from the values encoded in the trip key."""
    return reconcile.find_key_mismatches(open_tables(spark, folder).read(FACTS))


def summary_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fact count and revenue excluded from the summary, by month and unmatched foreign key."""
    return reconcile.summary_coverage(Star(open_tables(spark, folder)))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest audit log event for each load attempt."""
    return load_log.get_latest_load_events(open_tables(spark, folder).read(LOAD_LOG))


def load_reliability_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Report each month's number of load attempts, their outcomes and the month's current status."""
    return load_log.reliability_by_month(open_tables(spark, folder).read(LOAD_LOG))


def rows_added_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the rows added by each successful load from the fact table row counts in the audit log."""
    return load_log.rows_added_per_load(open_tables(spark, folder).read(LOAD_LOG))


def overlapping_loads(spark: SparkSession, folder: str) -> DataFrame:
    """List the loads that started while another was running, violating the warehouse's single-writer rule."""
    return load_log.find_overlapping_loads(open_tables(spark, folder).read(LOAD_LOG))


def load_failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Group the failed loads by cause, and count those whose month has not been loaded since."""
    return load_log.summarize_failure_causes(open_tables(spark, folder).read(LOAD_LOG))


def trip_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each source file's malformed lines by error type, and flag the files a load would reject."""
    return rejects.trip_file_report(Snapshot(spark, folder).read(TRIP_FILE_LINES))


def quarantine_rejected_trips(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Quarantine the staged rows that cleaning drops, with their raw text and reject reason."""
    snapshot = Snapshot(spark, folder)
    return rejects.quarantine_rejects(
        Warehouse.copy_of(snapshot), snapshot.read(STAGE), year
    )


def load_funnel_by_file(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count each file's staged rows by outcome, from cleaning through lookups to the fact table."""
    star = Star(open_tables(spark, folder))
    return rejects.compute_load_funnel(star.read(STAGE), star, year)


def field_parse_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per file and field, where lenient casting turns invalid text into nulls."""
    return rejects.field_parse_profile(open_tables(spark, folder).read(STAGE))


def unknown_code_report(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report the unknown zones and codes that exclude valid trips from the facts, and the revenue lost."""
    star = Star(open_tables(spark, folder))
    return rejects.find_unknown_codes(clean_trips(star.read(STAGE), year), star)


def feed_drift_by_file(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Measure the drift in each file's distances, amounts, codes and hours relative to the previous file."""
    return drift.compute_file_drift(
        clean_trips(open_tables(spark, folder).read(STAGE), year)
    )


def low_volume_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days with under half of their weekday's baseline trips, which may indicate an incomplete delivery."""
    return drift.find_low_volume_days(Star(open_tables(spark, folder)))


def reconcile_amount_components(spark: SparkSession, folder: str) -> DataFrame:
    """List the facts whose billed total differs from the sum of their charges."""
    return reconcile.find_total_mismatches(open_tables(spark, folder).read(FACTS))


def reconcile_feed_with_facts(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Reconcile staged trips with stored facts by key, counting unchanged, changed and unmatched trips."""
    tables = open_tables(spark, folder)
    return reconcile.compare_feed_with_facts(
        clean_trips(tables.read(STAGE), year), tables.read(FACTS)
    )


def zone_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the incoming zone file with the stored zones, and count the facts each change would affect."""
    snapshot = Snapshot(spark, folder)
    return reconcile.detect_zone_changes(
        load_zone_file(spark, folder), snapshot.read(ZONES), snapshot.read(FACTS)
    )
