"""Readers for zone CSV files. Each line has an ID and three labels, optionally double-quoted."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.errors import RefusedFileError
from meterhouse.schemas import ZONES
from meterhouse.sources.csv_files import MAX_MALFORMED_LINES, CsvFileSet

LABEL_WIDTH = 100

_LABEL_PATTERN = rf'("(?:[^"]|""){{0,{LABEL_WIDTH}}}+"|(?!")[^,]{{0,{LABEL_WIDTH}}}+)'
_ZONE_LINE_PATTERN = (
    rf'^("[^"]*+"|[^",]*+),{_LABEL_PATTERN},{_LABEL_PATTERN},{_LABEL_PATTERN}\z'
)


def read_zone_files(
    spark: SparkSession, files: Mapping[str, str], max_errors: int = MAX_MALFORMED_LINES
) -> tuple[DataFrame, dict[str, str]]:
    """Return the zones from accepted files with their ``source_file``, and the reason for each rejected file.

    A file is rejected if it has more than ``max_errors`` malformed lines or a duplicate ID among its valid lines.
    """
    csv_files = CsvFileSet(spark, files, lambda line: _parse_zone_id(line).isNotNull())
    key, *labels = ZONES.columns
    line = F.col("line")
    fields = [
        _extract_field(line, position).alias(label)
        for position, label in enumerate(labels, start=2)
    ]
    zones_df = csv_files.sound_lines().select(
        "source_file", _parse_zone_id(line).alias(key), *fields
    )

    duplicate_counts_df = zones_df.groupBy("source_file").agg(
        (F.count("*") - F.count_distinct(key)).alias("repeats")
    )
    rejections = {
        name: f"repeats a zone id in {count} lines"
        for name, count in duplicate_counts_df.filter("repeats > 0").collect()
    }
    for name, count in csv_files.malformed_lines().items():
        if count > max_errors:
            rejections[name] = (
                f"has {count} malformed lines; at most {max_errors} are allowed"
            )
    return zones_df.filter(~F.col("source_file").isin(list(rejections))), rejections


def read_zones_csv(
    spark: SparkSession, path: str, max_errors: int = MAX_MALFORMED_LINES
) -> DataFrame:
    """Read a single zone file, raising ``RefusedFileError`` if it fails validation."""
    zones_df, rejections = read_zone_files(spark, {path: path}, max_errors)
    if rejections:
        raise RefusedFileError(f"{path} {rejections[path]}")
    return zones_df.drop("source_file")


def _parse_zone_id(line: Column) -> Column:
    return _extract_field(line, 1).try_cast("bigint")


def _extract_field(line: Column, position: int) -> Column:
    """Extract and unquote one field. Return null if it is empty or the line is malformed."""
    raw_value = F.regexp_extract(line, _ZONE_LINE_PATTERN, position)
    unquoted = F.replace(
        F.substring(raw_value, 2, F.length(raw_value) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(raw_value.startswith('"'), unquoted).otherwise(raw_value), F.lit("")
    )
