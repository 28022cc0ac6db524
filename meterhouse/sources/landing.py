"""Reconstruct CSV files from source data captured as one row per line.

Each file becomes a folder of part files that each start with the header (the line with the lowest id). This
matches Spark's own CSV output layout and lets many tasks write one large file in parallel.
"""

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.joins import measure
from meterhouse.sources.filesystem import FileSystem

LINES_PER_PART = 1_000_000


def land_file(lines: DataFrame, path: str, lines_per_part: int = LINES_PER_PART) -> str:
    """Write one file's ``line_id`` and ``line_text`` rows to a new path and return it. Empty input writes nothing."""
    layout = lines.agg(*_file_layout_aggregates(lines_per_part)).first()
    if layout.parts:
        _write_parts(
            lines.withColumns(
                {name: F.lit(value) for name, value in layout.asDict().items()}
            ),
            path,
        )
    return path


def land_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> dict[str, str]:
    """Write the lines of every ``source_file`` into a new folder in one job, and return each file's path."""
    file_stats = lines.groupBy("source_file").agg(
        *_file_layout_aggregates(lines_per_part)
    )
    layouts = measure(file_stats.withColumn("file", F.md5("source_file")))
    _write_parts(lines.join(layouts.side(), "source_file"), folder, "file")
    return {
        name: f"{folder}/file={digest}"
        for name, digest in layouts.rows.select("source_file", "file").collect()
    }


def move_to_inbox(
    spark: SparkSession, landed_files: Mapping[str, str], inbox: str
) -> None:
    """Move files written by :func:`land_files` into ``inbox``, for jobs that discover files by name.

    Path-unsafe characters are percent-encoded, as is a leading ``.`` or ``_``, which would hide the file from Spark.
    """
    fs = FileSystem(spark, inbox)
    fs.make_folder(inbox)
    for name, path in landed_files.items():
        encoded = quote(name, safe="")
        fs.move(
            path,
            (
                f"{inbox}/%{ord(encoded[0]):X}{encoded[1:]}"
                if encoded[0] in "._"
                else f"{inbox}/{encoded}"
            ),
        )


def _file_layout_aggregates(lines_per_part: int) -> list[Column]:
    return [
        F.min("line_id").alias("header_id"),
        F.ceil(F.count("*") / lines_per_part).alias("parts"),
    ]


def _write_parts(lines: DataFrame, path: str, *partition_cols: str) -> None:
    """Write part files. None of ``partition_cols`` may be constant, or Spark drops the sort that puts headers first."""
    is_header = F.col("line_id") == F.col("header_id")
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    assigned_part = F.array(F.pmod(F.xxhash64("line_id"), "parts"))
    # CSV readers skip a blank header and would treat the first data row as the header instead.
    is_blank_header = is_header & F.col("line_text").rlike(r"^[\x00-\x20\x{FEFF}]*\z")
    (
        lines.select(
            *partition_cols,
            F.explode(F.when(is_header, all_parts).otherwise(assigned_part)).alias(
                "part"
            ),
            "line_id",
            F.when(is_blank_header, "header")
            .otherwise(F.col("line_text"))
            .alias("value"),
        )
        .repartition(*partition_cols, "part")
        .sortWithinPartitions(*partition_cols, "part", "line_id")
        .drop("line_id")
        .write.partitionBy(*partition_cols, "part")
        .option("maxRecordsPerFile", 0)
        .text(path)
    )
