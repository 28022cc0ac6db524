"""CSV reading and validation shared by trip files and zone files.

A source file is either a single CSV file or a folder of part files that each have a header. Lines end in
LF or CRLF, and empty lines are ignored.
"""

from collections.abc import Callable, Collection, Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.errors import RefusedFileError
from meterhouse.functions.parsing import remove_suffix
from meterhouse.operators.joins import materialize_join_side
from meterhouse.session import materialize
from meterhouse.sources.filesystem import FileSystem

MAX_MALFORMED_LINES = 10

_URI_SCHEME_PATTERN = r"^[A-Za-z0-9]+:/*"


class CsvFileSet:
    """CSV files, given as a name-to-path mapping, read in two scans: one to validate and one to load their lines.

    ``is_valid`` is a predicate on a line's text. Only valid lines are parsed, so malformed ones cannot fail a read.
    A missing file raises ``RefusedFileError`` on construction.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Mapping[str, str],
        is_valid: Callable[[Column], Column],
    ):
        self._spark = spark
        self._is_sound = is_valid
        self._paths = {}
        for name, path in files.items():
            fs = FileSystem(spark, path)
            if not fs.exists(path):
                raise RefusedFileError(f"{path} does not exist")
            self._paths[name] = fs.absolute(path)

    def malformed_lines(self) -> dict[str, int]:
        """Return the number of malformed lines in each file."""
        counts = dict.fromkeys(self._paths, 0)
        if counts:
            for part in self._named_parts.filter("malformed > 0").collect():
                counts[part.source_file] += part.malformed
        return counts

    def sound_lines(self, rejected_files: Collection[str] = ()) -> DataFrame:
        """Return each valid ``line`` with its ``source_file``, excluding headers and rejected files."""
        if all(name in rejected_files for name in self._paths):
            return self._spark.sql("SELECT '' AS source_file, '' AS line LIMIT 0")
        # The delimiter and quote contain LF, which no line can, so the reader skips headers but leaves lines unparsed.
        lines = self._spark.read.csv(
            list(self._paths.values()),
            schema="value string",
            header=True,
            lineSep="\n",
            sep="\r\n\r",
            quote="\n",
            escape="\n",
            recursiveFileLookup=True,
        )
        lines = lines.select(
            F.col("_metadata.file_path").alias("part"), _line()
        ).filter(self._is_sound(F.col("line")))
        if len(self._paths) == 1:
            return lines.select(F.lit(*self._paths).alias("source_file"), "line")
        accepted_parts = self._named_parts.filter(
            ~F.col("source_file").isin(list(rejected_files))
        )
        return lines.join(materialize_join_side(accepted_parts), "part").select(
            "source_file", "line"
        )

    def _parts(self) -> DataFrame:
        """Return each ``part`` file with its ``malformed`` line count, excluding the header."""
        lines = self._spark.read.text(
            list(self._paths.values()), lineSep="\n", recursiveFileLookup=True
        ).select(
            F.col("_metadata.file_path").alias("part"),
            F.when(
                F.col("_metadata.file_block_start") == 0,
                F.monotonically_increasing_id(),
            ).alias("position"),
            _line(),
        )
        flagged = lines.filter(F.col("line") != "").withColumn(
            "bad", (~self._is_sound(F.col("line"))).cast("int")
        )
        return flagged.groupBy("part").agg(
            F.expr("sum(bad) - coalesce(min_by(bad, position), 0) AS malformed")
        )

    @cached_property
    def _named_parts(self) -> DataFrame:
        """The part files with their ``source_file``, matched on the part's own path or any ancestor folder."""
        if len(self._paths) == 1:
            return self._parts().withColumn("source_file", F.lit(*self._paths))
        files = self._spark.createDataFrame(
            pa.table({"source_file": [*self._paths], "path": [*self._paths.values()]})
        )
        decoded_uri = F.url_decode(F.replace("part", F.lit("+"), F.lit("%2B")))
        segments = F.split(F.regexp_replace(decoded_uri, _URI_SCHEME_PATTERN, ""), "/")
        path_prefixes = F.transform(
            segments,
            lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/"),
        )
        candidates = self._parts().withColumn("path", F.explode(path_prefixes))
        matched = candidates.join(
            files.withColumn("path", F.regexp_replace("path", _URI_SCHEME_PATTERN, "")),
            "path",
        )
        return materialize(matched.drop("path"))


def _line() -> Column:
    return remove_suffix(F.col("value"), "\r").alias("line")
