"""A read-only folder with one Parquet file or folder per table, such as an export of another warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterhouse.schemas import TableSpec


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.snapshot_name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(spec.schema).parquet(self.path(spec))
