"""A warehouse: four layers of Parquet tables under one root directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterhouse.schemas import FACTS, LAYERS, WAREHOUSE_TABLES, TableSpec
from meterhouse.session import scratch_folder
from meterhouse.sources.filesystem import FileSystem
from meterhouse.sources.snapshot import Snapshot
from meterhouse.sources.table import StoredTable


class Warehouse:
    """A handle to the tables under ``root``. All state is persisted there, so every instance sees the same data."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self._tables: dict[TableSpec, StoredTable] = {}
        self.root = self._files.absolute(root)

    @classmethod
    def copy_of(
        cls,
        snapshot: Snapshot,
        specs: Iterable[TableSpec] = (),
        root: str | None = None,
    ) -> "Warehouse":
        """Shallow-clone the given snapshot tables into a new warehouse, by default in the shared scratch directory.

        The clone is copy-on-write: the snapshot's files are read in place and every change is written under
        the new root, so the cost is independent of table size and the snapshot is never modified.
        """
        warehouse = cls(
            snapshot.spark, root or scratch_folder(snapshot.spark, "warehouse")
        )
        for spec in specs:
            warehouse.table(spec).borrow(snapshot.path(spec))
        return warehouse

    def exists(self) -> bool:
        return self._files.exists(f"{self.root}/{FACTS.layer}")

    def table(self, spec: TableSpec) -> StoredTable:
        if spec not in self._tables:
            self._tables[spec] = StoredTable(
                self.spark, self._files, f"{self.root}/{spec.layer}/{spec.name}", spec
            )
        return self._tables[spec]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current rows. An unwritten table returns an empty DataFrame with its declared schema."""
        return self.table(spec).read()

    def create_layers(self) -> None:
        """Create the four layer directories if they do not exist."""
        for layer in LAYERS:
            self._files.make_folder(f"{self.root}/{layer}")

    def create_tables(self, reset: bool = False) -> None:
        """Create the nine tables if they do not exist; ``reset`` recreates them all empty."""
        for spec in WAREHOUSE_TABLES:
            self.table(spec).create(reset)

    def register_views(self) -> None:
        """Register the current versions of the nine tables as Spark SQL temp views, such as ``gold_fact_trip``."""
        for spec in WAREHOUSE_TABLES:
            self.read(spec).createOrReplaceTempView(f"{spec.layer}_{spec.name}")


def open_tables(spark: SparkSession, folder: str) -> Warehouse | Snapshot:
    """Open ``folder`` as a warehouse if it contains one, and otherwise as a snapshot."""
    warehouse = Warehouse(spark, folder)
    return warehouse if warehouse.exists() else Snapshot(spark, folder)
