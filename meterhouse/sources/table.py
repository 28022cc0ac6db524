"""Write-audit-publish: atomic commits to a table stored as plain Parquet directories.

Overwriting a Parquet directory deletes it before the new rows are durable, and a failed append can leave
partial output behind. Each change is therefore written to a new directory, and a small JSON manifest, written
last, lists the directories that make up the table. Until that commit, readers see the previous version and
the job can validate the new rows. Data is never deleted. A table supports only one writer at a time.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache, reduce
from itertools import groupby
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterhouse.errors import WarehouseError
from meterhouse.schemas import BIGINT, TableSpec
from meterhouse.sources.filesystem import FileSystem

Partitions = Collection[int | None]

# Parquet readers skip this name, so reading the table root directly exposes no uncommitted or replaced rows.
_DATA_DIR = "_data"
# Write directories use partition-style names so that Spark can read many of them in one scan.
_WRITE = "write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def in_months(months: Partitions) -> Column:
    """Return a predicate testing whether ``pickup_month`` is in ``months``, which may include null."""
    return _is_in_null_safe("pickup_month", months)


def _is_in_null_safe(column: str, values: Partitions) -> Column:
    in_list = ", ".join(str(value) for value in values if value is not None)
    return F.expr(
        f"if({column} IS NULL, {None in values}, {f'{column} IN ({in_list})' if in_list else False})"
    )


@dataclass(frozen=True)
class PendingWrite:
    """Data that is written but not yet committed to its table. ``rows`` reads it back from storage."""

    folder: str
    rows: DataFrame
    totals: dict


@dataclass(frozen=True)
class _ManifestEntry:
    """One data directory. ``holds`` lists its active top-level partitions and ``replaced`` the overwritten ones.

    The partitions of an external (``borrowed``) directory are unknown.
    """

    folder: str
    borrowed: bool = False
    holds: Sequence[int | None] = ()
    replaced: Sequence[int | None] = ()

    def among(self, partitions: Partitions) -> set[int | None]:
        return set(partitions) if self.borrowed else set(partitions) & set(self.holds)


@dataclass(frozen=True)
class _Manifest:
    """One version of a table. ``generation`` increments on every commit that is not an append."""

    number: int = 0
    schema: str = ""
    generation: int = 0
    parts: Sequence[_ManifestEntry] = ()
    notes: dict = field(default_factory=dict)


class StoredTable:
    """A warehouse table tracked by a manifest.

    Each commit may include ``notes``: metadata committed atomically with its rows, such as the ID of the
    last micro-batch applied. A commit without notes clears them, so they are never stale.
    """

    def __init__(
        self, spark: SparkSession, files: FileSystem, folder: str, spec: TableSpec
    ):
        self.spec = spec
        self.folder = folder
        self._spark = spark
        self._files = files
        self._listings = f"{folder}/_listings"
        self._data = f"{folder}/{_DATA_DIR}"
        self._top_partition = next(iter(spec.partitions), None)
        # Data directories are immutable, so cache the scans to avoid listing their files on every read.
        self._scan = lru_cache(maxsize=8)(self._scan_folders)

    @property
    def notes(self) -> dict:
        return self._listing().notes

    @property
    def was_written(self) -> bool:
        """Whether any write, even an empty one, has been committed since the table was created."""
        return bool(self._listing().parts)

    def create(self, reset: bool = False) -> None:
        """Create the table if it does not exist; ``reset`` recreates it empty even if it does."""
        manifest = self._listing()
        if reset or not manifest.number:
            self._publish(manifest, [])
        elif manifest.schema != self.spec.schema.simpleString():
            raise WarehouseError(
                f"{self.folder} holds a table with other columns: {manifest.schema}"
            )

    def borrow(self, path: str) -> None:
        """Initialize an unwritten table as a shallow clone of external Parquet data, which is never modified."""
        if self.was_written:
            raise WarehouseError(f"{self.folder} already holds a table")
        absolute_path = FileSystem(self._spark, path).absolute(path)
        self._publish(self._listing(), [_ManifestEntry(absolute_path, borrowed=True)])

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a predicate on the partition columns.

        The result is pinned to this table version and is unaffected by later commits.
        """
        return self._read(self._listing().parts, partition_filter)

    def read_filed(self, partition_filter: Column) -> DataFrame:
        """Like :meth:`read`, but keep the partition columns, which come from directory names at no per-row cost."""
        return self._filed(self._listing().parts).filter(partition_filter)

    def read_partitions(self, partitions: Partitions) -> DataFrame:
        """Read the given top-level partitions. Directories with none of them are pruned before file listing."""
        entries = [entry for entry in self._listing().parts if entry.among(partitions)]
        return self._read(entries, _is_in_null_safe(self._top_partition, partitions))

    def current_path(self) -> str:
        """Return the Parquet directory with exactly the current rows. The last write must be a full overwrite."""
        entries = self._listing().parts
        if len(entries) != 1 or entries[0].replaced:
            raise WarehouseError(f"{self.spec.name} does not lie in one folder")
        return (
            entries[0].folder
            if entries[0].borrowed
            else f"{self._data}/{entries[0].folder}"
        )

    def bookmark(self) -> list[int]:
        """Return the table's current position, for incremental reads with :meth:`appended_since`."""
        manifest = self._listing()
        return [manifest.generation, len(manifest.parts)]

    def appended_since(self, bookmark: Sequence[int]) -> DataFrame | None:
        """Return the rows appended after a bookmark, or None if there has been an overwrite since."""
        generation, offset = bookmark
        manifest = self._listing()
        return (
            self._read(manifest.parts[offset:])
            if manifest.generation == generation
            else None
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files, splitting large partitions across tasks."""
        return self._with_partitions(df).hint("rebalance", *self.spec.partitions)

    def draft(
        self, df: DataFrame, order: Sequence[str] = (), totals: Sequence[Column] = ()
    ) -> PendingWrite:
        """Write rows without committing them, so that they can be validated first.

        ``order`` sorts each file, and ``totals`` are aggregate metrics observed during the write.
        Missing bookkeeping columns are filled with null.
        """
        folder = f"{_WRITE}=w{uuid4().hex}"
        missing_columns = self.spec.bookkeeping.keys() - df.columns
        casts = [
            f"CAST({'NULL' if c.name in missing_columns else c.name} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in self.spec.schema
        ]
        output_df = self._with_partitions(df.selectExpr(*casts))
        observation = Observation()
        if totals:
            output_df = output_df.observe(observation, *totals)
        if order:
            output_df = output_df.sortWithinPartitions(*self.spec.partitions, *order)
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.partitionBy(*self.spec.partitions).parquet(f"{self._data}/{folder}")
        return PendingWrite(
            folder,
            self._read([_ManifestEntry(folder)]),
            observation.get if totals else {},
        )

    def append(
        self, data: DataFrame | PendingWrite, notes: dict | None = None
    ) -> DataFrame:
        """Append rows and return them as read back from storage."""
        pending = self._drafted(data)
        manifest = self._listing()
        self._publish(
            manifest, [*manifest.parts, self._part(pending)], notes, appending=True
        )
        return pending.rows

    def replace(
        self, data: DataFrame | PendingWrite, notes: dict | None = None
    ) -> DataFrame:
        """Overwrite the whole table and return the new rows as read back from storage."""
        pending = self._drafted(data)
        self._publish(self._listing(), [self._part(pending)], notes)
        return pending.rows

    def upsert(self, df: DataFrame, key: str, notes: dict | None = None) -> DataFrame:
        """Upsert by ``key``, evaluating ``df`` only once. Rewrites the whole table, so it suits small tables."""
        pending = self.draft(df)
        if not self.was_written:
            return self.replace(pending, notes)
        return self.replace(
            self.read().join(pending.rows, key, "left_anti").unionByName(pending.rows),
            notes,
        )

    def replace_partitions(
        self,
        partitions: Partitions,
        *datasets: DataFrame | PendingWrite,
        notes: dict | None = None,
    ) -> None:
        """Atomically drop the given top-level partitions, such as pickup months, and add the new rows.

        No other partition is rewritten. Directories left without active rows are removed from the manifest.
        """
        new_entries = [self._part(self._drafted(data)) for data in datasets]
        manifest = self._listing()
        retained_entries = []
        for entry in manifest.parts:
            active_partitions = [
                value for value in entry.holds if value not in partitions
            ]
            if active_partitions or entry.borrowed or not partitions:
                replaced_partitions = sorted(
                    {*entry.replaced, *entry.among(partitions)}, key=str
                )
                retained_entries.append(
                    replace(
                        entry, holds=active_partitions, replaced=replaced_partitions
                    )
                )
        self._publish(
            manifest, [*retained_entries, *new_entries], notes, appending=not partitions
        )

    def unused_folders(self) -> list[str]:
        """List directories of replaced or uncommitted data, for a retention job to delete while no load is running."""
        entries = [entry for entry in self._listing().parts if not entry.borrowed]
        names = sorted(
            set(self._files.names(self._data)) - {entry.folder for entry in entries}
        )
        for entry in entries:
            partition_values = [
                _NULL_PARTITION if value is None else value for value in entry.replaced
            ]
            names += [
                f"{entry.folder}/{self._top_partition}={value}"
                for value in partition_values
            ]
        return [
            path for name in names if self._files.exists(path := f"{self._data}/{name}")
        ]

    def _part(self, pending: PendingWrite) -> _ManifestEntry:
        names = (
            self._files.names(f"{self._data}/{pending.folder}")
            if self._top_partition
            else []
        )
        values = [name.partition("=")[2] for name in names if "=" in name]
        return _ManifestEntry(
            pending.folder,
            holds=[
                None if value == _NULL_PARTITION else int(value) for value in values
            ],
        )

    def _drafted(self, data: DataFrame | PendingWrite) -> PendingWrite:
        return data if isinstance(data, PendingWrite) else self.draft(data)

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            *[derive().alias(name) for name, derive in self.spec.partitions.items()],
        )

    def _read(
        self, entries: Sequence[_ManifestEntry], partition_filter: Column | None = None
    ) -> DataFrame:
        df = self._filed(entries)
        return (df if partition_filter is None else df.filter(partition_filter)).drop(
            *self.spec.partitions
        )

    def _filed(self, entries: Sequence[_ManifestEntry]) -> DataFrame:
        if not entries:
            null_columns = [
                f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}"
                for c in self.spec.schema
            ]
            return self._with_partitions(
                self._spark.range(0).selectExpr(*null_columns).limit(0)
            )
        scans = []
        for (is_external, replaced), group in groupby(
            entries, lambda entry: (entry.borrowed, entry.replaced)
        ):
            scan = self._scan(tuple(entry.folder for entry in group), is_external)
            scans.append(
                scan.filter(~_is_in_null_safe(self._top_partition, replaced))
                if replaced
                else scan
            )
        return reduce(DataFrame.unionByName, scans)

    def _scan_folders(self, folders: tuple[str, ...], is_external: bool) -> DataFrame:
        schema = self.spec.schema
        if is_external:
            return self._with_partitions(
                self._spark.read.schema(schema).parquet(*folders)
            )
        for name in self.spec.partitions:
            schema.add(name, BIGINT)
        reader = self._spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*[f"{self._data}/{name}" for name in folders]).drop(
            _WRITE
        )

    def _listing(self) -> _Manifest:
        name = self._files.last_name(self._listings)
        if name is None:
            return _Manifest()
        payload = json.loads(self._files.read_text(f"{self._listings}/{name}"))
        return _Manifest(
            **{
                **payload,
                "parts": [_ManifestEntry(**entry) for entry in payload["parts"]],
            }
        )

    def _publish(
        self,
        previous: _Manifest,
        entries: list[_ManifestEntry],
        notes: dict | None = None,
        appending: bool = False,
    ) -> None:
        manifest = _Manifest(
            number=previous.number + 1,
            schema=self.spec.schema.simpleString(),
            generation=previous.generation if appending else previous.generation + 1,
            parts=entries,
            notes=notes or {},
        )
        temp_path = f"{self.folder}/_pending-{uuid4().hex}"
        self._files.make_folder(self._listings)
        self._files.write_text(temp_path, json.dumps(asdict(manifest)))
        self._files.move(temp_path, f"{self._listings}/{manifest.number:010d}.json")
