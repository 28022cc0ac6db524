"""Read and write folders of binary files directly from Spark tasks.

Each task attempt writes uniquely named files, and Spark commits a Parquet manifest listing the files from successful
attempts. Readers rely on the manifest, so executor loss and speculative execution cannot drop or duplicate rows.
Files are never overwritten or deleted.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.llm.tasks import distribute_package
from meterhouse.sources.filesystem import FileSystem

_MANIFEST = "manifest"


def write_files(
    df: DataFrame, folder: str, writer: Callable[..., Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Write each partition to files with ``writer(batches, folder)`` and return the manifest.

    The writer yields one manifest entry per file, including its ``name``. The folder must not exist yet.
    """
    spark = df.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.exists(folder):
        raise FileExistsError(f"{folder} already exists")
    filesystem.make_folder(folder)
    location = filesystem.absolute(folder)
    distribute_package(spark)

    def write_partition(batches):
        for entry in writer(batches, location):
            yield pa.RecordBatch.from_pylist([entry], schema)

    df.mapInArrow(write_partition, from_arrow_schema(schema)).write.parquet(
        f"{location}/{_MANIFEST}"
    )
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file in the folder, with its ``path``."""
    location = FileSystem(spark, folder).absolute(folder)
    return spark.read.parquet(f"{location}/{_MANIFEST}").withColumn(
        "path", F.concat(F.lit(f"{location}/"), "name")
    )


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition into as many partitions as files, since Spark sees only the tiny file list, not the file sizes."""
    return files.repartition(max(files.count(), 1))


def new_file_name(file_index: int, suffix: str) -> str:
    """Return a file name that sorts by partition and file index and is unique across task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}-{uuid4().hex[:12]}{suffix}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success."""
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_output_stream(
        f"{path}/.{name}.open", compression=None, buffer_size=2**20
    ) as sink:
        yield sink
    filesystem.move(f"{path}/.{name}.open", f"{path}/{name}")


def open_file(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow file system and path."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
