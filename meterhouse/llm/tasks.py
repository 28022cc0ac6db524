"""Running NumPy and Arrow code inside Spark tasks, a bounded slice of rows at a time."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meterhouse.session import scratch_folder
from meterhouse.sources.filesystem import FileSystem

SLICE_BYTES = 2**20

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Let executors import this package. One that runs from an archive was already sent by ``spark-submit``."""
    context = spark.sparkContext
    if context in _shipped_to or not _PACKAGE_DIR.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch_folder(spark, 'library')}.zip"
    files = FileSystem(spark, path)
    files.write_bytes(path, content.getvalue())
    context.addPyFile(files.absolute(path))
    _shipped_to.add(context)


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts or lists into runs of whole rows, each with about ``limit`` bytes or elements."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_size(measure(values).fill_null(0).to_numpy(), limit)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes, without the last row's, add up to less than ``limit``."""
    bounds = [
        *np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
        ).tolist(),
        len(sizes),
    ]
    return map(slice, bounds, bounds[1:])


def sliced_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """An Arrow UDF whose function sees slices sized by its first argument, however large Spark's batches are."""
    distribute_package(spark)

    def over_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in iter_slices(columns[0], limit):
                yield function(*[column[rows] for column in columns])

    over_slices.__name__ = function.__name__
    return F.arrow_udf(over_slices, result_type)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offsets of each text. Null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def lists_of(values: np.ndarray, sizes) -> pa.ListArray:
    """Consecutive runs of the values as Arrow lists."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
