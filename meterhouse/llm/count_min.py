"""Count-min sketch for finding candidate duplicates among 64-bit values, sized in proportion to the input.

The sketch is blocked: each value hashes to a block of 64 counters, and to one counter in each of the block's ``DEPTH``
rows. The estimate is the minimum of these counters and never undercounts, except that counters saturate at 2. Partial
sketches are built per partition and merged by shard, so no task or broadcast holds the full sketch.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.tasks import lists_of, distribute_package
from meterhouse.session import materialize

DEPTH = 3
# This load factor gives a false positive rate of about 0.5%.
VALUES_PER_BLOCK = 3

_COUNTERS_PER_BLOCK = 64
_COUNTERS_PER_ROW = _COUNTERS_PER_BLOCK // DEPTH
_BLOCKS_PER_SHARD = 2**14
_COUNTERS_PER_SHARD = _BLOCKS_PER_SHARD * _COUNTERS_PER_BLOCK
_UPDATES_PER_SKETCH = 2**21


class CountMinSketch:
    """Count-min sketch over a column of uniformly distributed hashes."""

    def __init__(
        self, df: DataFrame, column: str, values_per_block: int = VALUES_PER_BLOCK
    ):
        distribute_package(df.sparkSession)
        self._column = column
        self._n_blocks = df.count() // values_per_block + 1
        counter_ids = df.select(
            *[self._block() * _COUNTERS_PER_BLOCK + pos for pos in self._places()]
        )
        partials = counter_ids.toDF(*[f"row_{row}" for row in range(DEPTH)]).mapInArrow(
            _sketch_partition, "shard bigint, counters array<int>"
        )
        self._blocks = materialize(
            partials.groupBy("shard").applyInArrow(
                _merge_shard, "block bigint, at_two bigint"
            )
        )

    def estimated_repeated(self, df: DataFrame) -> DataFrame:
        """Return rows whose value has an estimated count of 2. False positives are possible, false negatives not."""
        mask = reduce(
            Column.bitwiseOR,
            [F.call_function("shiftleft", F.expr("1L"), pos) for pos in self._places()],
        )
        blocks = self._blocks
        return df.join(
            blocks,
            (blocks["block"] == self._block())
            & (blocks["at_two"].bitwiseAND(mask) == mask),
            "semi",
        )

    def _block(self) -> Column:
        return F.pmod(F.xxhash64(self._column), F.lit(self._n_blocks))

    def _places(self) -> list[Column]:
        """Return the value's counter positions within its block, one per sketch row."""
        hashes = [F.hash(F.lit(row), self._column) for row in range(DEPTH)]
        return [
            row * _COUNTERS_PER_ROW + F.pmod(hashed, F.lit(_COUNTERS_PER_ROW))
            for row, hashed in enumerate(hashes)
        ]


def _sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    updates = []
    for batch in batches:
        updates += [column.to_numpy() for column in batch.columns]
        if sum(map(len, updates)) >= _UPDATES_PER_SKETCH:
            yield _build_sparse_sketch(np.concatenate(updates))
            updates = []
    if updates:
        yield _build_sparse_sketch(np.concatenate(updates))


def _build_sparse_sketch(updates: np.ndarray) -> pa.RecordBatch:
    """Build a partial sketch. Most counters are 0, so only nonzero ones are listed, once per count up to 2."""
    counter_ids, counts = np.unique(updates, return_counts=True)
    shard_ids, offsets = np.divmod(
        np.repeat(counter_ids, np.minimum(counts, 2)), _COUNTERS_PER_SHARD
    )
    shards, sizes = np.unique(shard_ids, return_counts=True)
    return pa.record_batch(
        {"shard": shards, "counters": lists_of(offsets.astype(np.int32), sizes)}
    )


def _merge_shard(
    shard: tuple[pa.Scalar, ...], sketches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the partial sketches of one shard and emit a bitmask per block of the counters that reached 2."""
    counts = np.zeros(_COUNTERS_PER_SHARD, np.int64)
    for batch in sketches:
        counts += np.bincount(
            batch["counters"].flatten().to_numpy(), minlength=_COUNTERS_PER_SHARD
        )
    bitmasks = np.packbits(counts >= 2, bitorder="little").view("<i8")
    blocks = np.flatnonzero(bitmasks)
    yield pa.record_batch(
        {
            "block": shard[0].as_py() * _BLOCKS_PER_SHARD + blocks,
            "at_two": bitmasks[blocks],
        }
    )
