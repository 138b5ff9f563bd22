"""Proportionate-fair (Pfair) scheduling of any length, parallelized over ranges of slots.

Block j (zero-based) of a source with weight w is released at slot floor(j / w) and is due before
slot ceil((j + 1) / w). Slots are assigned earliest deadline first, with ties broken by the lower
source index. Because the weights sum to 1, no deadline is missed, and after t slots every source
is less than one block away from w * t (Baruah et al., "Proportionate Progress").

Scheduling a range requires the set of blocks pending at its start. The number of pending blocks,
the backlog, depends only on the weights: blocks released so far minus slots elapsed. The set itself
can be reconstructed from the backlog's low points, since the lowest-priority blocks stay pending as
long as the backlog has room for them. The first pass computes the low points of each range, and the
second schedules each range from the preceding ones. The result is identical to a sequential run.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lead

PFAIR_COLUMNS = ("source_no", "block", "release", "deadline", "slot")

_SLOTS_PER_RANGE = 1 << 15
_MAX_PARTITIONS = 1 << 16
_MAX_SLOT = 2**63 - 1


def build_schedule(spark: SparkSession, shares: Sequence[int], slots: int) -> DataFrame:
    """Return `PFAIR_COLUMNS` for the first `slots` slots, with weights proportional to `shares`."""
    # Each range iterates over every source, so give it at least one slot per source.
    range_size = max(_SLOTS_PER_RANGE, len(shares))
    weights = Weights(shares)
    num_ranges = -(-slots // range_size)
    num_partitions = min(max(num_ranges, 1), _MAX_PARTITIONS)

    def find_low_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id in (
            range_id for batch in batches for range_id in batch["id"].to_pylist()
        ):
            backlog, slot = weights.low_points(
                max(range_id - 1, 0) * range_size, range_id * range_size
            )
            yield pa.record_batch(
                {"range": [range_id] * len(slot), "backlog": backlog, "slot": slot}
            )

    def schedule_range(low_points: pa.Table) -> pa.Table:
        start = low_points["range"][0].as_py() * range_size
        waiting = weights.waiting(
            start, low_points["backlog"].to_numpy(), low_points["slot"].to_numpy()
        )
        assignments = weights.serve(waiting, start, min(start + range_size, slots))
        return pa.table(dict(zip(PFAIR_COLUMNS, zip(*assignments))))

    # A low point applies to all later ranges until the same backlog value recurs.
    valid_until = lead("range", default=num_ranges).over(
        Window.partitionBy("backlog").orderBy("range")
    )
    return (
        spark.range(0, num_ranges, numPartitions=num_partitions)
        .mapInArrow(find_low_points, "range bigint, backlog bigint, slot bigint")
        .withColumn("until", valid_until)
        .selectExpr("explode(sequence(range, until - 1)) AS range", "backlog", "slot")
        .withColumn("range", col("range").cast("int"))
        .repartitionById(num_partitions, "range")
        .groupBy("range")
        .applyInArrow(
            schedule_range, ", ".join(f"{name} bigint" for name in PFAIR_COLUMNS)
        )
    )


class Weights:
    """Source weights as integer shares of a total, stored as Python ints to avoid overflow.

    A block is a (deadline, source, block index, release) tuple, so blocks sort by priority.
    """

    def __init__(self, shares: Sequence[int]):
        self._shares = list(shares)
        self._total = sum(shares)

    def low_points(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct backlog from slot `start` to `stop`, and the last slot with it."""
        release_offsets = np.array(
            [block[-1] - start + 1 for block in self._released(start, stop)], int
        )
        slots = np.arange(start, stop + 1)
        num_released = (
            sum(self._counts(start))
            + np.bincount(release_offsets, minlength=len(slots)).cumsum()
        )
        backlogs, offsets_from_end = np.unique(
            (num_released - slots)[::-1], return_index=True
        )
        return backlogs, stop - offsets_from_end

    def waiting(
        self, slot: int, backlogs: np.ndarray, low_slots: np.ndarray
    ) -> list[tuple]:
        """Return the blocks pending at the start of `slot`, given all low points up to that slot.

        The backlog is modeled as numbered positions. In order of increasing priority, each block
        takes the highest free position that has existed continuously since its release. A block
        with no such position has already been scheduled.
        """
        order = np.argsort(low_slots)
        sorted_slots = low_slots[order]
        suffix_min = np.minimum.accumulate(backlogs[order][::-1])[::-1]
        counts = enumerate(self._counts(slot))
        latest_blocks = (
            self._block(source, count - 1) for source, count in counts if count
        )
        waiting, next_free = [], {}
        for block in sorted(
            (block for block in latest_blocks if block[0] > slot), reverse=True
        ):
            path = [int(suffix_min[np.searchsorted(sorted_slots, block[-1], "right")])]
            while path[-1] in next_free:
                path.append(next_free[path[-1]])
            next_free |= {
                position: max(path[-1] - 1, 0) for position in path if position
            }
            if path[-1]:
                waiting.append(block)
        return waiting

    def serve(self, waiting: list[tuple], start: int, stop: int) -> Iterator[tuple]:
        """Yield `PFAIR_COLUMNS` per slot in [start, stop), given the blocks `waiting` at `start`."""
        queue = sorted(waiting)
        upcoming = sorted(self._released(start, stop), key=lambda block: -block[-1])
        for slot in range(start, stop):
            while upcoming and upcoming[-1][-1] == slot:
                heapq.heappush(queue, upcoming.pop())
            deadline, source, block_index, release = heapq.heappop(queue)
            yield source, block_index, release, min(deadline, _MAX_SLOT), slot

    def _counts(self, slot: int) -> list[int]:
        """Return the number of blocks each source has released before `slot`."""
        return [-(-slot * share // self._total) for share in self._shares]

    def _released(self, start: int, stop: int) -> Iterator[tuple]:
        for source, block_indices in enumerate(
            map(range, self._counts(start), self._counts(stop))
        ):
            yield from (
                self._block(source, block_index) for block_index in block_indices
            )

    def _block(self, source: int, block_index: int) -> tuple:
        share, total = self._shares[source], self._total
        return (
            -(-(block_index + 1) * total // share),
            source,
            block_index,
            block_index * total // share,
        )
