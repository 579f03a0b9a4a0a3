"""A Pfair schedule (Baruah et al., 1996), computed in parallel frames.

Block ``j`` of a source of weight ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Each slot goes to the released block with the earliest deadline. That rule is
sequential, but the only state a *frame* of slots needs is which sources have a pending block at its
start, and the queue length does not depend on which blocks were scheduled:

1. Tasks summarise how the queue length changes within each frame.
2. These summaries, at most one value per source, determine the pending sources frame by frame.
3. Tasks schedule each frame, giving exactly the same result as a single pass over all slots.
"""

import heapq
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dockflow.session import get_shuffle_parallelism

FRAME_SLOTS = 4096
# Maximum number of values across all frame summaries; frames are lengthened to stay within it.
SUMMARY_VALUES = 1 << 20
# Reported deadlines are clamped to this value, which only affects extremely small weights.
LAST_SLOT = 2**63 - 1


class Block(NamedTuple):
    """A source's block, indexed by ``turn`` within the period. Sorts by scheduling priority."""

    deadline: int
    source: int
    turn: int
    release: int


_COLUMNS = [*Block._fields, "slot"]


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


class Frames:
    """A period in which each source gets its quota of slots, split into frames at ``starts``.

    Quotas may be arbitrarily large. If given, ``slots`` limits the number of slots scheduled.
    """

    def __init__(
        self,
        quotas: Sequence[int],
        frame_slots: int = FRAME_SLOTS,
        slots: int | None = None,
    ) -> None:
        self._quotas, self._period = quotas, sum(quotas)
        slots = min(slots or self._period, self._period)
        frame_length = max(frame_slots, _ceil_div(slots * len(quotas), SUMMARY_VALUES))
        self.starts = range(0, slots, frame_length)

    def _end(self, start: int) -> int:
        return min(start + self.starts.step, self.starts.stop)

    def _block(self, source: int, turn: int) -> Block:
        quota, period = self._quotas[source], self._period
        return Block(
            _ceil_div((turn + 1) * period, quota), source, turn, turn * period // quota
        )

    def _released_before(self, slot: int) -> list[int]:
        return [_ceil_div(slot * quota, self._period) for quota in self._quotas]

    def _open_at(self, slot: int) -> list[Block]:
        """Return the blocks whose scheduling window spans the start of ``slot``."""
        shares = (divmod(slot * quota, self._period) for quota in self._quotas)
        return [
            self._block(source, turn)
            for source, (turn, rem) in enumerate(shares)
            if rem
        ]

    def _arrivals(self, start: int) -> Iterator[tuple[int, list[Block]]]:
        """Yield each slot of a frame with the blocks released at that slot."""
        blocks_by_release = defaultdict(list)
        next_turns = enumerate(self._released_before(start))
        for slot in range(start, self._end(start)):
            for source, turn in next_turns:
                block = self._block(source, turn)
                blocks_by_release[block.release].append(block)
            released = blocks_by_release.pop(slot, [])
            next_turns = [(block.source, block.turn + 1) for block in released]
            yield slot, released

    def summary(self, start: int) -> list[int]:
        """Return the slot since which each position in a frame's final queue has been occupied.

        Positions occupied throughout the frame are marked -1.
        """
        occupied_since = [-1] * (sum(self._released_before(start)) - start)
        for slot, released in self._arrivals(start):
            occupied_since += [slot] * len(released)
            occupied_since.pop()
        return occupied_since

    def waiting(self, summaries: Iterable[list[int]]) -> Iterator[set[int]]:
        """Yield the sources that have a pending block at the start of each frame.

        A block carries over to the next frame only in a queue position that stays occupied from its
        release onwards. The blocks with the latest deadlines take those positions.
        """
        pending_sources: set[int] = set()
        for start, occupied_since in zip(self.starts, summaries):
            yield pending_sources
            queue: list[Block] = []
            for block in sorted(
                self._open_at(self._end(start)), key=lambda block: block.release
            ):
                if block.release >= start or block.source in pending_sources:
                    heapq.heappush(queue, block)
                    if len(queue) > bisect_right(occupied_since, block.release):
                        heapq.heappop(queue)
            pending_sources = {block.source for block in queue}

    def serve(self, start: int, pending_sources: set[int]) -> Iterator[tuple[int, ...]]:
        """Yield ``(*block, slot)`` for each slot of a frame; ties go to the lower source index."""
        queue = sorted(
            block for block in self._open_at(start) if block.source in pending_sources
        )
        for slot, released in self._arrivals(start):
            for block in released:
                heapq.heappush(queue, block)
            deadline, *other_fields = heapq.heappop(queue)
            yield min(deadline, LAST_SLOT), *other_fields, slot


def build_pfair_schedule(
    spark: SparkSession,
    quotas: Sequence[int],
    frame_slots: int = FRAME_SLOTS,
    slots: int | None = None,
) -> DataFrame:
    """Return one row per ``slot`` of the period (or its first ``slots``) with its :class:`Block`.

    Sources are identified by their index in ``quotas``, whose values must be positive. Empty
    ``quotas`` produce no rows. ``frame_slots`` affects only how the work is partitioned.
    """
    frames = Frames(quotas, frame_slots, slots)
    n_partitions = max(min(len(frames.starts), get_shuffle_parallelism(spark)), 1)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_summaries = [
                frames.summary(start) for start in batch["id"].to_pylist()
            ]
            yield batch.append_column(
                "places", pa.array(batch_summaries, pa.list_(pa.int64()))
            )

    def schedule_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch.to_pylist():
                scheduled = frames.serve(frame["id"], set(frame["waiting"]))
                while rows := list(islice(scheduled, FRAME_SLOTS)):
                    yield pa.record_batch(list(map(pa.array, zip(*rows))), _COLUMNS)

    starts = spark.range(0, frames.starts.stop, frames.starts.step, n_partitions)
    summaries = sorted(
        starts.mapInArrow(summarise, "id bigint, places array<bigint>").collect()
    )
    pending = [
        sorted(sources) for sources in frames.waiting(row.places for row in summaries)
    ]
    columns = [
        pa.array(frames.starts, pa.int64()),
        pa.array(pending, pa.list_(pa.int64())),
    ]
    return (
        spark.createDataFrame(pa.table(columns, ["id", "waiting"]))
        .repartition(n_partitions, "id")
        .mapInArrow(schedule_frames, ", ".join(f"{name} bigint" for name in _COLUMNS))
    )
