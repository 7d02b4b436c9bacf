"""Best-fit-decreasing bin packing of indivisible groups into shards.

Groups are packed by size class: sizes are rounded up to eleven significant
bits, so a table of any length has at most some tens of thousands of classes.
Only the count of each class reaches the driver.  There the classes, largest
first, enter the open shard with the least room that still fits, found through
a balanced tree; equal shards are handled as one run.  Groups of one class are
interchangeable, so each finds its shard from its number within the class.
"""

from __future__ import annotations

import random
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.llm.numbering import numbered
from labtrail.llm.storage import saved

SIZE_BITS = 11
PIECES_PER_SHARD = 4


@dataclass
class Run:
    """Neighbouring shards ``first`` to ``first + count - 1`` with equal room."""

    room: int
    first: int
    count: int


@dataclass
class _Node:
    run: Run
    priority: float
    left: _Node | None = None
    right: _Node | None = None


@dataclass
class OpenShards:
    """A treap of runs ordered by room: balanced through random priorities."""

    root: _Node | None = None
    draw: random.Random = field(default_factory=lambda: random.Random(7))

    def add(self, run: Run) -> None:
        if run.count:
            less, more = _split(self.root, (run.room, run.first))
            self.root = _merge(_merge(less, _Node(run, self.draw.random())), more)

    def take_tightest(self, size: int) -> Run | None:
        """Remove and return the run with the least room of at least ``size``."""
        less, fits = _split(self.root, (size, -1))
        if fits is None:
            self.root = less
            return None
        node = fits
        while node.left:
            node = node.left
        _, rest = _split(fits, (node.run.room, node.run.first + 1))
        self.root = _merge(less, rest)
        return node.run

    def take_roomiest(self) -> Run:
        """Remove and return the run with the most room."""
        node = self.root
        while node.right:
            node = node.right
        self.root, _ = _split(self.root, (node.run.room, node.run.first))
        return node.run


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """The runs below ``key`` and the others."""
    if node is None:
        return None, None
    if (node.run.room, node.run.first) < key:
        less, more = _split(node.right, key)
        return _Node(node.run, node.priority, node.left, less), more
    less, more = _split(node.left, key)
    return less, _Node(node.run, node.priority, more, node.right)


def _merge(low: _Node | None, high: _Node | None) -> _Node | None:
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        return _Node(low.run, low.priority, low.left, _merge(low.right, high))
    return _Node(high.run, high.priority, _merge(low, high.left), high.right)


def best_fit(classes: list[tuple[int, int]], capacity: int,
             shards: int | None = None) -> list[tuple[int, int, int, int, int]]:
    """Pack (size, count) classes; return (size, from_number, numbers, per_shard, first_shard).

    Numbers ``from_number`` onwards of the class go ``per_shard`` at a time to
    ``first_shard``, the next shard, and so on.  An item above the capacity gets
    a shard of its own.  With ``shards`` given no more are opened: what then
    fits nowhere goes to the shard with the most room.
    """
    tree, opened, moves = OpenShards(), 0, []
    for size, count in sorted(classes, reverse=True):
        placed = 0
        while placed < count:
            left = count - placed
            run = tree.take_tightest(size)
            if run is None and (shards is None or opened < shards):
                wanted = -(-left // max(1, capacity // size))
                run = Run(capacity, opened, wanted if shards is None else min(wanted, shards - opened))
                opened += run.count
            elif run is None:
                run = tree.take_roomiest()
                tree.add(Run(run.room, run.first + 1, run.count - 1))
                run = Run(run.room, run.first, 1)
            each = min(left, max(1, run.room // size))
            used = min(run.count, left // each)
            moves.append((size, placed, used * each, each, run.first))
            tree.add(Run(run.room - each * size, run.first, used))
            tree.add(Run(run.room, run.first + used, run.count - used))
            placed += used * each
    return moves


def size_class(size: Column) -> Column:
    """``size`` rounded up to SIZE_BITS significant bits."""
    step = F.pow(F.lit(2.0), F.greatest(F.lit(0), F.length(F.bin(size)) - SIZE_BITS)).cast("long")
    return (F.ceil(size / step) * step).cast("long")


def pack_groups(rows: DataFrame, group: list[str], size: str, order: list[str],
                capacity: int | None = None, shards: int | None = None) -> DataFrame:
    """Add ``shard``: rows equal in ``group`` stay together, in as few shards as fit.

    Give ``capacity``, the most that the sizes in a shard may add up to, or
    ``shards``, a fixed number of shards of nearly equal total size.  ``size``
    is a positive long; ``order`` names columns that tell rows apart.  A group
    larger than a shard can't stay whole: it is dealt in pieces of about a
    quarter of a shard.  A single row above the capacity has a shard to itself.
    Null group values are equal to each other.  An empty table stays empty.
    """
    if (capacity is None) == (shards is None):
        raise ValueError("give either capacity or shards")
    key = F.xxhash64(*group, F.lit(1)), F.xxhash64(*group, F.lit(2))
    rows = rows.withColumns({"_k1": key[0], "_k2": key[1]})
    groups = saved(rows.groupBy("_k1", "_k2").agg(F.sum(size).alias("_whole")), "groups")
    total = groups.agg(F.sum(size_class(F.col("_whole")))).first()[0] or 0
    room = capacity or max(1, -(-total // shards))
    pieces = F.when(F.col("_whole") > room, F.ceil(F.col("_whole") * PIECES_PER_SHARD / room)).otherwise(1)
    rows = (
        rows.join(groups, ["_k1", "_k2"])
        .withColumn("_piece", F.pmod(F.xxhash64(*order), pieces.cast("long")))
        .drop("_whole")
    )
    items = saved(
        rows.groupBy("_k1", "_k2", "_piece").agg(F.sum(size).alias("_sum"))
        .select("_k1", "_k2", "_piece", size_class(F.col("_sum")).alias("_class")), "items")
    classes = [tuple(r) for r in items.groupBy("_class").count().collect()]
    moves = rows.sparkSession.createDataFrame(
        best_fit(classes, room, shards),
        "_of long, _from long, _numbers long, _each long, _first long")
    at = F.col("_number") - F.col("_from")
    homes = (
        numbered(items, "_class", ["_k1", "_k2", "_piece"], "_number")
        .join(moves, (F.col("_class") == F.col("_of")) & (at >= 0) & (at < F.col("_numbers")))
        .select("_k1", "_k2", "_piece", (F.col("_first") + F.floor(at / F.col("_each"))).cast("int").alias("shard"))
    )
    return rows.join(homes, ["_k1", "_k2", "_piece"]).drop("_k1", "_k2", "_piece")
