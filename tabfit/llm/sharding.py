"""Shards of equal size by a k-d tree over the documents' metadata.

The documents are split again and again, each time along the dimension in which
they spread widest, where their bytes divide as the shards on either side need.
The dividing places are weighted medians that histograms find: only counts of
fixed size reach the driver, never rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.scratch import checkpointed

#: A row's place along a dimension: its value, then its group, then the row itself, in one number of 62 bits.
VALUE_BITS, GROUP_BITS, ROW_BITS = 20, 24, 18
#: Bits that one histogram tells apart.
BIN_BITS = 11
#: A cut may put this part of a node's bytes on the wrong side.
TOLERANCE = 0.002
#: Groups of more than this part of a shard are placed whole before the rest is split.
LARGE_GROUP = 0.005


@dataclass
class Node:
    """Some rows that are to fill shards with the bytes given; once split, with two nodes below."""

    room: list[float]
    dimension: int = 0
    cut: int = 0
    below: list[Node] = field(default_factory=list)

    @property
    def half(self) -> int:
        return len(self.room) // 2

    def leaf_of(self, keys: list[Column], first: int = 0) -> Column:
        """The number of the open node, or shard, that a row belongs to."""
        if not self.below:
            return F.lit(first)
        low, high = self.below
        return F.when(keys[self.dimension] < self.cut, low.leaf_of(keys, first)).otherwise(high.leaf_of(keys, first + len(low.room)))

    def leaves(self, first: int = 0) -> dict[int, Node]:
        if not self.below:
            return {first: self}
        return self.below[0].leaves(first) | self.below[1].leaves(first + len(self.below[0].room))


def _cuts(rows: DataFrame, at: Column, keys: list[Column], open_: dict[int, Node], weights: dict[int, int]) -> dict[int, int]:
    """For each open node the key below which its first half of shards gets its share of bytes."""
    low = dict.fromkeys(open_, 0)
    shift = VALUE_BITS + GROUP_BITS + ROW_BITS
    below = dict.fromkeys(open_, 0)
    done: dict[int, int] = {}
    while len(done) < len(open_):
        last, shift = shift, max(0, shift - BIN_BITS)
        left = [i for i in open_ if i not in done]
        inside, bin_ = F.lit(False), F.lit(None).cast("long")
        for i in left:
            key = keys[open_[i].dimension]
            mine = (at == i) & (key >= low[i]) & (key < low[i] + (1 << last))
            inside, bin_ = inside | mine, F.when(mine, F.shiftright(key - low[i], shift)).otherwise(bin_)
        found = rows.filter(inside).groupBy(at.alias("node"), bin_.alias("bin")).agg(F.sum("weight").alias("weight")).collect()
        for i in left:
            aim = weights[i] * sum(open_[i].room[:open_[i].half]) / max(1.0, sum(open_[i].room))
            for bin_number, weight in sorted((r["bin"], r["weight"]) for r in found if r["node"] == i):
                if below[i] + weight >= aim:
                    start = low[i] + (bin_number << shift)
                    close = min(aim - below[i], below[i] + weight - aim)
                    if shift == 0 or close <= TOLERANCE * weights[i] or shift <= ROW_BITS and weight <= LARGE_GROUP * weights[i]:
                        done[i] = start if aim - below[i] < below[i] + weight - aim else start + (1 << shift)
                    low[i] = start
                    break
                below[i] += weight
            else:
                done[i] = low[i] + (1 << last)
    return done


def _placed_groups(rows: DataFrame, shards: int) -> tuple[list[tuple[int, int]], list[float]]:
    """A shard for each large group that fits into one, and the bytes that each shard has room for then.

    There are at most ``shards / LARGE_GROUP`` such groups."""
    room = [float(rows.agg(F.sum("weight")).first()[0] or 0) / shards] * shards
    weight = F.col("weight")
    large = rows.groupBy("group").agg(F.sum("weight").alias("weight")).filter((weight > LARGE_GROUP * room[0]) & (weight <= room[0])).collect()
    placed = []
    for row in sorted(large, key=lambda r: (-r["weight"], r["group"] or 0)):
        shard = max(range(shards), key=lambda i: room[i])
        if room[shard] >= row["weight"] and row["group"] is not None:
            placed.append((row["group"], shard))
            room[shard] -= row["weight"]
    return placed, room


def kd_shards(rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """The rows with ``shard``, from 0, and ``slot``, from 0 without gaps in each shard.

    ``rows`` has ``weight`` (bytes, above 0), ``group`` (a whole number) and the
    dimensions, numbers without null. Rows of one group should agree in the
    dimensions: they then stay together, unless they exceed a shard's size or
    are cut where a few bytes decide.
    Fewer rows than shards leave shards empty.
    """
    rows = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
    placed, room = _placed_groups(rows, shards)
    places = rows.sparkSession.createDataFrame(placed, "group long, placed int")
    rows = rows.join(F.broadcast(places), "group", "left")
    ranges = rows.agg(*[f(d).alias(f"{n}{i}") for i, d in enumerate(dimensions) for n, f in (("low", F.min), ("high", F.max))]).first()
    keys, most = [], (1 << VALUE_BITS) - 1
    for i, d in enumerate(dimensions):
        low, high = float(ranges[f"low{i}"] or 0), float(ranges[f"high{i}"] or 0)
        value = ((F.col(d) - low) * (most / (high - low) if high > low else 0.0)).cast("long")
        keys.append(F.shiftleft(value, GROUP_BITS + ROW_BITS) + F.shiftleft(F.pmod("group", F.lit(1 << GROUP_BITS)), ROW_BITS)
                    + F.pmod(F.xxhash64("row"), F.lit(1 << ROW_BITS)))
    keyed = rows.filter("placed is null").select("weight", *[key.alias(f"key{i}") for i, key in enumerate(keys)])
    names, root = [F.col(f"key{i}") for i in range(len(keys))], Node(room)
    while open_ := {i: node for i, node in root.leaves().items() if len(node.room) > 1}:
        at = root.leaf_of(names)
        # Nine tenths of the rows lie in this span, so that single odd rows don't count.
        spans = [(F.percentile_approx(k, 0.95) - F.percentile_approx(k, 0.05)).alias(f"span{i}") for i, k in enumerate(names)]
        about = {r["node"]: r for r in keyed.groupBy(at.alias("node")).agg(F.sum("weight").alias("weight"), *spans).collect()}
        for i, node in open_.items():
            node.dimension = max(range(len(names)), key=lambda d: about[i][f"span{d}"]) if i in about else 0
        cuts = _cuts(keyed, at, names, open_, {i: about[i]["weight"] if i in about else 0 for i in open_})
        for i, node in open_.items():
            node.cut, node.below = cuts[i], [Node(node.room[:node.half]), Node(node.room[node.half:])]
    return _with_slots(rows.withColumn("shard", F.coalesce("placed", root.leaf_of(keys)))).drop("row", "placed")


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number each shard's rows, those of each partition by themselves, after the earlier partitions' rows."""
    rows = rows.withColumn("part", F.shiftright("row", 33))
    sizes = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (rows.withColumn("own", own).join(sizes.select("shard", "part", earlier.alias("earlier")), ["shard", "part"])
            .withColumn("slot", (F.col("earlier") + F.col("own") - 1).cast("long")).drop("own", "earlier", "part"))
