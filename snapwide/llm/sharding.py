"""Dealing rows over shards by a weighted hash tree.

A row descends from region to rack to shard. At each level every child draws
``-ln(u) / weight`` with ``u`` hashed from the row's key and the child, and the
smallest draw wins, so children get rows in proportion to their weights. A
child's draw depends on nothing but its own weight: when a weight grows, rows
move only into that subtree; when it shrinks, only out of it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shard weights by region and rack. Shards are numbered in this order.
ShardTree = Sequence[Sequence[Sequence[float]]]


def shard_tree(regions: int = 2, racks: int = 3, shards_per_rack: int = 4, added: int = 0) -> ShardTree:
    """A tree of equal shards. Each of the ``added`` shards gets a region of
    its own, so no other subtree's weight changes and an added shard takes
    rows only into itself."""
    return [[[1.0] * shards_per_rack] * racks] * regions + [[[1.0]]] * added


def _array(values: Sequence) -> Column:
    return F.array(*(_array(v) if isinstance(v, Sequence) else F.lit(v) for v in values))


def _given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _draw(key: Column, weights: Column, *path: Column) -> Column:
    """Index of the child that wins the draw; weight 0 never does."""
    def ticket(weight: Column, child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, *path, child), 11) + 0.5) / float(1 << 53)
        draw = F.when(weight > 0, -F.ln(u) / weight).otherwise(float("inf"))
        return F.struct(draw.alias("draw"), child.alias("child"))

    return F.array_min(F.transform(weights, ticket))["child"]


def shard_of(key: Column, tree: ShardTree) -> Column:
    """The shard of a key. It depends on the key and the tree alone; rows with
    a NULL key share one shard."""
    first, total = [], 0
    for region in tree:
        first.append([])
        for rack in region:
            first[-1].append(total)
            total += len(rack)
    shards, starts = _array(tree), _array(first)
    racks = _array([[float(sum(rack)) for rack in region] for region in tree])
    regions = _array([float(sum(map(sum, region))) for region in tree])
    return _given(_draw(key, regions), lambda region: _given(
        _draw(key, racks[region], region), lambda rack:
        starts[region][rack] + _draw(key, shards[region][rack], region, rack)))


def assign_shards(docs: DataFrame, tree: ShardTree, id_col: str = "doc_id",
                  rows_per_task: int = 5000) -> DataFrame:
    """``docs`` with a column ``shard`` and the row's place in it, ``slot``,
    counted from 0 without gaps.

    A shard's rows are numbered in hashed parts of about ``rows_per_task``
    rows, each moved up by the sizes of the parts before it, so no task sorts
    a whole shard. Columns named ``shard`` or ``slot`` are replaced."""
    rows = docs.drop("shard", "slot")
    spread = F.xxhash64(*(F.col(f"`{c}`") for c, kind in rows.dtypes if kind in ("bigint", "int", "string")))
    shards = sum(len(rack) for region in tree for rack in region)
    parts = max(1, -(-docs.count() // (shards * rows_per_task)))
    placed = rows.withColumns({"shard": shard_of(F.col(id_col), tree), "_part": F.pmod(spread, F.lit(parts))})
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
               .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("shard", "_part").orderBy(id_col)
    return (placed.withColumn("slot", F.row_number().over(inside) - 1)
            .join(offsets, ["shard", "_part"])
            .select(*(F.col(f"`{c}`") for c in rows.columns), "shard",
                    (F.col("slot") + F.col("_before")).alias("slot")))
