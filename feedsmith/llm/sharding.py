"""Placing rows into shards by a weighted hash tree.

Shards hang in racks and racks in regions. A row descends the tree: at each
level every child draws ``-ln(u) / weight``, where ``u`` is a hash of the
row's key and the child's name, and the smallest draw wins. A child wins in
proportion to its weight, and its draw does not depend on its siblings, so a
changed weight only moves rows into or out of that child's subtree.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.llm.common import stage

# region name -> rack name -> shard number -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> Tree:
    """Equal shards numbered from 0, filling racks and regions in order.

    Every region holds ``per_rack * racks`` shards. When all regions are full,
    the next shard opens a region of its own and so takes rows only into itself.
    """
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _winner(key: Column, children: Mapping[object, float]) -> Column:
    """The child with the smallest weighted draw; children of no weight never win."""
    draws = []
    for name, weight in children.items():
        if weight <= 0:
            continue
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11) + F.lit(0.5)) / F.lit(float(2**53))
        draws.append(F.struct((-F.log(u) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("child")))
    return F.array_min(F.array(*draws))["child"] if draws else F.lit(None)


def place(key: Column, tree: Tree) -> Column:
    """The shard of ``key``. Equal keys share a shard; null counts as one key."""
    rack_weight = {rg: {rk: sum(sh.values()) for rk, sh in racks.items()} for rg, racks in tree.items()}
    region = _winner(key, {rg: sum(w.values()) for rg, w in rack_weight.items()})

    def in_region(name: str) -> Column:
        rack = _winner(key, rack_weight[name])
        return _switch(rack, {rk: _winner(key, shards) for rk, shards in tree[name].items()})

    return _switch(region, {name: in_region(name) for name in tree}).cast("int")


def _switch(value: Column, cases: Mapping[str, Column]) -> Column:
    """The case named by ``value``, which is worked out once."""
    choose = lambda v: F.coalesce(*[F.when(v == F.lit(name), result) for name, result in cases.items()])
    return F.transform(F.array(value), choose)[0]


def assign_shards(df: DataFrame, key: str, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``,
    the shard under the tree ``grown`` (null without one).

    Columns of these names in ``df`` are replaced. Slots are counted per
    written part and shard, so neither a large shard nor a key that many rows
    repeat has to fit into one task.
    """
    placed = df.withColumns(
        {
            "shard": place(F.col(key), tree),
            "grown_shard": place(F.col(key), grown) if grown else F.lit(None).cast("int"),
            "slot": F.lit(None).cast("long"),
            "_part": F.spark_partition_id(),
        }
    )
    rows = stage(placed, "shard_places")
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("shard", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    own = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key))
    return (
        rows.join(starts, ["shard", "_part"])
        .withColumn("slot", F.col("_start") + own - 1)
        .select(*[c for c in placed.columns if c != "_part"])
    )
