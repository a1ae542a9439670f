"""Assignment of rows to shards by weighted hash draws down a tree of regions, racks and shards.

At each level a key draws a number for every child, scaled by the child's weight,
and follows the least.  A child's draws depend on nothing but the key, the child
and its weight, so a change of weights moves rows only to children that became
heavier and away from those that became lighter.  All draws are column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.tables import stored
from tabulon.sources.tables import read_table

SHARDS = 40
RACKS_PER_REGION = 2
SHARDS_PER_RACK = 4
#: Added to each text's bytes for what a record costs besides its text.
RECORD_BYTES = 16
#: Rows that one task numbers at a time, on average.
SLOT_ROWS = 200_000

#: Regions of racks of shard weights; shards are numbered from 0 in this order.
Tree = Sequence[Sequence[Sequence[float]]]


def even_tree(shards: int, racks: int = RACKS_PER_REGION, per_rack: int = SHARDS_PER_RACK) -> Tree:
    """A tree of equal shards; those that don't fill a region have a region each, so each of them can come alone."""
    whole = shards // (racks * per_rack)
    return [[[1.0] * per_rack] * racks] * whole + [[[1.0]]] * (shards - whole * racks * per_rack)


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own: rows move into it and nowhere else."""
    return [*tree, [[weight]]]


def least_draw(key: Column, names: Column, weights: Column) -> Column:
    """The place (from 0) of the child that ``key`` draws: child i wins with the share weights[i] / sum(weights).

    With u even between 0 and 1, -ln(u) / weight is least for each child in
    proportion to its weight.  Children without weight never win.
    """
    unit = lambda name: (F.shiftrightunsigned(F.xxhash64(key, name), 11).cast("double") + 0.5) / float(1 << 53)

    def draw(child: Column, place: Column) -> Column:
        number = F.when(child["weight"] > 0, -F.log(unit(child["name"])) / child["weight"])
        return F.struct(number.otherwise(F.lit(float("inf"))).alias("draw"), place.alias("place"))

    children = F.arrays_zip(names.alias("name"), weights.alias("weight"))
    return F.array_min(F.transform(children, draw))["place"]


def with_shard(rows: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """``rows`` with the shard of each ``key`` as column ``name``.

    A draw among the regions, then among the racks of that region, then among
    the shards of that rack.
    """
    racks = [rack for region in tree for rack in region]
    first_rack = [sum(len(region) for region in tree[:r]) for r in range(len(tree))]
    first_shard = [sum(map(len, racks[:k])) for k in range(len(racks))]
    # Numbers are names too: what is added at the end of a tree leaves them as they are.
    rack_names = [[f"rack {first + i}" for i in range(len(region))] for first, region in zip(first_rack, tree)]
    shard_names = [[f"shard {first + i}" for i in range(len(rack))] for first, rack in zip(first_shard, racks)]
    rack_weights = [[float(sum(rack)) for rack in region] for region in tree]

    def literal(values: Sequence) -> Column:
        return F.array(*(literal(v) if isinstance(v, (list, tuple)) else F.lit(v) for v in values))

    region, rack = F.col(f"{name}_region"), F.col(f"{name}_rack")
    pick = lambda values, place: F.get(literal(values), place)
    draw = lambda names, weights: least_draw(F.col(key), names, weights)
    region_names, region_weights = [f"region {r}" for r in range(len(tree))], list(map(sum, rack_weights))
    shard_weights = [list(map(float, rack)) for rack in racks]
    rack_in_region = draw(pick(rack_names, region), pick(rack_weights, region))
    shard_in_rack = draw(pick(shard_names, rack), pick(shard_weights, rack))
    return (
        rows.withColumn(f"{name}_region", draw(literal(region_names), literal(region_weights)))
        .withColumn(f"{name}_rack", pick(first_rack, region) + rack_in_region)
        .withColumn(name, pick(first_shard, rack) + shard_in_rack)
        .drop(f"{name}_region", f"{name}_rack")
    )


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """The shard of every document and its place there.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text and ``RECORD_BYTES``),
    ``text_crc32``, ``shard``, ``slot`` (from 0 without gaps in each shard) and
    ``grown_shard``, the shard in the tree ``grown`` (null without one).  Only
    ``doc_id`` and the tree decide on shards, so copies of a text spread like
    other rows.  Null texts have no bytes; rows without ``doc_id`` share one
    shard; repeated rows get a slot each.  Further columns are not looked at.

    Slots are numbered in parts of each shard that grow in number, not in size.
    """
    text = F.coalesce("text", F.lit(""))
    parts = max(1, docs.count() // SLOT_ROWS)
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(parts)).alias("part"),
    )
    placed = with_shard(placed, "doc_id", tree, "shard")
    if grown:
        placed = with_shard(placed, "doc_id", grown, "grown_shard")
    else:
        placed = placed.withColumn("grown_shard", F.lit(None).cast("int"))
    placed = stored(placed, "shards")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    starts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    in_part = Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32")
    return (
        placed.withColumn("number", F.row_number().over(in_part))
        .join(starts, ["shard", "part"])
        .withColumn("slot", F.col("start") + F.col("number") - 1)
        .select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards placed by ``doc_id``, and where they would be with one more shard."""
    tree = even_tree(SHARDS)
    placed = assign_shards(read_table(spark, tables_dir, "documents"), tree, with_new_shard(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
