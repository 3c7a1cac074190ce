"""Deal rows to shards of nearly equal size on a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of positions, and the hash of a
row's key is its position.  The row goes to the next shard clockwise that still
has room, so no shard gets more than its bound, and a new shard takes over rows
around its own nodes only, apart from what full shards pass on.

Rows that share a position and a size class are placed as one unit.  How many
units there are depends on the number of positions and not on the rows, so one
fold over them, large sizes first, settles where all rows go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taglab.llm.common import written

SHARDS = 16
SLACK = 0.002  # by how much a shard may exceed the mean size
VIRTUAL_NODES = 64  # of each shard
POSITIONS = 4_096  # on the ring


def shard_order(spark: SparkSession, shards: int) -> DataFrame:
    """position and order: for every position of the ring, all shards as they come clockwise."""

    def distance(shard: Column, position: Column) -> Column:
        nodes = F.transform(F.sequence(F.lit(1), F.lit(VIRTUAL_NODES)), lambda node: F.pmod(F.xxhash64(shard, node) - position, F.lit(POSITIONS)))
        return F.array_min(nodes)

    position = F.col("id")
    reached = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.struct(distance(shard, position).alias("distance"), F.xxhash64(position, shard).alias("tie"), shard.alias("shard")),
    )
    order = F.transform(F.array_sort(reached), lambda s: s["shard"])
    return spark.range(POSITIONS).select(position.cast("int").alias("position"), order.alias("order"))


def place_units(units: DataFrame, shards: int, slack: float) -> DataFrame:
    """``units`` (class, position, part, bytes, n) with the shard each goes to and the number of rows placed there before."""
    unit = F.struct(F.xxhash64("position", "part").alias("turn"), "position", "part", "bytes", "n", "order")
    classes = units.join(shard_order(units.sparkSession, shards), "position").groupBy("class").agg(F.array_sort(F.collect_list(unit)).alias("units"))
    ring = classes.agg(F.reverse(F.array_sort(F.collect_list(F.struct("class", "units")))).alias("classes"), F.sum(F.aggregate("units", F.lit(0).cast("long"), lambda n, u: n + u["bytes"])).alias("total"))
    bound = F.ceil(F.col("total") * ((1 + slack) / shards))

    def state(loads: Column, placed: Column) -> Column:
        return F.struct(loads.alias("loads"), placed.alias("placed"))

    def place(before: Column, unit: Column) -> Column:
        loads = before["loads"]
        room = F.filter(unit["order"], lambda shard: F.get(loads, shard) + unit["bytes"] <= F.col("bound"))
        least = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        chosen = F.array(F.coalesce(F.get(room, F.lit(0)), least))  # in an array, so that it is worked out once
        after = F.transform(
            chosen,
            lambda shard: state(
                F.transform(loads, lambda load, at: load + F.when(at == shard, unit["bytes"]).otherwise(F.lit(0).cast("long"))),
                F.concat(before["placed"], F.array(shard)),
            ),
        )
        return F.get(after, F.lit(0))

    def place_class(before: Column, of_class: Column) -> Column:
        done = F.aggregate(of_class["units"], state(before["loads"], F.array().cast("array<int>")), place)
        return F.get(F.transform(F.array(done), lambda d: state(d["loads"], F.concat(before["placed"], F.array(d["placed"])))), F.lit(0))

    start = state(F.array_repeat(F.lit(0).cast("long"), shards), F.array().cast("array<array<int>>"))
    settled = ring.withColumn("bound", bound).withColumn("placed", F.aggregate("classes", start, place_class, lambda end: end["placed"]))
    by_class = settled.select(F.explode(F.arrays_zip("classes", "placed")).alias("c")).select("c.classes.class", F.explode(F.arrays_zip("c.classes.units", "c.placed")).alias("u"))
    placed = by_class.select("class", "u.units.*", F.col("u.placed").alias("shard"))
    earlier = Window.partitionBy("shard").orderBy(F.desc("class"), "turn", "position", "part").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("class", "position", "part", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def assign_shards(rows: DataFrame, key: str, size: str, shards: int = SHARDS, slack: float = SLACK) -> DataFrame:
    """All columns of ``rows`` with shard (from 0) and slot, the row's place in it (from 0, without gaps).

    No shard exceeds the mean of the ``size`` column by more than ``slack``,
    unless a single row is larger than the room left anywhere; such a row goes
    to the emptiest shard.  The key alone decides a row's position on the ring.
    Only where a key repeats so often that its rows are too many for one unit
    do they spread over several, and then it is open which row goes where.

    A NULL key has a position like any other; a NULL size counts as 0.  Columns
    named shard or slot are replaced.  An empty table gives no rows.
    """
    weight = F.coalesce(F.col(size).cast("long"), F.lit(0).cast("long"))
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = written(
        rows.select(
            F.struct(*kept).alias("row"),
            F.col(key).alias("key"),
            weight.alias("bytes"),
            F.pmod(F.xxhash64(key), F.lit(POSITIONS)).cast("int").alias("position"),
            F.floor(F.log2(F.greatest(weight, F.lit(1)))).cast("int").alias("class"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "ring-rows",
    )
    # A position that holds far more rows than others has a repeated key.
    unit = ["class", "position"]
    usual = F.sum("n").over(Window.partitionBy("class")) / POSITIONS
    crowded = keyed.groupBy(*unit).agg(F.count("*").alias("n")).withColumn("usual", usual).where("n > greatest(1000, 16 * usual)")
    parts = written(crowded.select(*unit, F.ceil(F.col("n") / F.greatest("usual", F.lit(1))).alias("parts")), "ring-crowds")
    part = F.coalesce(F.pmod("place", "parts"), F.lit(0)).cast("int")
    split = keyed.join(parts, unit, "left").withColumn("part", part)
    unit.append("part")
    units = split.groupBy(*unit).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    placed = written(place_units(units, shards, slack), "ring-units")
    within = F.row_number().over(Window.partitionBy(*unit).orderBy("key", "place"))
    return split.join(placed, unit).select("row.*", "shard", (F.col("before") + within - 1).alias("slot"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text and one more) and text_crc32 of every document; a NULL text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, slack: float = SLACK) -> None:
    """Write the documents with all their columns to ``path``, one folder for each shard."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    assign_shards(docs.withColumn("_bytes", size), "doc_id", "_bytes", shards, slack).drop("_bytes").write.partitionBy("shard").parquet(path)
