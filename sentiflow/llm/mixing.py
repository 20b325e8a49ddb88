"""Puts the documents of several sources in one order that follows target weights.

Each source's documents form blocks. With weight ``parts / cycle``, block ``k``
of a source may start at slot ``floor(k * cycle / parts)`` and is due by slot
``ceil((k + 1) * cycle / parts)``. In each slot the block that is due first
among those that may start is placed. As the weights add up to one, every
source is then less than one block away from its exact share after any number
of slots, as long as it has blocks left.

The weights are whole parts, so the order of the sources repeats after
``cycle`` slots. One cycle is worked out, and each block finds its slot from it
without knowing the other blocks. Sources of equal weight have the same starts
and due slots and take turns, so a slot is given to one of the distinct weights,
of which a cycle has few, however many sources there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm.frames import once
from sentiflow.sources.workspace import materialize

#: Least number of slots of a cycle when the weights follow the sources' sizes, in all and for each source.
CYCLE, CYCLE_PER_SOURCE = 1000, 10

#: Slots that are listed together while a cycle is worked out.
_STRETCH = 1000


def size_weights(docs: DataFrame, source_column: str = "source", power: float = 0.7, cycle: int = CYCLE) -> DataFrame:
    """``source`` and ``parts`` with weights in proportion to a power of the sources' sizes.

    A power below one gives small sources a larger share than they have.
    Every source gets one part at least; a null source counts as a source. The
    cycle grows with the number of sources, so that large ones keep their share.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(F.pow(F.count(F.lit(1)).cast("double"), F.lit(power)).alias("share"))
    every = Window.partitionBy(F.lit(1))
    slots = F.greatest(F.lit(cycle), CYCLE_PER_SOURCE * F.count(F.lit(1)).over(every))
    return sizes.select("source", F.greatest(F.lit(1), F.round(F.col("share") * slots / F.sum("share").over(every))).cast("int").alias("parts"))


def _next_weight(placed: Column, slot: Column) -> Column:
    """Number of the weight whose next block may start by ``slot`` and is due first."""

    def due(weight: Column, blocks: Column) -> Column:
        turn = F.floor(blocks / weight["members"])
        return F.when(F.floor(turn * F.col("cycle") / weight["parts"]) <= slot, F.ceil((turn + 1) * F.col("cycle") / weight["parts"]))

    return once(F.zip_with("weights", placed, due), lambda slots: F.array_position(slots, F.array_min(slots)).cast("int") - 1)


def cycle_slots(weights: DataFrame) -> DataFrame:
    """``source``, ``parts``, ``cycle`` and ``slots``: where the source stands in a cycle.

    Sources without a positive weight are left out.
    """
    sources = weights.where("parts > 0").select("source", F.col("parts").cast("long").alias("parts"))
    members = sources.withColumn("member", F.row_number().over(Window.partitionBy("parts").orderBy(F.col("source").asc_nulls_last())) - 1)
    counted = sources.groupBy("parts").agg(F.count(F.lit(1)).alias("members"))
    one = counted.groupBy().agg(F.array_sort(F.collect_list(F.struct("parts", "members"))).alias("weights"), F.sum(F.col("parts") * F.col("members")).alias("cycle")).where("cycle > 0")
    none = F.array().cast("array<int>")

    def place(state: Column, slot: Column) -> Column:
        return once(
            _next_weight(state["placed"], slot),
            lambda chosen: F.struct(F.transform(state["placed"], lambda k, i: F.when(i == chosen, k + 1).otherwise(k)).alias("placed"), F.concat(state["order"], F.array(chosen)).alias("order")),
        )

    def stretch(state: Column, first: Column) -> Column:
        slots = F.sequence(first, F.least(first + _STRETCH, F.col("cycle")) - 1)
        return F.aggregate(slots, F.struct(state["placed"].alias("placed"), none.alias("order")), place, lambda end: F.struct(end["placed"].alias("placed"), F.concat(state["orders"], F.array(end["order"])).alias("orders")))

    start = F.struct(F.transform("weights", lambda w: F.lit(0).cast("long")).alias("placed"), F.array().cast("array<array<int>>").alias("orders"))
    orders = F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("cycle") - 1, F.lit(_STRETCH).cast("long")), start, stretch)["orders"]
    order = materialize(one.select("weights", "cycle", F.posexplode(F.flatten(orders)).alias("slot", "number")).select(F.get("weights", F.col("number")).alias("weight"), "cycle", "slot"), "cycle_order")
    turn = F.row_number().over(Window.partitionBy("weight.parts").orderBy("slot")) - 1
    turns = order.select(F.col("weight.parts").alias("parts"), (turn % F.col("weight.members")).cast("int").alias("member"), "cycle", "slot")
    return turns.join(members, ["parts", "member"]).groupBy("source", "parts", "cycle").agg(F.array_sort(F.collect_list("slot")).alias("slots"))


def mix_sources(docs: DataFrame, weights: DataFrame, block_size: int = 16, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_place``; sorted by both they form the mix.

    Within a source the order is a fixed shuffle by the hash of the id, and
    ``block_size`` documents share a slot. All documents keep their row, also
    when their source outlasts others: the sources that are left go on in
    proportion. Documents of a source without a positive weight get null
    slots, for which a sort in ascending order with nulls last puts them at
    the end. Rows with equal ids stand next to each other in any order.
    Columns that already have the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    slots = materialize(cycle_slots(weights).withColumnsRenamed({"source": "_name", "parts": "_parts", "cycle": "_cycle", "slots": "_slots"}), "source_slots")
    # Pieces are ranges of the order, so their number has no effect on the result.
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.drop("mix_slot", "mix_place").withColumn("_order", F.xxhash64(F.lit("mix"), id_column)).withColumn("_piece", F.floor((F.col("_order") / 2.0**64 + 0.5) * pieces).cast("int"))
    counts = materialize(rows.groupBy(F.col(source_column).alias("_source"), F.col("_piece").alias("_counted")).agg(F.count(F.lit(1)).alias("_count")), "source_pieces")
    before = F.coalesce(F.sum("_count").over(Window.partitionBy("_source").orderBy("_counted").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = materialize(
        counts.withColumn("_start", before).join(slots, F.col("_source").eqNullSafe(F.col("_name")), "left").select("_source", "_counted", "_start", "_parts", "_cycle", "_slots"), "source_starts"
    )
    numbered = rows.withColumn("_row", F.row_number().over(Window.partitionBy(source_column, "_piece").orderBy("_order", id_column)) - 1)
    joined = numbered.join(starts, F.col(source_column).eqNullSafe(F.col("_source")) & (F.col("_piece") == F.col("_counted")))
    number = F.col("_start") + F.col("_row")
    block = F.floor(number / block_size)
    slot = F.floor(block / F.col("_parts")) * F.col("_cycle") + F.get("_slots", (block % F.col("_parts")).cast("int"))
    return joined.select(*[docs[c] for c in docs.columns if c not in ("mix_slot", "mix_place")], slot.alias("mix_slot"), (number % block_size).cast("int").alias("mix_place"))
