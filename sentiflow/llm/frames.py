"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.sources.workspace import materialize


#: Size of the table of marks that is sent to every task, whatever the number of keys.
MARKS = 1 << 24


def possibly_in(rows: DataFrame, key: str, wanted: DataFrame, others: bool = False) -> DataFrame:
    """The rows whose ``key`` occurs in ``wanted``, and a few others; with ``others``, all rows but these.

    Put before a join with ``wanted``, it spares shuffling the rows that the
    join would drop. Keys are compared by a mark at their hash. The fuller
    the table of marks, the more other rows pass.
    """
    mark = F.pmod(F.xxhash64(key), F.lit(MARKS))
    marks = wanted.select(mark.alias("_mark")).groupBy(F.expr("_mark div 64").alias("_part")).agg(F.expr("bit_or(shiftleft(1L, int(_mark % 64)))").alias("_marks"))
    marked = rows.withColumn("_mark", mark).join(F.broadcast(marks), F.expr("_mark div 64") == F.col("_part"), "left")
    found = F.coalesce(F.getbit("_marks", F.col("_mark") % 64), F.lit(0)) == 1
    return marked.where(~found if others else found).drop("_mark", "_part", "_marks")


def with_shared(rows: DataFrame, key: str, job: str) -> DataFrame:
    """The rows whose ``key`` occurs more than once, and a few others.

    Only the keys are shuffled. Made for many rows of which few share a key;
    ``rows`` are read twice.
    """
    shared = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_members")).where("_members > 1").select(key)
    return possibly_in(rows, key, materialize(shared, job))


def with_lowest(rows: DataFrame, key: str, value: str, job: str) -> DataFrame:
    """The rows whose ``key`` occurs more than once, with the group's lowest ``value``.

    The result has the columns of ``rows`` and ``lowest``. The lowest values
    are aggregated before the shuffle and written first: the join then reads
    two plain shuffles, which adaptive execution may split, so a key that
    holds a large share of the rows does not end in one task.
    """
    groups = rows.groupBy(key).agg(F.min(value).alias("lowest"), F.count(F.lit(1)).alias("_members"))
    return rows.join(materialize(groups.where("_members > 1").drop("_members"), job), key)


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time for each row, also inside nested lambdas."""
    return F.transform(F.array(value), use)[0]
