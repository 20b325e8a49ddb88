"""Counts as they stood at given moments.

A table that changes over time is written as a list of changes: at some moment a
key's numbers rise or fall. What stood at a later moment is the sum of all changes
up to it. A key may hold a large share of all changes, so they are first summed by
hour; only the hour of the moment itself is gone through change by change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.operators.feed import utc_floor


def post_versions(feed: DataFrame, key: str = "tweet_id", since: str = "ingested_at", until: str = "replaced_at") -> DataFrame:
    """Each delivery once, with the moment at which the post's next one replaced it (null for the last)."""
    following = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    return feed.dropDuplicates([key, since]).withColumn(until, following)


def sums_as_of(moments: DataFrame, changes: DataFrame, key: str, at: str, numbers: tuple[str, ...]) -> DataFrame:
    """``moments`` with the sums of its key's ``numbers`` over all changes up to and including ``at``.

    Both tables have the columns ``key`` and ``at``. Sums are 0 without changes,
    also for a null key. The numbers' names must be new to ``moments``.
    """
    asked = moments.select(key, at, F.lit(True).alias("_asked"), F.struct(*moments.columns).alias("_row"), *[F.lit(0).cast("long").alias(n) for n in numbers])
    changed = changes.groupBy(key, at).agg(*[F.sum(n).cast("long").alias(n) for n in numbers])
    rows = changed.select(key, at, F.lit(False).alias("_asked"), F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), *numbers).unionByName(asked)
    rows = rows.withColumn("_hour", utc_floor(at, 3600))

    hours = rows.groupBy(key, "_hour").agg(*[F.sum(n).alias(n) for n in numbers])
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(F.col(key).alias("_key"), F.col("_hour").alias("_of"), *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_before_{n}") for n in numbers])

    within = Window.partitionBy(key, "_hour").orderBy(at, "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.select(key, "_hour", "_asked", "_row", *[F.sum(n).over(within).alias(n) for n in numbers]).where("_asked")
    joined = found.join(hours, F.col(key).eqNullSafe(F.col("_key")) & F.col("_hour").eqNullSafe(F.col("_of")))
    return joined.select("_row.*", *[(F.col(n) + F.col(f"_before_{n}")).alias(n) for n in numbers])
