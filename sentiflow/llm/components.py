"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.sources.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """``member`` and ``root`` for links (``member`` > ``root``) between ids.

    ``root`` becomes the lowest id that is connected with the member; lowest
    ids themselves are not listed. First every member is left with its lowest
    neighbour, while its other neighbours are linked to that one instead. Then
    members follow their roots' roots until none changes. Links only travel
    between tables, in a number of steps that grows with the logarithm of the
    longest chain.
    """
    links = materialize(links.select("member", "root").distinct(), "links")
    while True:
        lowest = links.groupBy("member").agg(F.min("root").alias("lowest"), F.count(F.lit(1)).alias("n"))
        several = materialize(lowest.where("n > 1").drop("n"), "several_roots")
        if several.isEmpty():
            break
        joined = links.join(several, "member", "left")
        kept = joined.select("member", F.coalesce("lowest", "root").alias("root"))
        moved = joined.where("root > lowest").select(F.col("root").alias("member"), F.col("lowest").alias("root"))
        links = materialize(kept.union(moved).distinct(), "links")
    while True:
        above = links.select(F.col("member").alias("root"), F.col("root").alias("higher"))
        joined = materialize(links.join(above, "root", "left"), "raised_links")
        if joined.where("higher is not null").isEmpty():
            return links
        links = joined.select("member", F.coalesce("higher", "root").alias("root"))
