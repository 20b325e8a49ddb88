"""How sure a word's positive share is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators.shrinkage import beta_quantiles, fit_beta
from sentiflow.plans.feed import feed_polarity_share
from sentiflow.sources.workspace import materialize

#: Different pairs of counts that a task works on at a time.
_PAIRS = 512


def word_polarity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's positive share drawn towards the usual one, with the bounds that hold it with 95 % certainty.

    Rare words are drawn most and have wide bounds, so ``low_pct`` ranks words fairly
    however often they are used.

    To fit the usual share, the driver reads how many words have each count. With ``n``
    word occurrences a column has fewer than ``sqrt(2 n)`` different counts.
    """
    counts = feed_polarity_share(spark, tables_dir).select("word", "positive_count", "total_count")
    counts = materialize(counts, "word_totals")

    numbers = {"successes": F.col("positive_count"), "failures": F.col("total_count") - F.col("positive_count"), "totals": F.col("total_count")}
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), n.alias("number")) for kind, n in numbers.items()]))
    sizes = counts.select(kinds.alias("c")).groupBy("c.kind", "c.number").count().toPandas()
    a, b = fit_beta(**{kind: tuple(sizes.loc[sizes["kind"] == kind, ["number", "count"]].to_numpy().T) for kind in numbers})

    def intervals(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            used = np.stack([batch["positive_count"].to_numpy(), batch["total_count"].to_numpy()], axis=1)
            pairs, pair = np.unique(used, axis=0, return_inverse=True)
            own_a, own_b = a + pairs[:, 0], b + pairs[:, 1] - pairs[:, 0]
            bounds = np.concatenate([beta_quantiles(own_a[i : i + _PAIRS], own_b[i : i + _PAIRS], (0.025, 0.975)) for i in range(0, max(1, len(pairs)), _PAIRS)])
            shares = [100 * share[pair.ravel()] for share in (own_a / (own_a + own_b), *bounds.T)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, shares)], [*batch.schema.names, "shrunk_pct", "low_pct", "high_pct"])

    return counts.mapInArrow(intervals, "word string, positive_count long, total_count long, shrunk_pct double, low_pct double, high_pct double")
