"""Document fingerprints: the smallest hashes of a text's five-word shingles.

A fingerprint keeps the ``SIZE`` smallest shingle hashes of a document. Merged
fingerprints of parts equal the fingerprint of all parts' shingles together,
and two of them estimate how alike two documents are, how much of one lies in
the other, and how many distinct shingles there are.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm import batches
from sentiflow.sources.workspace import materialize

SIZE = 128


def sketches(texts: pa.Array) -> Iterator[np.ndarray]:
    """Fingerprint of each text; empty for one without words."""
    for _, raw, offsets in batches.slices(texts):
        hashes, cuts = batches.shingles(*batches.words(raw, offsets))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield np.unique(hashes[a:b])[:SIZE]


def merge(*parts: np.ndarray) -> np.ndarray:
    return np.unique(np.concatenate(parts))[:SIZE]


def resemblance(left: np.ndarray, right: np.ndarray) -> float:
    """Estimated share of all distinct shingles that both have; 1 for two empty texts."""
    union = merge(left, right)
    if not len(union):
        return 1.0
    return float((np.isin(union, left, assume_unique=True) & np.isin(union, right, assume_unique=True)).mean())


def distinct_shingles(sketch: np.ndarray) -> float:
    """Estimated number of distinct shingles, exact below ``SIZE``."""
    return float(len(sketch)) if len(sketch) < SIZE else (SIZE - 1) / (float(sketch[-1]) / 2.0**64)


def containment(inner: np.ndarray, outer: np.ndarray) -> float:
    """Estimated share of ``inner``'s distinct shingles that ``outer`` has too; 1 if ``inner`` has none."""
    if not len(inner):
        return 1.0
    return min(1.0, resemblance(inner, outer) * distinct_shingles(merge(inner, outer)) / distinct_shingles(inner))


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), dtype=">u8").astype(np.uint64)


def with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``run``, ``doc``, ``text`` and ``copied``: runs of documents by ascending id, sorted within partitions.

    Each run ends with a copy of the next run's first document (``copied`` is
    true), the last run with one of the very first document, so every document
    finds its successor in its own partition.
    """
    rows = docs.select(F.col(id_column).alias("doc"), F.coalesce(text_column, F.lit("")).alias("text"))
    pieces = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.select("doc").where("doc is not null").repartitionByRange(pieces, "doc").withColumn("piece", F.spark_partition_id())
    starts = materialize(ranged.groupBy("piece").agg(F.min("doc").alias("doc")).groupBy().agg(F.array_sort(F.collect_list("doc")).alias("starts")), "run_starts")

    # One constant for all starts; a document finds its run among them by halving steps.
    known = F.from_json(F.lit(starts.select(F.to_json("starts")).first()[0]), f"array<{dict(rows.dtypes)['doc']}>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(pieces.bit_length()))))
    run = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= F.col("doc"), at + step).otherwise(at))
    rows = rows.withColumn("run", F.greatest(F.lit(1), run))
    before = starts.select(F.size("starts").alias("runs"), F.posexplode("starts").alias("earlier", "doc")).select("doc", F.when(F.col("earlier") == 0, F.col("runs")).otherwise(F.col("earlier")).alias("run"))
    firsts = rows.drop("run").join(F.broadcast(before), "doc").dropDuplicates(["run"])
    both = rows.withColumn("copied", F.lit(False)).unionByName(firsts.withColumn("copied", F.lit(True)))
    return both.repartition("run").sortWithinPartitions("run", "copied", "doc")
