"""What the text classifiers share: hashed features of whole texts and labelled training rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm import batches
from sentiflow.llm.linear import Rows, sigmoid

Features = Callable[[pa.Array], Iterator[np.ndarray]]


def presence(char_sizes: tuple[int, ...], word_sizes: tuple[int, ...], bits: int, lower: bool = True) -> Features:
    """Numbers of the character and word n-grams that occur in each text, hashed to ``1 << bits`` buckets.

    Bucket 0 is left out, as it stands for the intercept.
    """

    def features(texts: pa.Array) -> Iterator[np.ndarray]:
        seen = np.zeros(1 << bits, dtype=bool)
        for _, raw, offsets in batches.slices(pc.utf8_lower(texts) if lower else texts):
            points, at = batches.characters(raw, offsets)
            grams = [(batches.char_ngrams(points, size, bits), at, size) for size in char_sizes]
            if word_sizes:
                hashes, cuts = batches.words(raw, offsets)
                grams += [(batches.char_ngrams(hashes, size, bits), cuts, size) for size in word_sizes]
            for i in range(len(offsets) - 1):
                for values, cut, size in grams:
                    seen[values[cut[i] : max(cut[i], cut[i + 1] - size + 1)]] = True
                seen[0] = False
                found = np.flatnonzero(seen).astype(np.int32)
                seen[found] = False
                yield found

    return features


def training_docs(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``most`` labelled documents, or all if there are fewer.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and a
    ``label`` of 0 or 1, null labels count as missing. The choice depends on
    the ids alone. The chosen labels are few enough to be sent to every task.
    """
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(F.lit("training"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def training_rows(docs: DataFrame, labels: DataFrame, features: Features, most: int) -> tuple[Rows, np.ndarray]:
    """Features and labels of the ``training_docs``."""

    def extract(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = pa.array([x.tobytes() for x in features(batches.column(batch, "text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index("doc_id")), batch.column(batch.schema.get_field_index("label")), found], ["doc_id", "label", "features"])

    kind = dict(docs.dtypes)["doc_id"]
    rows = training_docs(docs, labels, most).mapInArrow(extract, f"doc_id {kind}, label double, features binary").toPandas()
    rows = rows.sort_values(["doc_id", "features"])
    if not len(rows):
        return Rows(np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)), np.zeros(0)
    return Rows.of([np.frombuffer(x, dtype=np.int32) for x in rows["features"]]), rows["label"].to_numpy()


def probability(docs: DataFrame, text: Column | str, features: Features, weights: np.ndarray) -> Column:
    """Logistic score of each whole text, a null text as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = sent.value
        for column in columns:
            texts = column.cast(pa.large_string()).fill_null("")
            yield pa.array(sigmoid(np.array([weight[0] + weight[found].sum(dtype=np.float64) for found in features(texts)], dtype=np.float64)), pa.float64())

    return score(text)
