"""The text operators applied to whole tables, each as ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.byte_bpe import ByteBpe
from sentiflow.llm import fingerprints as prints
from sentiflow.llm.frames import with_lowest
from sentiflow.llm.language_id import fit_languages, language
from sentiflow.llm.line_dedup import drop_repeated_lines
from sentiflow.llm.mixing import mix_sources, size_weights
from sentiflow.llm.personal_data import KINDS, fit_tagger
from sentiflow.llm.personal_data import personal_data as find_personal_data
from sentiflow.llm.quality import LEAST_PROBABILITY, fails_rules, fit_quality, good_quality, text_counts
from sentiflow.llm.source_divergence import source_divergence
from sentiflow.llm.token_alignment import align_tokens, pair_counts, score_links
from sentiflow.llm.token_files import read_token_ids, write_token_ids
from sentiflow.llm.toxicity import fit_toxicity, toxicity
from sentiflow.llm.warc import read_warc, write_warc
from sentiflow.llm.word_bpe import word_token_ids
from sentiflow.sources.tables import read_table
from sentiflow.sources.workspace import fresh_output_dir, materialize


def id_hash(modulus: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, by ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets in every document: counts and digest of the plain forms, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", find_personal_data(docs, fit_tagger(docs)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("found", lambda s: s["plain"])

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


#: Pages of fewer bytes are always archived in full.
LEAST_REVISIT_BYTES = 1000


def warc_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, equal pages as revisits of the one with the greatest id, and read the archives back."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha1("payload"))
    long_pages = pages.where(F.length("payload") >= LEAST_REVISIT_BYTES).select("payload_digest", (-F.col("page_id")).alias("order"))
    revisits = with_lowest(long_pages, "payload_digest", "order", "latest_pages").where("order > lowest")
    revisits = materialize(revisits.select((-F.col("order")).alias("page_id"), "payload_digest", (-F.col("lowest")).alias("latest")).distinct(), "revisits")
    records = pages.join(revisits, ["page_id", "payload_digest"], "left").select(
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
        F.when(F.col("latest").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("urn:page:"), "latest").alias("refers_to"),
        "payload_digest",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )
    archives = fresh_output_dir(spark, "archives")
    write_warc(records, archives)
    read = read_warc(spark, archives).where(F.col("record_type").isin("response", "revisit"))
    page_of = lambda name: F.substring_index(name, ":", -1).cast("long")
    return read.select(
        page_of("record_id").alias("page_id"),
        F.coalesce(F.length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        page_of("refers_to").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the classifier learns from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    weights = fit_toxicity(docs, labels.where(id_hash(5) != 0))
    scored = docs.select("doc_id", (id_hash(5) == 0).alias("held_out"), toxicity(docs, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; the model learns from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(id_hash(3) != 1))
    found = docs.select("doc_id", (id_hash(3) == 1).alias("held_out"), language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document, and whether it passes the rules and the quality classifier."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = fit_quality(docs, read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")))
    judged = docs.select("doc_id", text_counts("text").alias("counts"), good_quality(docs, weights).alias("p_good"))
    judged = judged.select("doc_id", "counts.*", fails_rules("counts").alias("base_failed"), "p_good")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= LEAST_PROBABILITY))


def byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to.

    A task encodes and decodes a few documents at a time, so neither all ids
    of a batch nor a second Python worker take up memory.
    """
    docs, codec = read_table(spark, tables_dir, "documents").select("doc_id", "text"), ByteBpe(spark).codec

    def digests(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part in (batch.slice(first, 64) for first in range(0, batch.num_rows, 64)):
                ids = codec.value.encode(part.column(1))
                values, offsets = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
                encoded = [hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                decoded = [hashlib.sha256(text.as_py()).hexdigest() for text in codec.value.decode(ids)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(offsets), pa.int64()), pa.array(encoded), pa.array(decoded)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.mapInArrow(digests, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _edit_and_compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each document and of its edited text, from runs of documents in order."""
    held = None
    for batch in batches:
        rows = [*([held] if held else []), *zip(*(column.to_pylist() for column in batch.columns), strict=True)]
        if not rows:
            continue
        held = rows[-1]
        sketches = list(prints.sketches(pa.array([text for _, _, text, _ in rows], pa.large_string())))
        pairs = [k for k in range(len(rows) - 1) if not rows[k][3] and rows[k][0] == rows[k + 1][0]]
        edited = []
        for k in pairs:
            text, following = rows[k][2], rows[k + 1][2]
            edited.append(text[: len(text) - len(text) // 2] + following[: len(text) // 2])
        columns = [
            [rows[k][1] for k in pairs],
            [len(rows[k][2]) for k in pairs],
            [hashlib.sha256(text.encode()).hexdigest() for text in edited],
            [prints.to_text(sketches[k]) for k in pairs],
        ]
        changed = list(prints.sketches(pa.array(edited, pa.large_string())))
        columns.append([prints.to_text(x) for x in changed])
        columns.append([prints.resemblance(sketches[k], x) for k, x in zip(pairs, changed, strict=True)])
        columns.append([prints.resemblance(sketches[k], sketches[k + 1]) for k in pairs])
        columns.append([prints.containment(x, sketches[k]) for k, x in zip(pairs, changed, strict=True)])
        columns.append([prints.distinct_shingles(sketches[k]) for k in pairs])
        types = [batch.schema.field(1).type, pa.int64(), pa.string(), pa.string(), pa.string(), *[pa.float64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [str(k) for k in range(len(types))])


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well fingerprints tell a half-replaced text and the next document from every document."""
    docs = read_table(spark, tables_dir, "documents")
    result = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, edited_inside double, n_shingles double"
    return prints.with_next(docs).select("run", "doc", "text", "copied").mapInArrow(_edit_and_compare, f"doc_id {dict(docs.dtypes)['doc_id']}, {result}")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines removed that repeat an earlier one."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "lines_removed")


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that favours small sources a little."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, size_weights(docs))


#: Closes every document in the token files.
END_ID = 2


def _ids_checksums(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        lists = batch.column(2)
        ids, lengths = lists.flatten().to_numpy().astype("<u4", copy=False), lists.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(lengths)
        sums = [zlib.crc32(ids[end - n : end]) for end, n in zip(ends, lengths, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files by ascending document id, and read each document's place and checksum back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    path = fresh_output_dir(spark, "token_files")
    write_token_ids(word_token_ids(ordered, END_ID), path, id_bytes=2)
    return read_token_ids(spark, path).mapInArrow(_ids_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common its linked ids are over all documents."""
    aligned = materialize(align_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text")), "aligned_tokens")
    return score_links(aligned, pair_counts(aligned))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and the words that mark each source."""
    return source_divergence(read_table(spark, tables_dir, "documents").select("lang", "source", "text"))
