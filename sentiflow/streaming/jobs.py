"""Structured Streaming versions of the jobs.

Every job reads a folder of parquet files as they arrive (oldest first,
``files_per_batch`` per micro-batch), keeps its progress and state in
``<out_dir>/checkpoint`` and runs until the available files are consumed
(``availableNow``). Run it again with the same ``out_dir`` after a stop, or
when new files have arrived, and it resumes where it left off.

Results are written where downstream readers only see committed output:
file sinks (with their metadata log) for appended rows, and
``UpsertTable`` versions for running tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import cleaning as CL
from sentiflow.operators import counts as C
from sentiflow.operators import feed as FD
from sentiflow.operators import polarity as P
from sentiflow.operators import records as R
from sentiflow.sources.workspace import materialize
from sentiflow.streaming.tables import BatchTables, UpsertTable

EXPORT_LINES_SCHEMA = "line_id bigint, export_file string, line_no int, line string"
LABELLED_LINES_SCHEMA = "line_id bigint, source_file string, line string"
COUNT_LINES_SCHEMA = "line_id bigint, count_file string, line string"
LOOKUP_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp, word string"
FEED_SCHEMA = (
    "tweet_id bigint, group_id bigint, topic_name string, sentiment string, text string, "
    "posted_at timestamp, ingested_at timestamp"
)
WORD_COUNTS_SCHEMA = "sentiment string, word string, word_count bigint"
POLARITY_SCHEMA = (
    "word string, positive_count bigint, negative_count bigint, total_count bigint, positive_pct double, "
    "negative_pct double, positive_share string, negative_share string"
)

LATENESS = "2 hours"
LATENESS_SECONDS = 2 * 3600

#: Hours in a row that a topic must be mostly negative to raise an alert.
ALERT_HOURS = 3


def _source(spark: SparkSession, path: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _checkpoint(out_dir: str, name: str = "checkpoint") -> str:
    return os.path.join(out_dir, name)


def _run_to_file_sink(stream: DataFrame, sink: str, checkpoint: str) -> None:
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()


def _run_foreach_batch(stream: DataFrame, handler, checkpoint: str, mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_clean_corpus(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Clean export-line files as they arrive, appending to ``<out_dir>/cleaned``."""
    lines = _source(spark, source_dir, EXPORT_LINES_SCHEMA, files_per_batch)
    cleaned = CL.clean_lines(lines).select("line_id", "export_file", "cleaned_line")
    sink = os.path.join(out_dir, "cleaned")
    _run_to_file_sink(cleaned, sink, _checkpoint(out_dir))
    return spark.read.parquet(sink)


def stream_word_counts(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Running word counts per label spelling over arriving labelled-line files.

    The running totals live in the streaming state store (checkpointed);
    each batch's changed totals are upserted into the persisted table.
    """
    lines = _source(spark, source_dir, LABELLED_LINES_SCHEMA, files_per_batch)
    counts = C.count_words(C.content_words(R.counting_records(lines.select("line"))))
    table = UpsertTable(spark, os.path.join(out_dir, "table"), ("sentiment", "word"), WORD_COUNTS_SCHEMA)
    _run_foreach_batch(counts, table.upsert, _checkpoint(out_dir))
    return table.read()


def stream_dedup_feed(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Pass on each post's first delivery, appending to ``<out_dir>/first``.

    Each batch is reduced to the earliest delivery of every post, written to
    ``<out_dir>/earliest``, and passed on at once through Spark's streaming
    de-duplication, whose state holds the post ids seen so far. A batch that
    is repeated after a stop writes the same deliveries again, which that
    state drops. The result is a file sink, so it can in turn be read as a
    stream.
    """
    earliest, sink = os.path.join(out_dir, "earliest"), os.path.join(out_dir, "first")

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        FD.first_deliveries(batch).select(*batch.columns).write.mode("append").parquet(earliest)
        known = _source(spark, earliest, FEED_SCHEMA, None).dropDuplicates(["tweet_id"])
        _run_to_file_sink(known, sink, _checkpoint(out_dir, "first_checkpoint"))

    _run_foreach_batch(_source(spark, source_dir, FEED_SCHEMA, files_per_batch), pass_on, _checkpoint(out_dir), mode="append")
    return spark.read.parquet(sink)


def polar_word_stream(first: DataFrame) -> DataFrame:
    posts = FD.polar_posts(first)
    return FD.post_words(posts, keep=("sentiment",))


def stream_feed_word_counts(
    spark: SparkSession, first_dir: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running word counts per polar label over first deliveries.

    Reads the first-delivery sink of ``stream_dedup_feed`` as a stream, so
    each post's first delivery counts once and later edits never do.
    """
    first = _source(spark, first_dir, FEED_SCHEMA, files_per_batch)
    counts = C.count_words(polar_word_stream(first))
    table = UpsertTable(spark, os.path.join(out_dir, "table"), ("sentiment", "word"), WORD_COUNTS_SCHEMA)
    _run_foreach_batch(counts, table.upsert, _checkpoint(out_dir))
    return table.read()


def on_time_posts(first: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """First deliveries with a posting time that arrived within the lateness.

    The watermark on ``posted_at`` lets Spark finalise a window once no
    on-time post can still fall into it, and drop that window's state. The
    explicit lateness filter decides which posts count, so the result does
    not depend on batch boundaries as long as each micro-batch holds whole
    upstream batches in arrival order: the windowed jobs therefore read the
    first-delivery sink without a per-trigger file limit (its metadata log
    exposes each upstream batch at once).
    """
    lag = F.unix_micros("ingested_at") - F.unix_micros("posted_at")
    return first.withWatermark("posted_at", LATENESS).filter(
        F.col("posted_at").isNotNull() & (lag <= lateness_seconds * 1_000_000)
    )


def hourly_word_counts(first: DataFrame) -> DataFrame:
    posts = FD.polar_posts(on_time_posts(first))
    words = FD.post_words(posts, keep=("posted_at", "sentiment"))
    return (
        words.groupBy(F.window("posted_at", "1 hour"), "sentiment", "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "sentiment",
            "word",
            "word_count",
        )
    )


def stream_windowed_word_counts(spark: SparkSession, first_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Hourly word counts per polar label by posting time, each window
    appended once final to ``<out_dir>/windows``."""
    first = _source(spark, first_dir, FEED_SCHEMA, files_per_batch)
    sink = os.path.join(out_dir, "windows")
    _run_to_file_sink(hourly_word_counts(first), sink, _checkpoint(out_dir))
    return spark.read.parquet(sink)


def stream_windowed_sentiment_volume(
    spark: SparkSession, first_dir: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Posts per 15-minute posting window and normalised label (null kept)."""
    first = _source(spark, first_dir, FEED_SCHEMA, files_per_batch)
    volume = (
        FD.with_label(on_time_posts(first))
        .groupBy(F.window("posted_at", "15 minutes"), "label")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .select(F.col("window.start").alias("window_start"), "label", "n_posts")
    )
    sink = os.path.join(out_dir, "volume")
    _run_to_file_sink(volume, sink, _checkpoint(out_dir))
    return spark.read.parquet(sink)


def stream_trending_words(
    spark: SparkSession, first_dir: str, out_dir: str, files_per_batch: int | None = None, k: int = 10
) -> DataFrame:
    """The ``k`` most used words per final hourly window and polar label.

    Windows are emitted once final, all rows of a window in the same
    micro-batch, so ranking each emitted batch is exact.
    """
    first = _source(spark, first_dir, FEED_SCHEMA, files_per_batch)
    tables = BatchTables(spark, os.path.join(out_dir, "trending"))

    def handle(windows: DataFrame, batch_id: int) -> None:
        top = C.top_per_group(windows, ["window_start", "sentiment"], k).select(
            "window_start", "sentiment", "rank", "word", "word_count"
        )
        tables.run(batch_id, lambda attempt: top.write.parquet(tables.path("top", batch_id, attempt)))

    _run_foreach_batch(hourly_word_counts(first), handle, _checkpoint(out_dir), mode="append")
    paths = [tables.path("top", b, a) for b, a in sorted(tables.commits.items())]
    schema = "window_start timestamp, sentiment string, rank int, word string, word_count bigint"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def negative_runs(first: DataFrame, hours: int = ALERT_HOURS) -> DataFrame:
    """One row when a topic's posts have been mostly negative for ``hours`` hours in a row.

    Closed hours are grouped again by overlapping windows that begin one hour
    earlier. A run is new if that hour was not negative, so it is reported once,
    as soon as its last needed hour is closed.
    """
    posts = FD.polar_posts(on_time_posts(first)).withColumn("topic", FD.normalised_topic("topic_name"))
    hourly = posts.groupBy(F.window("posted_at", "1 hour").alias("hour"), "topic").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("sentiment") == "negative").alias("n_negative")
    )
    counts = F.struct(F.col("hour.start").alias("start"), "n_posts", "n_negative")
    runs = hourly.where(F.col("n_negative") * 2 > F.col("n_posts")).groupBy(
        F.window(F.window_time("hour"), f"{hours + 1} hours", "1 hour").alias("span"), "topic"
    ).agg(F.collect_list(counts).alias("negative"))
    total = lambda name: F.aggregate("negative", F.lit(0).cast("long"), lambda sum_, hour: sum_ + hour[name])
    is_new = ~F.exists("negative", lambda hour: hour["start"] == F.col("span.start"))
    return runs.where((F.size("negative") == hours) & is_new).select(
        "topic", (F.col("span.start") + F.expr("INTERVAL 1 HOUR")).alias("started_at"), total("n_posts").alias("n_posts"), total("n_negative").alias("n_negative")
    )


def stream_negative_topic_alerts(spark: SparkSession, first_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Alerts on topics that stay mostly negative, each appended once to ``<out_dir>/alerts``."""
    sink = os.path.join(out_dir, "alerts")
    _run_to_file_sink(negative_runs(_source(spark, first_dir, FEED_SCHEMA, files_per_batch)), sink, _checkpoint(out_dir))
    return spark.read.parquet(sink)


def stream_polarity_upsert(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Per-word polarity kept up to date as count files arrive.

    The running per-word sums live in the state store; each batch upserts
    the changed words' full polarity rows, shares recomputed from the sums,
    into the persisted table. Words whose total is zero are not in the table;
    their sums stay in the state store, as a later file may change them.
    """
    lines = _source(spark, source_dir, COUNT_LINES_SCHEMA, files_per_batch)
    polarity = P.with_shares(P.pivot_polarity(P.valid_count_rows(lines.select("line"))))
    table = UpsertTable(spark, os.path.join(out_dir, "polarity"), ("word",), POLARITY_SCHEMA, keep=F.col("total_count") != 0)
    _run_foreach_batch(polarity, table.upsert, _checkpoint(out_dir))
    return table.read()


def stream_lookup_answers(
    spark: SparkSession, source_dir: str, polarity: DataFrame, out_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Answer arriving lookup requests against ``polarity`` as it is when the run starts.

    The table is written once, so that every batch reads the same rows.
    """
    polarity = materialize(polarity, "answering_polarity")
    requests = _source(spark, source_dir, LOOKUP_REQUESTS_SCHEMA, files_per_batch)
    answers = P.lookup_words(requests, polarity, split_heavy=False).select(
        "request_id", "query_word", "found", *P.POLARITY_COLUMNS[1:3], *P.POLARITY_COLUMNS[4:]
    )
    sink = os.path.join(out_dir, "answers")
    _run_to_file_sink(answers, sink, _checkpoint(out_dir))
    return spark.read.parquet(sink)
