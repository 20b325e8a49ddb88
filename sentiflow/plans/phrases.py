"""Phrases: what people repeat, and how posts use a phrase someone looks up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions.text import content_word_array, word_array
from sentiflow.operators.joins import join_salting_heavy_keys
from sentiflow.plans.feed import polar_current_posts
from sentiflow.plans.sql import POLAR_POSTS_SQL, words_sql
from sentiflow.sources.tables import LOOKUP_REQUESTS, read_table
from sentiflow.sources.workspace import materialize

MIN_GROUPS = 10

_POST = ("tweet_id", "group_id", "sentiment")


def _runs_of(words: str, at: F.Column, lengths: F.Column) -> F.Column:
    """One row for each of the ``lengths``: the words from the 0-based place ``at`` on, joined by spaces."""
    return F.explode(F.transform(lengths, lambda n: F.struct(n.alias("n_words"), F.array_join(F.slice(words, at + 1, n), " ").alias("phrase"))))


def _candidates(stretches: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Every run of ``shortest`` to ``longest`` words in the stretches, with its place in the post."""
    places = stretches.where(F.size("words") >= shortest).select(*_POST, "start", "words", F.explode(F.sequence(F.lit(0), F.size("words") - shortest)).alias("at"))
    lengths = F.sequence(F.lit(shortest), F.least(F.lit(longest), F.size("words") - F.col("at")))
    runs = places.select(*_POST, "start", "at", _runs_of("words", F.col("at"), lengths).alias("run"))
    return runs.select(*_POST, (F.col("start") + F.col("at")).alias("at"), "run.*")


def _repeated(candidates: DataFrame, min_groups: int) -> DataFrame:
    """The phrases found in ``min_groups`` groups or more, counted by post and group."""
    posts = candidates.select(*_POST, "n_words", "phrase").distinct()
    groups = posts.groupBy("phrase", "n_words", "group_id").agg(*[F.count_if(F.col("sentiment") == side).alias(side) for side in ("positive", "negative")])
    phrases = groups.groupBy("phrase", "n_words").agg(
        F.count("group_id").alias("n_groups"), F.sum("positive").alias("positive_posts"), F.sum("negative").alias("negative_posts")
    )
    return phrases.where(F.col("n_groups") >= min_groups)


def _stretches(places: DataFrame) -> DataFrame:
    """Phrases of one length that begin at adjacent places of a post, joined to stretches longer than one of them."""
    run = F.col("at") - F.row_number().over(Window.partitionBy("tweet_id").orderBy("at"))
    runs = places.withColumn("run", run).groupBy("tweet_id", "run").agg(
        *[F.first(c).alias(c) for c in _POST[1:]], F.array_sort(F.collect_list(F.struct("at", "phrase"))).alias("phrases")
    )
    following = F.transform(F.slice("phrases", 2, F.size("phrases")), lambda p: F.substring_index(p["phrase"], " ", -1))
    return runs.where(F.size("phrases") > 1).select(*_POST, F.col("phrases")[0]["at"].alias("start"), F.concat(F.split(F.col("phrases")[0]["phrase"], " "), following).alias("words"))


def repeated_phrases(spark: SparkSession, tables_dir: str, min_groups: int = MIN_GROUPS) -> DataFrame:
    """Phrases of two words or more that ``min_groups`` groups of reworded posts hold, with their positive and negative posts.

    A phrase that always comes with the same further word before or after it is
    left out for the longer one. Stop words are removed first.

    A phrase can only be common if all shorter ones in it are. So each pass looks
    only at the stretches of posts that consist of common phrases, at lengths up to
    twice those of the pass before; the number of passes grows with the logarithm
    of the longest common phrase.
    """
    posts = polar_current_posts(spark, tables_dir, columns=("group_id", "text"))
    stretches = materialize(posts.select(*_POST, F.lit(0).alias("start"), content_word_array("text").alias("words")), "phrase_stretches")
    found, shortest, longest = None, 2, 2
    while found is None or not stretches.isEmpty():
        candidates = _candidates(stretches, shortest, longest)
        repeated = materialize(_repeated(candidates, min_groups), "repeated_phrases")
        found = repeated if found is None else found.unionByName(repeated)
        whole = repeated.where(F.col("n_words") == longest).select("phrase")
        stretches = materialize(_stretches(candidates.where(F.col("n_words") == longest).join(whole, "phrase", "left_semi")), "phrase_stretches")
        shortest, longest = longest + 1, 2 * longest

    # What is left of a phrase without its first or last word says nothing new if as many groups hold it.
    without_first, without_last = F.expr("substring(phrase, instr(phrase, ' ') + 1)"), F.expr("substring(phrase, 1, length(phrase) - instr(reverse(phrase), ' '))")
    covered = found.where("n_words > 2").select(F.explode(F.array(without_first, without_last)).alias("phrase"), "n_groups")
    return found.join(covered, ["phrase", "n_groups"], "left_anti").select("phrase", "n_words", "n_groups", "positive_posts", "negative_posts")


def phrase_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup request answered by the positive and negative posts that hold its words next to each other.

    Stop words and contractions count like any other words. Posts are only cut into
    phrases of the lengths that were asked for (one number for each length). A phrase
    that a post repeats is dropped within the post, so that no task has to remember
    which posts hold which phrases.
    """
    words = F.when(F.size(word_array("word")) > 0, word_array("word"))
    requests = materialize(read_table(spark, tables_dir, LOOKUP_REQUESTS).select("request_id", F.array_join(words, " ").alias("phrase"), F.size(words).alias("n_words")), "phrase_requests")
    lengths = sorted(r.n_words for r in requests.where("phrase is not null").select("n_words").distinct().collect())

    posts = polar_current_posts(spark, tables_dir).select("sentiment", word_array("text").alias("words")).where(F.size("words") > 0)
    fitting = F.filter(F.lit(lengths).cast("array<int>"), lambda n: n <= F.size("words"))
    runs = F.transform(fitting, lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda at: F.array_join(F.slice("words", at, n), " ")))
    phrases = posts.select("sentiment", F.explode(F.array_distinct(F.flatten(runs))).alias("phrase"))
    asked = phrases.join(requests.select("phrase").distinct(), "phrase", "left_semi")
    posts_with = lambda side: F.count_if(F.col("sentiment") == side).alias(f"{side}_posts")
    answers = asked.groupBy(F.col("phrase").alias("_phrase")).agg(posts_with("positive"), posts_with("negative"))

    answered = join_salting_heavy_keys(requests, materialize(answers, "phrase_answers"), "phrase", "left", small_key="_phrase")
    positive, negative = (F.coalesce(f"{side}_posts", F.lit(0)) for side in ("positive", "negative"))
    return answered.select(
        "request_id",
        "phrase",
        (positive + negative > 0).alias("found"),
        positive.alias("positive_posts"),
        negative.alias("negative_posts"),
        F.try_divide(positive * 100.0, positive + negative).alias("positive_pct"),
    )


PHRASE_LOOKUP_SQL = f"""
WITH r AS (SELECT request_id, nullif(array_to_string({words_sql('word')}, ' '), '') AS phrase FROM lookup_requests),
     p AS (SELECT sentiment, ' ' || array_to_string({words_sql('text')}, ' ') || ' ' AS words FROM ({POLAR_POSTS_SQL})),
     a AS (SELECT phrase, count(*) FILTER (WHERE sentiment = 'positive') AS positive, count(*) FILTER (WHERE sentiment = 'negative') AS negative
           FROM (SELECT DISTINCT phrase FROM r) JOIN p ON contains(words, ' ' || phrase || ' ') GROUP BY phrase)
SELECT request_id, phrase, a.phrase IS NOT NULL AS found, coalesce(positive, 0) AS positive_posts,
  coalesce(negative, 0) AS negative_posts, positive / (positive + negative) * 100 AS positive_pct
FROM r LEFT JOIN a USING (phrase)
"""
