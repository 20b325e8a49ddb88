"""How a sentiment classifier would have done, had it been in use all along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions.text import content_word_array
from sentiflow.operators import feed as FD
from sentiflow.plans.feed import polar_current_posts
from sentiflow.plans.sql import POLAR_POSTS_SQL, content_words_sql, utc_day_sql
from sentiflow.sources.workspace import materialize

#: Scores this close to zero are ties, which go to the positive side.
TIE = 1e-9


def _known_before(table: DataFrame, numbers: tuple[str, ...], *keys: str) -> DataFrame:
    """Each number's sum over earlier weeks, as ``<number>_all``, and over the first week alone, as ``<number>_first``."""
    before = Window.partitionBy(*keys).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    known = lambda value, name: F.coalesce(F.sum(value).over(before), F.lit(0)).alias(name)
    return table.select(
        *keys, "week", *[known(F.col(n), f"{n}_all") for n in numbers], *[known(F.when(F.col("in_first"), F.col(n)), f"{n}_first") for n in numbers]
    )


def _word_score(model: str) -> Column:
    """What a word adds to a post's score; nothing if the model has not seen it."""
    side = lambda name: F.ln((F.col(f"{name}_{model}") + 1) / (F.col(f"{name}_words_{model}") + F.col(f"vocabulary_{model}")))
    return F.when(F.col(f"positive_{model}") + F.col(f"negative_{model}") > 0, side("positive") - side("negative"))


def classifier_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, how many posts naive Bayes labels rightly: trained on all earlier weeks, and on the first week only.

    All weeks' models are one table: a word's counts before each week in which it is
    used. So there is one training for the whole history, not one for each week.
    """
    posts = polar_current_posts(spark, tables_dir, columns=("posted_at", "text")).where("posted_at is not null")
    posts = materialize(posts.select("tweet_id", "sentiment", FD.monday_of(FD.utc_day("posted_at")).alias("week"), content_word_array("text").alias("words")), "weekly_posts")
    in_first = (F.col("week") == F.lit(posts.agg(F.min("week")).first()[0])).alias("in_first")
    positive, negative = (F.count_if(F.col("sentiment") == side) for side in ("positive", "negative"))

    words = posts.select("week", "sentiment", F.explode("words").alias("word")).groupBy("word", "week").agg(positive.alias("positive"), negative.alias("negative"))
    is_new = F.col("week") == F.min("week").over(Window.partitionBy("word"))
    words = materialize(words.select("*", is_new.cast("long").alias("is_new"), in_first), "weekly_words")
    word_models = _known_before(words, ("positive", "negative"), "word")

    # One row for each week, so a single task puts them in order.
    totals = words.groupBy("week").agg(F.sum("positive").alias("positive_words"), F.sum("negative").alias("negative_words"), F.sum("is_new").alias("vocabulary"))
    weeks = posts.groupBy("week").agg(positive.alias("positive_posts"), negative.alias("negative_posts")).join(totals, "week", "left").fillna(0)
    weeks = _known_before(weeks.select("*", in_first), ("positive_posts", "negative_posts", "positive_words", "negative_words", "vocabulary"))
    weeks = F.broadcast(weeks.where("positive_posts_all + negative_posts_all > 0"))

    uses = posts.select("tweet_id", "week", "sentiment", F.explode_outer("words").alias("word")).join(word_models, ["word", "week"], "left").join(weeks, "week")
    scores = uses.groupBy("tweet_id", "week", "sentiment").agg(*[F.coalesce(F.sum(_word_score(m)), F.lit(0.0)).alias(m) for m in ("all", "first")])

    def right(model: str) -> Column:
        n_positive, n_negative = F.col(f"positive_posts_{model}"), F.col(f"negative_posts_{model}")
        score = F.col(model) + F.ln(F.try_divide(n_positive, n_negative))
        predicted = F.when(n_negative == 0, "positive").when(n_positive == 0, "negative").when(score >= -TIE, "positive").otherwise("negative")
        return F.count_if(predicted == F.col("sentiment"))

    results = scores.join(weeks, "week").groupBy(F.col("week").alias("week_start")).agg(
        F.count("*").alias("n_posts"), right("all").alias("n_correct"), right("first").alias("n_correct_first")
    )
    return results.withColumns({"accuracy": F.col("n_correct") / F.col("n_posts"), "accuracy_first": F.col("n_correct_first") / F.col("n_posts")})


CLASSIFIER_BACKTEST_SQL = f"""
WITH p AS (SELECT tweet_id, sentiment = 'positive' AS pos, CAST(date_trunc('week', {utc_day_sql('posted_at')}) AS DATE) AS week, {content_words_sql('text')} AS words
           FROM ({POLAR_POSTS_SQL}) WHERE posted_at IS NOT NULL),
     w AS (SELECT tweet_id, pos, week, unnest(words) AS word FROM p),
     k AS (SELECT DISTINCT week FROM p),
     tr AS (SELECT t.week, s.week AS seen, m FROM k t JOIN k s ON s.week < t.week, (VALUES ('all'), ('first')) AS v(m)
            WHERE m = 'all' OR s.week = (SELECT min(week) FROM k)),
     c AS (SELECT tr.week, m, word, count(*) FILTER (WHERE pos) AS a, count(*) FILTER (WHERE NOT pos) AS b FROM tr JOIN w ON w.week = seen GROUP BY ALL),
     t AS (SELECT week, m, sum(a) AS ta, sum(b) AS tb, count(*) AS v FROM c GROUP BY ALL),
     o AS (SELECT week, m, word, ln((a + 1) / (ta + v)) - ln((b + 1) / (tb + v)) AS odds FROM c JOIN t USING (week, m)),
     pr AS (SELECT tr.week, m, count(*) FILTER (WHERE pos) AS a, count(*) FILTER (WHERE NOT pos) AS b FROM tr JOIN p ON p.week = seen GROUP BY ALL),
     s AS (SELECT tweet_id, m, sum(odds) AS s FROM w JOIN o USING (week, word) GROUP BY ALL),
     r AS (SELECT p.week, m, pos = CASE WHEN b = 0 THEN true WHEN a = 0 THEN false ELSE ln(a / b) + coalesce(s, 0) >= -1e-9 END AS ok
           FROM p JOIN pr USING (week) LEFT JOIN s USING (tweet_id, m))
SELECT week AS week_start, count(*) FILTER (WHERE m = 'all') AS n_posts, count(*) FILTER (WHERE ok AND m = 'all') AS n_correct,
  count(*) FILTER (WHERE ok AND m = 'first') AS n_correct_first, n_correct / n_posts AS accuracy, n_correct_first / n_posts AS accuracy_first
FROM r GROUP BY week
"""
