"""Learned sentiment models over the words of polar posts.

Naive Bayes is pure counting: per-class word counts, class totals and the
vocabulary size, combined with add-one smoothing. The logistic classifier
uses Spark ML on hashed word-count vectors (no vocabulary is collected on the
driver) and is trained by distributed L-BFGS.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import content_word_array
from sentiflow.operators import feed as FD
from sentiflow.plans.count_files import files_word_polarity
from sentiflow.plans.feed import feed_current_posts, polar_current_posts
from sentiflow.plans.lexicon import score_posts
from sentiflow.plans.sql import POLAR_POSTS_SQL, POST_WORDS_SQL
from sentiflow.sources.workspace import materialize

HELD_OUT_MODULUS = 10
HASH_FEATURES = 1 << 18
LOGISTIC_ITERATIONS = 50
LOGISTIC_REG = 0.01


def is_held_out(tweet_id: str = "tweet_id"):
    return F.pmod(F.col(tweet_id), F.lit(HELD_OUT_MODULUS)) == 0


def word_weights(posts: DataFrame) -> DataFrame:
    """Multinomial naive Bayes log-likelihoods per word of polar ``posts``.

    The two class totals and the vocabulary size are three numbers, fetched
    with one aggregate and used as literals. The word counts are written
    first, so that they are counted once, and so that adaptive execution can
    split a later join for a word that many posts use.
    """
    counts = FD.post_words(posts, keep=("sentiment",)).groupBy("word").agg(
        F.count(F.when(F.col("sentiment") == "positive", 1)).alias("n_pos"),
        F.count(F.when(F.col("sentiment") == "negative", 1)).alias("n_neg"),
    )
    counts = materialize(counts, "class_word_counts")
    totals = counts.agg(
        F.coalesce(F.sum("n_pos"), F.lit(0)).alias("n_pos"),
        F.coalesce(F.sum("n_neg"), F.lit(0)).alias("n_neg"),
        F.count(F.lit(1)).alias("v"),
    ).first()
    pos_den = F.lit(float(totals["n_pos"] + totals["v"]))
    neg_den = F.lit(float(totals["n_neg"] + totals["v"]))
    return counts.select(
        "word",
        F.log((F.col("n_pos") + 1) / pos_den).alias("log_p_positive"),
        F.log((F.col("n_neg") + 1) / neg_den).alias("log_p_negative"),
    ).withColumn("log_odds", F.col("log_p_positive") - F.col("log_p_negative"))


def naive_bayes_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-word class log-likelihoods of naive Bayes on all polar current posts."""
    return word_weights(polar_current_posts(spark, tables_dir))


def naive_bayes_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    """Score ``test`` posts with a model fitted on ``train`` posts."""
    priors = train.agg(
        F.count(F.when(F.col("sentiment") == "positive", 1)).alias("pos"),
        F.count(F.when(F.col("sentiment") == "negative", 1)).alias("neg"),
    ).first()
    n = priors["pos"] + priors["neg"]
    prior = (math.log(priors["pos"] / n) if priors["pos"] else float("-inf")) - (
        math.log(priors["neg"] / n) if priors["neg"] else float("-inf")
    )
    weights = word_weights(train).select(F.col("word").alias("_w"), "log_odds")
    occ = FD.post_words(test, keep=("tweet_id",)).groupBy("tweet_id", "word").agg(F.count(F.lit(1)).alias("_n"))
    joined = occ.join(weights, occ["word"] == weights["_w"])
    sums = joined.groupBy("tweet_id").agg(F.sum(F.col("_n") * F.col("log_odds")).alias("_s"))
    scored = test.select("tweet_id", "sentiment").join(sums, "tweet_id", "left")
    score = F.lit(prior) + F.coalesce(F.col("_s"), F.lit(0.0))
    return scored.select("tweet_id", "sentiment", score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0, F.lit("positive")).otherwise(F.lit("negative"))
    )


def naive_bayes_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on posts whose id is not a multiple of ten, label the rest."""
    posts = materialize(polar_current_posts(spark, tables_dir), "polar_posts")
    return naive_bayes_scores(posts.filter(~is_held_out()), posts.filter(is_held_out()))


def _features(posts: DataFrame) -> DataFrame:
    return HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES).transform(
        posts.withColumn("words", F.coalesce(content_word_array("text"), F.array().cast("array<string>")))
    )


def fit_logistic(train: DataFrame):
    data = _features(train).withColumn("label", (F.col("sentiment") == "positive").cast("double"))
    model = LogisticRegression(maxIter=LOGISTIC_ITERATIONS, regParam=LOGISTIC_REG, elasticNetParam=0.0)
    return model.fit(data)


def logistic_scores(model, posts: DataFrame) -> DataFrame:
    out = model.transform(_features(posts))
    return out.select(
        "tweet_id",
        "sentiment",
        vector_to_array("probability")[1].alias("p_positive"),
        F.when(F.col("prediction") == 1.0, F.lit("positive")).otherwise(F.lit("negative")).alias("predicted"),
    )


def logistic_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit logistic regression on polar current posts and score every current
    post: ``tweet_id, sentiment`` (normalised, null kept), ``p_positive`` and
    ``predicted``."""
    model = fit_logistic(polar_current_posts(spark, tables_dir))
    posts = FD.with_label(feed_current_posts(spark, tables_dir, ("sentiment", "text"))).withColumn(
        "sentiment", F.col("label")
    )
    return logistic_scores(model, posts.drop("label"))


def classifier_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision and recall (positive class) on the held-out tenth
    for naive Bayes, logistic regression and the count-file lexicon label.

    Posts the lexicon cannot score count as wrong for it; ``n_predicted``
    says how many it did score.
    """
    posts = materialize(polar_current_posts(spark, tables_dir), "polar_posts")
    train, test = posts.filter(~is_held_out()), posts.filter(is_held_out())
    nb = naive_bayes_scores(train, test).select("tweet_id", "sentiment", "predicted")
    lr = logistic_scores(fit_logistic(train), test).select("tweet_id", "sentiment", "predicted")
    lex = (
        score_posts(test, files_word_polarity(spark, tables_dir))
        .join(test.select("tweet_id", "sentiment"), "tweet_id")
        .select("tweet_id", "sentiment", F.col("lexicon_label").alias("predicted"))
    )
    parts = [
        m.withColumn("method", F.lit(name)) for name, m in (("naive_bayes", nb), ("logistic", lr), ("lexicon", lex))
    ]
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    pos, pred = F.col("sentiment") == "positive", F.col("predicted") == "positive"
    tp = F.count(F.when(pos & pred, 1))
    return allp.groupBy("method").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count("predicted").alias("n_predicted"),
        (F.count(F.when(F.col("predicted") == F.col("sentiment"), 1)) / F.count(F.lit(1))).alias("accuracy"),
        (tp / F.nullif(F.count(F.when(pred, 1)), F.lit(0))).alias("precision"),
        (tp / F.nullif(F.count(F.when(pos, 1)), F.lit(0))).alias("recall"),
    )


def _weights_sql(posts_sql: str) -> str:
    return f"""
WITH c AS (SELECT word, count(*) FILTER (WHERE sentiment = 'positive') AS n_pos,
                  count(*) FILTER (WHERE sentiment = 'negative') AS n_neg
           FROM ({posts_sql}) p JOIN ({POST_WORDS_SQL}) w USING (tweet_id) GROUP BY word),
     t AS (SELECT sum(n_pos) AS np, sum(n_neg) AS nn, count(*) AS v FROM c)
SELECT word, ln((n_pos + 1) / (np + v)) AS log_p_positive, ln((n_neg + 1) / (nn + v)) AS log_p_negative,
  ln((n_pos + 1) / (np + v)) - ln((n_neg + 1) / (nn + v)) AS log_odds
FROM c, t
"""


NAIVE_BAYES_WORD_WEIGHTS_SQL = _weights_sql(POLAR_POSTS_SQL)

_TRAIN_SQL = f"SELECT * FROM ({POLAR_POSTS_SQL}) WHERE tweet_id % 10 <> 0"
_TEST_SQL = f"SELECT * FROM ({POLAR_POSTS_SQL}) WHERE tweet_id % 10 = 0"

NAIVE_BAYES_PREDICTIONS_SQL = f"""
WITH wt AS ({_weights_sql(_TRAIN_SQL)}),
     pr AS (SELECT ln(count(*) FILTER (WHERE sentiment = 'positive') / count(*))
                 - ln(count(*) FILTER (WHERE sentiment = 'negative') / count(*)) AS prior FROM ({_TRAIN_SQL})),
     s AS (SELECT w.tweet_id, sum(wt.log_odds) AS s FROM ({POST_WORDS_SQL}) w JOIN wt USING (word) GROUP BY 1),
     t AS (SELECT t.tweet_id, t.sentiment, pr.prior + coalesce(s.s, 0) AS score
           FROM ({_TEST_SQL}) t CROSS JOIN pr LEFT JOIN s USING (tweet_id))
SELECT tweet_id, sentiment, score, CASE WHEN score >= 0 THEN 'positive' ELSE 'negative' END AS predicted FROM t
"""
