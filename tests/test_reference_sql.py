"""Every job with a reference SQL statement agrees with it, row for row.

The statements run in DuckDB over the same parquet tables. Both the regular
small scale and the deliberately dirty copy (nulls, repeated rows and keys)
are checked.
"""

import os

import pytest

import oracle
from sentiflow.plans import backtest, bayes, count_files, exports, feed, history, hourly_repair, labelled, lexicon, pairs, phrases, timeline, topics

CASES = [
    (exports.drop_marked_lines, exports.DROP_MARKED_LINES_SQL),
    (exports.flatten_quotes, exports.FLATTEN_QUOTES_SQL),
    (exports.strip_leading_fields, exports.STRIP_LEADING_FIELDS_SQL),
    (exports.clean_corpus, exports.CLEAN_CORPUS_SQL),
    (exports.clean_whole_records, exports.CLEAN_WHOLE_RECORDS_SQL),
    (exports.export_line_rejects, exports.EXPORT_LINE_REJECTS_SQL),
    (exports.export_file_audit, exports.EXPORT_FILE_AUDIT_SQL),
    (exports.export_word_counts, exports.EXPORT_WORD_COUNTS_SQL),
    (exports.raw_to_polarity, exports.RAW_TO_POLARITY_SQL),
    (labelled.drop_header_lines, labelled.DROP_HEADER_LINES_SQL),
    (labelled.parse_labelled, labelled.PARSE_LABELLED_SQL),
    (labelled.sentiment_word_counts, labelled.SENTIMENT_WORD_COUNTS_SQL),
    (labelled.count_preview, labelled.COUNT_PREVIEW_SQL),
    (labelled.top_words_per_sentiment, labelled.TOP_WORDS_PER_SENTIMENT_SQL),
    (labelled.merged_label_word_counts, labelled.MERGED_LABEL_WORD_COUNTS_SQL),
    (labelled.labelled_line_rejects, labelled.LABELLED_LINE_REJECTS_SQL),
    (labelled.labelled_file_audit, labelled.LABELLED_FILE_AUDIT_SQL),
    (count_files.valid_count_rows, count_files.VALID_COUNT_ROWS_SQL),
    (count_files.count_line_quarantine, count_files.COUNT_LINE_QUARANTINE_SQL),
    (count_files.files_word_polarity, count_files.WORD_POLARITY_SQL),
    (count_files.lookup_words, count_files.LOOKUP_WORDS_SQL),
    (count_files.lookup_best, count_files.LOOKUP_BEST_SQL),
    (count_files.count_file_audit, count_files.COUNT_FILE_AUDIT_SQL),
    (count_files.lookup_demand, count_files.LOOKUP_DEMAND_SQL),
    (count_files.count_file_merge, count_files.COUNT_FILE_MERGE_SQL),
    (count_files.lookup_suggestions, count_files.LOOKUP_SUGGESTIONS_SQL),
    (feed.current_posts, feed.CURRENT_POSTS_REFERENCE_SQL),
    (feed.keep_polar_posts, feed.KEEP_POLAR_POSTS_SQL),
    (feed.tokenize_posts, feed.TOKENIZE_POSTS_SQL),
    (feed.remove_stop_words, feed.REMOVE_STOP_WORDS_SQL),
    (feed.feed_word_counts, feed.FEED_WORD_COUNTS_SQL),
    (feed.feed_report_order, feed.FEED_REPORT_ORDER_SQL),
    (feed.feed_to_count_file, feed.FEED_TO_COUNT_FILE_SQL),
    (feed.class_adjusted_polarity, feed.CLASS_ADJUSTED_POLARITY_SQL),
    (feed.feed_pivot_polarity, feed.PIVOT_POLARITY_SQL),
    (feed.feed_polarity_share, feed.POLARITY_SHARE_SQL),
    (feed.label_spelling_report, feed.LABEL_SPELLING_REPORT_SQL),
    (feed.duplicate_delivery_report, feed.DUPLICATE_DELIVERY_REPORT_SQL),
    (feed.group_label_conflicts, feed.GROUP_LABEL_CONFLICTS_SQL),
    (feed.vocabulary_size, feed.VOCABULARY_SIZE_SQL),
    (feed.post_length_stats, feed.POST_LENGTH_STATS_SQL),
    (feed.most_polar_words, feed.MOST_POLAR_WORDS_SQL),
    (feed.feed_word_lookup, feed.FEED_WORD_LOOKUP_SQL),
    (topics.word_counts_by_topic, topics.WORD_COUNTS_BY_TOPIC_SQL),
    (topics.top_words_by_topic, topics.TOP_WORDS_BY_TOPIC_SQL),
    (topics.topic_sentiment_mix, topics.TOPIC_SENTIMENT_MIX_SQL),
    (topics.topic_word_polarity, topics.TOPIC_WORD_POLARITY_SQL),
    (topics.topic_emerging_words, topics.TOPIC_EMERGING_WORDS_SQL),
    (topics.topic_sentiment_shift, topics.TOPIC_SENTIMENT_SHIFT_SQL),
    (lexicon.label_noise_groups, lexicon.LABEL_NOISE_GROUPS_SQL),
    (timeline.daily_word_counts, timeline.DAILY_WORD_COUNTS_SQL),
    (timeline.daily_sentiment_volume, timeline.DAILY_SENTIMENT_VOLUME_SQL),
    (timeline.weekly_word_trend, timeline.WEEKLY_WORD_TREND_SQL),
    (timeline.late_arrival_report, timeline.LATE_ARRIVAL_REPORT_SQL),
    (hourly_repair.hourly_count_repair, hourly_repair.HOURLY_COUNT_REPAIR_SQL),
    (history.lookup_as_of_request, history.LOOKUP_AS_OF_REQUEST_SQL),
    (timeline.emerging_words, timeline.EMERGING_WORDS_SQL),
    (pairs.bigram_counts, pairs.BIGRAM_COUNTS_SQL),
    (pairs.word_cooccurrence, pairs.WORD_COOCCURRENCE_SQL),
    (lexicon.tweet_polarity_score, lexicon.TWEET_POLARITY_SCORE_SQL),
    (lexicon.lexicon_agreement, lexicon.LEXICON_AGREEMENT_SQL),
    (lexicon.polarity_drift, lexicon.POLARITY_DRIFT_SQL),
    (bayes.naive_bayes_word_weights, bayes.NAIVE_BAYES_WORD_WEIGHTS_SQL),
    (bayes.naive_bayes_predictions, bayes.NAIVE_BAYES_PREDICTIONS_SQL),
    (backtest.classifier_backtest, backtest.CLASSIFIER_BACKTEST_SQL),
    (phrases.phrase_lookup, phrases.PHRASE_LOOKUP_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, oracle.duck_connection(path)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    path, con = tables
    got = oracle.spark_rows(job(spark, path))
    want = oracle.duck_rows(con, sql)
    assert got == want, oracle.diff(got, want)
