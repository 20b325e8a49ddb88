"""The file jobs, from a raw text file to a lookup."""

import pytest
from pyspark.errors import AnalysisException

from sentiflow.plans.file_jobs import clean_files, count_files, look_up_in_files

# Made-up export lines.
RAW = 'group_id,topic_name,sentiment,text\n1,chess,Positive,"great, great fun"\r\n2,chess,Negative,great loss\n3,chess,Neutral,great\n'


def test_from_raw_file_to_answers(spark, tmp_path):
    raw, cleaned, counts = (str(tmp_path / name) for name in ("raw.csv", "cleaned", "counts"))
    (tmp_path / "raw.csv").write_text(RAW, newline="")
    requests = spark.createDataFrame([(1, " GREAT "), (2, "chess"), (3, "great"), (4, None)], "request_id long, word string")
    for _ in range(2):  # the second run replaces the files of the first
        clean_files(spark, raw, cleaned)
        assert {r.value for r in spark.read.text(cleaned).collect()} == {"sentiment,text", "Positive,great  great fun", "Negative,great loss"}
        count_files(spark, cleaned, counts)
        answers = {r.request_id: (r.found, r.positive_count, r.negative_count, r.positive_share) for r in look_up_in_files(spark, counts, requests).collect()}
        assert answers == {1: (True, 2, 1, "66.67"), 2: (False, None, None, None), 3: (True, 2, 1, "66.67"), 4: (False, None, None, None)}


def test_missing_input_is_reported(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        clean_files(spark, str(tmp_path / "absent"), str(tmp_path / "cleaned"))
    assert not (tmp_path / "cleaned").exists()
