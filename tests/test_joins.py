"""The salted heavy-key join returns exactly the rows of the plain join."""

import pytest
from pyspark.sql import functions as F

from sentiflow.operators.joins import heavy_keys, join_salting_heavy_keys


@pytest.fixture
def sides(spark):
    # A third of the big side has key "hot"; some keys are null or absent on the small side.
    big = spark.range(3000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("key"),
    )
    small = spark.createDataFrame([("hot", 1.5)] + [(f"k{i}", float(i)) for i in range(0, 50, 2)], "w string, v double")
    return big, small


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_same_rows_as_plain_join(sides, how):
    big, small = sides
    plain = big.join(small, big["key"] == small["w"], how)
    split = join_salting_heavy_keys(big, small, "key", how, small_key="w")
    assert _rows(split.select(*plain.columns)) == _rows(plain)


def test_heavy_keys_found_and_bounded(sides):
    big, _ = sides
    assert heavy_keys(big, "key", hot_share=0.2) == ["hot"]
    assert len(heavy_keys(big, "key", hot_share=0.01)) <= 100


def test_extra_condition_and_given_keys(sides, spark):
    big, small = sides
    extra = F.col("id") > 1500
    plain = big.join(small, (big["key"] == small["w"]) & extra, "left")
    split = join_salting_heavy_keys(big, small, "key", "left", small_key="w", extra=extra, heavy=["hot", "k2"])
    assert _rows(split.select(*plain.columns)) == _rows(plain)
