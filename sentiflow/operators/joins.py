"""Joins on a key that may be very unevenly spread, such as a word.

In a shuffle join every row of one key goes to one task, so a word used in
a third of all posts would make one task do a third of the work. Here the
heavy keys of the large side are found first with a partial aggregate; a key is heavy when it holds at least ``hot_share`` of
the rows, so there are at most ``1 / hot_share`` of them. Those keys are
salted: their rows are spread over several shuffle partitions and the
small side's matching rows are copied to each, a bounded number of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001
SALTS = 32


def heavy_keys(df: DataFrame, key: str, hot_share: float = HOT_SHARE) -> list:
    """Keys holding at least ``hot_share`` of ``df``'s rows (at most
    ``1 / hot_share`` values; nulls never count).

    One job: the key counts feed both the top keys and their total, whose
    shuffle Spark reuses. Which keys count as heavy only affects how the
    join is planned, never its result, so ``df`` may be a sample.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    limit = max(1, int(1 / hot_share))
    top = counts.orderBy(F.col("_n").desc()).limit(limit).withColumn("_total", F.lit(False))
    total = counts.agg(F.sum("_n").alias("_n")).select(
        F.lit(None).cast(counts.schema[key].dataType).alias(key), "_n", F.lit(True).alias("_total")
    )
    rows = top.unionByName(total).collect()
    grand = sum(r["_n"] or 0 for r in rows if r["_total"])
    return [r[key] for r in rows if not r["_total"] and grand and r["_n"] >= hot_share * grand]


def join_salting_heavy_keys(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    hot_share: float = HOT_SHARE,
    small_key: str | None = None,
    extra: Column | None = None,
    heavy: list | None = None,
    salt_by: tuple[str, ...] | None = None,
    salts: int = SALTS,
) -> DataFrame:
    """``big`` joined to ``small`` on ``big[key] == small[small_key]``.

    ``small`` must hold few rows per key (one, for the word tables here).
    ``how`` is ``inner``, ``left`` or ``left_semi``; ``extra`` is an added
    join condition on ``big``'s columns. ``heavy`` lists the heavy keys when
    the caller found them more cheaply (for example from a sample of the
    raw input); by default they are counted on ``big``.

    Rows of a heavy key get a salt in ``0 .. salts - 1`` from a hash of the
    ``salt_by`` columns, and the small side's rows of heavy keys are copied
    once per salt, so each heavy key is spread over ``salts`` shuffle
    partitions; every other row has salt 0. ``big`` is read once, the copies
    are bounded by ``len(heavy) * salts`` rows, and the result has the same
    rows as the plain join whatever keys are treated as heavy.
    """
    small_key = small_key or key
    hot = heavy if heavy is not None else heavy_keys(big, key, hot_share)
    if not hot:
        cond = big[key] == small[small_key]
        return big.join(small, cond & extra if extra is not None else cond, how)
    hashed = [F.col(c) for c in (salt_by or big.columns)]
    salted_big = big.withColumn(
        "_salt", F.when(F.col(key).isin(*hot), F.pmod(F.xxhash64(*hashed), F.lit(salts))).otherwise(F.lit(0))
    )
    replicas = F.when(F.col(small_key).isin(*hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn("_salt_s", F.explode(replicas))
    cond = (salted_big[key] == salted_small[small_key]) & (salted_big["_salt"] == salted_small["_salt_s"])
    if extra is not None:
        cond = cond & extra
    joined = salted_big.join(salted_small, cond, how).drop("_salt")
    return joined if how in ("left_semi", "left_anti", "semi", "anti") else joined.drop("_salt_s")
