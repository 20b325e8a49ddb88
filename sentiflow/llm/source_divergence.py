"""How the sources of a language differ in their words.

Within a language, a source gives every kept term a smoothed share ``p``, in parts
of a thousand million. Two shares ``p`` and ``q`` lie ``(p - q)^2 / (p + q)`` apart,
rounded down; a pair of sources is as far apart as all its terms together.

Shares depend on a term's count alone, so pairs of sources are compared by counts
and not by terms: for every source and count there is a bitmap of the terms with
that count. Two bitmaps of different sources that are combined with AND hold the
terms with one count here and another there; their ones are counted and multiplied
by that cell's distance. Terms that a source lacks have no bitmap. What they add
follows from the numbers of terms with each count. Terms are numbered by falling
use, so that the terms of a bitmap's word have few different counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.llm import batches
from sentiflow.sources.workspace import materialize

#: A term is kept in a language if at least so many of its documents hold it.
LEAST_DOCUMENTS = 10

#: Terms listed for each source.
TOP_TERMS = 10

#: All shares of a source and language together.
WHOLE = 1_000_000_000

#: Different terms that a task counts before it passes its counts on.
_COUNTED = 1 << 18

#: Bitmap words that are compared in one group; each covers 64 terms.
_WORDS = 64

#: Cells of counts that are compared together.
_CELLS = 1 << 20

# Letters of ASCII in lower case and all bytes beyond ASCII stay; every other byte separates terms.
_TERM_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def _count_terms(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of each term for each language and source, in parts."""
    uses, documents = defaultdict(Counter), defaultdict(Counter)

    def counted() -> pa.RecordBatch:
        parts = [(*group, term, n, documents[group][term]) for group, terms in uses.items() for term, n in terms.items()]
        columns = zip(*parts, strict=True) if parts else [[]] * 5
        uses.clear(), documents.clear()
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays([*arrays[:2], arrays[2].cast(pa.string()), *arrays[3:]], ["lang", "source", "term", "uses", "documents"])

    for batch in rows:
        for lang, source, text in zip(*(batches.column(batch, name) for name in ("lang", "source", "text")), strict=True):
            terms = text.as_py().encode().translate(_TERM_BYTES).split(b" ")
            group = lang.as_py(), source.as_py()
            uses[group].update(terms)
            documents[group].update(set(terms))
            uses[group].pop(b"", None)
        if sum(map(len, uses.values())) > _COUNTED:
            yield counted()
    yield counted()


def distance(p: Column, q: Column) -> Column:
    """Distance of two shares, as a whole number."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _share(uses: Column, total: str, terms: str) -> Column:
    """A count's smoothed share, never 0; decimals keep large products exact."""
    wide = lambda value: value.cast("decimal(20,0)")
    return 1 + F.call_function("div", wide(uses + 2) * F.lit(WHOLE).cast("decimal(10,0)"), wide(F.col(total) + 2 * F.col(terms)))


def _compare_counts(key: tuple, rows: pa.Table) -> pa.Table:
    """For each pair of sources, the distance that their shared terms add to that of terms they lack.

    ``rows`` holds one language's bitmap words for some thousand terms.
    """
    lang = key[0].as_py()
    rows = rows.sort_by([("word", "ascending"), ("source", "ascending")])
    names, source = np.unique(rows["source"].to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
    p, none, bits, word = (rows[name].to_numpy() for name in ("p", "p_none", "bits", "word"))
    bits = bits.view(np.uint64)
    total = np.zeros((len(names), len(names)), dtype=np.int64)
    apart = lambda a, b: (a - b) ** 2 // (a + b)
    starts = np.flatnonzero(np.diff(word, prepend=word[0] - 1))
    for begin, end in zip(starts, [*starts[1:], len(word)], strict=True):
        others = slice(begin, end)
        cuts = np.flatnonzero(np.diff(source[others], prepend=-1))
        step = max(1, _CELLS // (end - begin))
        for first in range(begin, end, step):
            some = slice(first, min(first + step, end))
            i, j = np.nonzero(bits[some, None] & bits[None, others])
            terms = np.bitwise_count(bits[some][i] & bits[others][j]).astype(np.int64)
            a, b, a_none, b_none = p[some][i], p[others][j], none[some][i], none[others][j]
            cells = np.zeros((some.stop - first, end - begin), dtype=np.int64)
            cells[i, j] = terms * (apart(a, b) - apart(a, b_none) - apart(a_none, b) + apart(a_none, b_none))
            np.add.at(total, (source[some, None], source[others][cuts][None, :]), np.add.reduceat(cells, cuts, axis=1))
    one, other = np.nonzero(total)
    return pa.table({"lang": pa.array([lang] * len(one), pa.string()), "source": pa.array(names[one], pa.string()), "item": pa.array(names[other], pa.string()), "value": total[one, other]})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for all sources of all languages.

    Part ``pair`` lists every other source of the language, the farthest first.
    Part ``term`` lists the terms that the source uses more than its language does,
    those that stand out most first, up to ``top_terms``. Equal values are ordered
    by item. Terms are runs of letters and of any signs beyond ASCII; only A to Z
    are put in lower case. A term that fewer than ``least_documents`` of a
    language's documents hold plays no part in it. Null languages, sources and
    texts count as empty ones. A source without kept terms has no terms listed but
    is compared with the others.
    """
    names = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]
    counted = docs.select(*names, "text").mapInArrow(_count_terms, "lang string, source string, term string, uses long, documents long")
    counted = materialize(counted.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")), "source_terms")

    kept = counted.groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
    kept = kept.drop("documents").orderBy("lang", F.desc("lang_uses"), "term").withColumn("id", F.monotonically_increasing_id())
    kept = materialize(kept, "kept_terms")
    uses = materialize(counted.drop("documents").join(kept, ["lang", "term"]), "kept_source_terms")

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_uses").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = docs.select(*names).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = materialize(groups.withColumn("p_none", F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms"))), "source_totals")

    shares = uses.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("uses"), "total", "terms"))
    q = _share(F.col("lang_uses"), "lang_total", "terms")
    terms = shares.withColumn("q", q).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))

    word = F.shiftright("id", 6).alias("word")
    bits = F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("bits")
    bitmaps = materialize(shares.groupBy("lang", "source", "p", "p_none", word).agg(bits), "bitmaps")
    chunk = F.floor(F.col("word") / _WORDS).alias("chunk")
    shared = bitmaps.groupBy("lang", chunk).applyInArrow(_compare_counts, "lang string, source string, item string, value long")

    # Against a source that lacks all terms: each count's distance from a count of none, beyond that of two counts of none.
    others = groups.select("lang", F.col("source").alias("item"), F.col("p_none").alias("q_none"))
    apart = distance(F.col("p_none"), F.col("q_none"))
    levels = bitmaps.groupBy("lang", "source", "p", "p_none").agg(F.sum(F.bit_count("bits")).alias("n"))
    alone = levels.join(others, "lang").select("lang", "source", "item", (F.col("n") * (distance(F.col("p"), F.col("q_none")) - apart)).alias("value"))
    neither = groups.join(others, "lang").select("lang", "source", "item", F.coalesce(F.col("terms") * apart, F.lit(0)).alias("value"))
    both_ways = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = neither.union(alone).union(both_ways).union(shared).where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(terms.select("*", rank).where(F.col("rank") <= top_terms))
