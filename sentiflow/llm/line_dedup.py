"""Removes lines that repeat an earlier line of the collection, exactly or up to one word.

Lines are compared by their words (the pieces between single spaces). Two
lines are near when one word was inserted, removed or replaced. Every line is
represented by its deletion neighbourhood: for each word, a hash of what
stands before and after it; and for each gap, a hash of its two sides. Near
lines share such a key and lines that share one are near, so the earliest line
of a key settles all its lines at once and no pairs have to be listed.

Only lines that can have a near partner get a neighbourhood. Of two near lines
the edit leaves at least half the words untouched on one side, so they agree
in their first or in their last words; lines that share neither end with any
other line are set aside beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.frames import once, possibly_in, with_lowest, with_shared
from sentiflow.sources.workspace import materialize

#: Shorter lines go only if they repeat exactly, since one word is a large part of them.
MIN_WORDS = 5

_BLOCK = 8


def _line_key(line: Column) -> Column:
    return F.struct(F.xxhash64(line), F.xxhash64(F.lit("line"), line)).alias("line_key")


def _end_keys(words: str) -> Column:
    """Hashes of the line's first and last words, as many as any near line shares on one side.

    The number of words is the greatest power of two that is at most half of
    the longer line, which may have one word more than this one; none for a single word.
    """
    both_ends = lambda size: f"xxhash64('first', {size}, slice({words}, 1, {size})), xxhash64('last', {size}, slice({words}, -greatest({size}, 1), {size}))"
    size, longer = (f"shiftright(shiftleft(1, length(bin({n}))), 2)" for n in (f"size({words})", f"size({words}) + 1"))
    return F.expr(f"if({size} = {longer}, array({both_ends(size)}), array({both_ends(size)}, {both_ends(longer)}))")


def _leading_hashes(words: Column) -> Column:
    """Hashes of the first 0, 1, ... n words; each block's hash goes on from the one before, so no word is read often."""

    def hashes(words: Column) -> Column:
        blocks = F.aggregate(
            F.sequence(F.lit(0), F.floor(F.size(words) / _BLOCK).cast("int")),
            F.array(F.lit(0).cast("long")),
            lambda done, b: F.concat(done, F.array(F.xxhash64(F.get(done, b), F.slice(words, b * _BLOCK + 1, _BLOCK)))),
        )
        return once(
            blocks,
            lambda done: F.transform(
                F.sequence(F.lit(0), F.size(words)),
                lambda i: F.xxhash64(F.get(done, F.floor(i / _BLOCK).cast("int")), F.slice(words, i - i % _BLOCK + 1, i % _BLOCK)),
            ),
        )

    return once(words, hashes)


def neighbourhood(words: Column) -> Column:
    """Keys of a line: one for each word left out, one for each gap between words."""

    def keys(before: Column, after: Column) -> Column:
        n = F.size(before) - 1
        without_word = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.get(before, i - 1), F.get(after, n - i)))
        at_gap = F.transform(F.sequence(F.lit(0), n), lambda i: F.xxhash64(F.get(before, i), F.get(after, n - i)))
        return F.array_distinct(F.concat(without_word, at_gap))

    return once(_leading_hashes(words), lambda before: once(_leading_hashes(F.reverse(words)), lambda after: keys(before, after)))


def within_one_word(left: Column, right: Column) -> Column:
    """Whether the edit distance of two word arrays, counted in words, is at most one."""
    to_end = F.greatest(F.size(left), F.size(right)) + 1
    same = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    place = F.array_position(same, False).cast("int")

    def rest(words: Column, start: Column) -> Column:
        return F.slice(words, start, to_end)

    return once(
        place,
        lambda at: (at == 0)
        | (rest(left, at + 1) == rest(right, at + 1))
        | (rest(left, at + 1) == rest(right, at))
        | (rest(left, at) == rest(right, at + 1)),
    )


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to remove: ``doc``, ``text_key``, ``line_no`` (from 0) and ``near``.

    A line goes if an equal line stands earlier in the collection, by document
    id and line number, or if an earlier line differs from it by one word
    (``near`` is then true). Rows that share an id and a text count as one
    document. Lines of fewer than ``min_words`` words are only compared for
    equality, and blank lines stay. Rows without an id or a text are neither
    changed nor compared.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text")).where("doc is not null and text is not null")
    lines = (
        texts.select("doc", "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.col("line").rlike(r"[^ \t-\r]"))
        .withColumn("words", F.split("line", " "))
        .select(
            F.struct("doc", "text_key", "line_no").alias("at"),
            _line_key(F.col("line")),
            F.when(F.size("words") >= min_words, _end_keys("words")).otherwise(F.array().cast("array<bigint>")).alias("ends"),
        )
    )
    lines = materialize(lines, "lines")
    firsts = materialize(lines.groupBy("line_key").agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("copies"), F.first("ends").alias("ends")), "distinct_lines")

    ends = with_shared(firsts.select("at", F.explode("ends").alias("end")), "end", "shared_ends")
    shared = with_lowest(ends, "end", "at", "earliest_of_end").select("at").distinct()
    wanted = materialize(shared.groupBy("at.doc", "at.text_key").agg(F.collect_list("at.line_no").alias("wanted")), "wanted_lines")
    near = (
        possibly_in(texts, "doc", wanted)
        .dropDuplicates(["doc", "text_key"])
        .join(wanted, ["doc", "text_key"])
        .select("doc", "text_key", F.explode(once(F.split("text", "\n"), lambda all_lines: F.transform("wanted", lambda n: F.struct(n.alias("line_no"), F.split(F.get(all_lines, n), " ").alias("words"))))).alias("line"))
        .select(F.struct("doc", "text_key", "line.line_no").alias("at"), "line.words")
    )
    near = materialize(near, "compared_lines")
    keys = materialize(near.select("at", F.explode(neighbourhood(F.col("words"))).alias("key")), "neighbourhoods")
    pairs = with_lowest(with_shared(keys, "key", "shared_keys"), "key", "at", "earliest_of_key").where("lowest < at").select("at", "lowest").distinct()
    pairs = materialize(pairs, "near_pairs")
    later, earlier = possibly_in(near, "at", pairs), near.select(F.col("at").alias("lowest"), F.col("words").alias("earlier"))
    verified = (
        pairs.join(later, "at")
        .join(possibly_in(earlier, "lowest", pairs), "lowest")
        .where(within_one_word(F.col("words"), F.col("earlier")))
        .select(_line_key(F.array_join("words", " ")), "at", F.lit(True).alias("near"))
    )
    repeated = firsts.where("copies > 1").select("line_key", "at", F.lit(False).alias("near")).union(verified)
    repeated = materialize(repeated.groupBy("line_key", F.col("at").alias("first")).agg(F.max("near").alias("near")), "repeated_lines")
    return possibly_in(lines, "line_key", repeated).join(repeated, "line_key").where("near or at > first").select("at.*", "near")


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and ``lines_removed``.

    See ``repeated_lines`` for what goes. Null texts stay null and documents
    stay rows, even if no line is left. A column that is already called
    ``lines_removed`` is replaced.
    """
    removed = (
        repeated_lines(docs, id_column, text_column, min_words)
        .groupBy(F.col("doc").alias("_doc"), F.col("text_key").alias("_text_key"))
        .agg(F.collect_set("line_no").alias("_removed"))
    )
    removed = materialize(removed, "removed_lines")
    kept = once(F.split(text_column, "\n"), lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_removed"), lambda n: F.get(lines, n)))
    docs = docs.drop("lines_removed").withColumns({"_doc": F.col(id_column), "_text_key": F.xxhash64(text_column)})
    unchanged = possibly_in(docs, "_doc", removed, others=True).withColumn("lines_removed", F.lit(0)).drop("_doc", "_text_key")
    return (
        possibly_in(docs, "_doc", removed)
        .join(removed, ["_doc", "_text_key"], "left")
        .withColumn(text_column, F.when(F.col("_removed").isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n")))
        .withColumn("lines_removed", F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")))
        .drop("_doc", "_text_key", "_removed")
        .union(unchanged)
    )
