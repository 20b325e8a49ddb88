"""Aligns the tokens that two tokenizers make of the same text.

Both tokenizers' tokens are laid over the bytes of a space and the text. Where a
token of each ends at the same byte, a group closes: the smallest stretches that
both cut out whole. Every pair of tokens within a group is a link. How many
documents hold a pair of ids linked tells how well the two ids translate.

Ends that both share are found by galloping: each end of the shorter list is
looked for in the longer one from the start of its own word on, in doubling steps
and then by halving. The places of the shared ends cut both lists into groups.

Neither tokenizer has tokens that run from a word into the space after it, so
texts are aligned word by word. Words repeat a great deal: a worker aligns each
one once and looks it up afterwards.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.byte_bpe import PATTERN, read_ranks
from sentiflow.sources.workspace import materialize

#: Aligned words that a worker remembers before it starts afresh.
REMEMBERED = 1 << 19

#: Pairs whose counts are sent to every task, the most common ones; the others are joined.
SHARED_PAIRS = 1 << 20

#: Groups with more links than this count each pair of ids once, with its number of links.
_WIDE = 64

_WORD_END = re.compile(r"(?<=\S) ")
_DOCUMENTS = 64


def first_at_least(values: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Place of the first of the ascending ``values`` that isn't below each wanted one, looked for from ``start`` on.

    The steps double until they pass the wanted value; halving finds the place
    within the last step. Places beyond the list mean that there is none.
    """
    size = len(values)
    low, high, step = start.copy(), start.copy(), 1
    going = np.flatnonzero(low < size)
    while len(going := going[values[high[going]] < wanted[going]]):
        low[going] = high[going] + 1
        high[going] = high[going] + step
        high[going[high[going] >= size]] = size
        going, step = going[high[going] < size], 2 * step
    while len(going := np.flatnonzero(low < high)):
        middle = (low[going] + high[going]) // 2
        below = values[middle] < wanted[going]
        low[going[below]], high[going[~below]] = middle[below] + 1, middle[~below]
    return low


def shared_ends(left: np.ndarray, right: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both ascending lists of the values that they share.

    The starts say where each word begins in the lists.
    """
    if len(left) > len(right):
        return shared_ends(right, left, right_starts, left_starts)[::-1]
    sizes = np.diff(np.append(left_starts, len(left)))
    found = first_at_least(right, left, np.repeat(right_starts, sizes))
    same = np.flatnonzero(found < len(right))
    same = same[right[found[same]] == left[same]]
    return same, found[same]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and where each list starts in it."""
    sizes = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    return np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=int(sizes.sum())), np.cumsum(sizes) - sizes


class Aligner:
    """Aligns texts inside a task; built from a byte vocabulary's ranks and a piece model's bytes."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes) -> None:
        self._ranks, self._pieces = ranks, pieces
        self._known: dict[str, tuple | None] = {}

    def __reduce__(self) -> tuple:
        return Aligner, (self._ranks, self._pieces)

    @cached_property
    def _left(self):
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self._ranks, special_tokens={})

    @cached_property
    def _right(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self._pieces)

    @cached_property
    def _left_bytes(self) -> np.ndarray:
        table = np.full(max(self._ranks.values()) + 1, b"", dtype=object)
        for token, rank in self._ranks.items():
            table[rank] = token
        return table

    @cached_property
    def _right_bytes(self) -> np.ndarray:
        names = [self._right.id_to_piece(k) for k in range(self._right.get_piece_size())]
        table = np.empty(len(names), dtype=object)
        table[:] = [bytes([int(x[3:5], 16)]) if self._right.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(names)]
        return table

    @cached_property
    def _names(self) -> tuple[np.ndarray, ...]:
        """Ids as text, followed by a comma, or by what closes a group's half."""
        sizes = ((len(self._left_bytes), ",|"), (len(self._right_bytes), ",;"))
        return tuple(np.array([f"{k}{sign}" for k in range(size)], dtype=object) for size, signs in sizes for sign in signs)

    @cached_property
    def _lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.fromiter(map(len, table), dtype=np.int64, count=len(table)) for table in (self._left_bytes, self._right_bytes))

    def _learn(self, words: list[str]) -> None:
        """Align new words and remember them; null for a word whose bytes a tokenizer changes."""
        encode = self._left.encode_ordinary
        left, right = [encode(f" {word}") for word in words], self._right.encode(words, num_threads=1)
        for k, word in enumerate(words):
            if not word:  # a space on its own, which the piece model leaves out
                right[k] = [self._right.piece_to_id("▁")]
        if b"".join(self._right_bytes[_flat(right)[0]]) != "".join(f" {word}" for word in words).encode():
            same = [b"".join(self._right_bytes[ids]) == f" {word}".encode() for word, ids in zip(words, right, strict=True)]
            self._known.update((word, None) for word, kept in zip(words, same, strict=True) if not kept)
            words, left, right = ([x for x, kept in zip(values, same, strict=True) if kept] for values in (words, left, right))
        if words:
            self._known.update(zip(words, self._align(left, right), strict=True))

    def _align(self, left: list[list[int]], right: list[list[int]]) -> Iterator[tuple]:
        """For each word: its groups as text, numbers of left ids, right ids, groups and links, and its pairs with their uses."""
        (a, a_starts), (b, b_starts) = _flat(left), _flat(right)
        a_ends, b_ends = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        a_last, b_last = shared_ends(a_ends, b_ends, a_starts, b_starts)
        a_first, b_first = np.append(0, a_last[:-1] + 1), np.append(0, b_last[:-1] + 1)
        n_a, n_b = a_last - a_first + 1, b_last - b_first + 1
        links = n_a * n_b

        # The text of all groups in order: a group's left ids stand after the right ids of the groups before it.
        comma_a, last_a, comma_b, last_b = self._names
        text = np.empty(len(a) + len(b), dtype=object)
        at_a, at_b = np.arange(len(a)) + np.repeat(b_first, n_a), np.arange(len(b)) + np.repeat(a_last + 1, n_b)
        text[at_a], text[at_b] = comma_a[a], comma_b[b]
        text[at_a[a_last]], text[at_b[b_last]] = last_a[a[a_last]], last_b[b[b_last]]
        text = text.tolist()

        narrow = np.flatnonzero(links <= _WIDE)
        group = np.repeat(narrow, links[narrow])
        within = np.arange(len(group)) - np.repeat(np.cumsum(links[narrow]) - links[narrow], links[narrow])
        pairs = (a[a_first[group] + within // n_b[group]] << 32) | b[b_first[group] + within % n_b[group]]
        wide = {}
        for k in np.flatnonzero(links > _WIDE):
            (ids, uses), (others, theirs) = (np.unique(x, return_counts=True) for x in (a[a_first[k] : a_last[k] + 1], b[b_first[k] : b_last[k] + 1]))
            wide.setdefault(int(np.searchsorted(a_starts, a_first[k], side="right")) - 1, []).append(((ids[:, None] << 32 | others).ravel(), np.outer(uses, theirs).ravel()))

        groups = np.searchsorted(a_last, np.append(a_starts, len(a)))
        pair_cuts = np.searchsorted(group, groups).tolist()
        link_sums = np.append(0, np.cumsum(links))[groups].tolist()
        groups, a_cuts, b_cuts = groups.tolist(), [*a_starts.tolist(), len(a)], [*b_starts.tolist(), len(b)]
        raw = pairs.tobytes()
        for k in range(len(left)):
            yield (
                "".join(text[a_cuts[k] + b_cuts[k] : a_cuts[k + 1] + b_cuts[k + 1]]),
                (a_cuts[k + 1] - a_cuts[k], b_cuts[k + 1] - b_cuts[k], groups[k + 1] - groups[k], link_sums[k + 1] - link_sums[k]),
                raw[8 * pair_cuts[k] : 8 * pair_cuts[k + 1]],
                wide.get(k),
            )

    def align(self, texts: list[str | None]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
        """For each text: its groups, the four numbers, its distinct pairs, ascending, and each one's links.

        A text has no tokens if it is null or empty, or if a tokenizer changes its bytes.
        """
        words_of = [_WORD_END.split(text) if text else [] for text in texts]
        new = set().union(*words_of).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = set().union(*words_of)
        if new:
            self._learn(list(new))
        none = np.zeros(0, dtype=np.int64)
        for words in words_of:
            found = list(map(self._known.__getitem__, words))
            if not found or None in found:
                yield "", np.zeros(4, dtype=np.int64), none, none
                continue
            groups, numbers, raw, wide = zip(*found, strict=True)
            pairs, uses = np.unique(np.frombuffer(b"".join(raw), dtype=np.int64), return_counts=True)
            if any(wide):
                more = [part for parts in wide if parts for part in parts]
                pairs, uses = np.concatenate([pairs, *(x for x, _ in more)]), np.concatenate([uses, *(x for _, x in more)])
                order = np.argsort(pairs, kind="stable")
                pairs, starts = np.unique(pairs[order], return_index=True)
                uses = np.add.reduceat(uses[order], starts)
            yield "".join(groups)[:-1], np.array(numbers, dtype=np.int64).sum(axis=0), pairs, uses


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *arrays]), kind))


def align_tokens(docs: DataFrame, ranks_path: str | None = None, pieces_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with its alignment.

    ``groups_sha256`` digests the groups, written as ``a1,a2|b1;a3|b2,b3`` with
    left ids before the bar; it is empty for a text without tokens. ``pairs``
    holds the text's distinct linked ids, the left one in the upper 32 bits, and
    ``uses`` the number of links of each. The paths name a file of ranks and a
    piece model, by default those in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        aligner = docs.sparkSession.sparkContext.broadcast(Aligner(read_ranks(ranks_path), file.read()))

    def align(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part in (batch.slice(first, _DOCUMENTS) for first in range(0, batch.num_rows, _DOCUMENTS)):
                groups, numbers, pairs, uses = zip(*aligner.value.align(part.column(1).to_pylist()), strict=True)
                digests = pa.array([hashlib.sha256(x.encode()).hexdigest() if x else "" for x in groups])
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, np.array(numbers).T), digests, _lists(pairs, pa.int64()), _lists(uses, pa.int64())], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "uses"]
    kinds = [dict(docs.dtypes)[id_column], *["long"] * 4, "string", "array<long>", "array<long>"]
    return docs.select(id_column, text_column).mapInArrow(align, ", ".join(f"{x} {kind}" for x, kind in zip(names, kinds, strict=True)))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``documents`` (how many hold it) and ``best`` (no pair of the same left id is held by more)."""
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents")), "pair_counts")
    left = F.shiftright("pair", 32).alias("left")
    most = counts.groupBy(left).agg(F.max("documents").alias("most"))
    return materialize(counts.withColumn("left", left).join(most, "left").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "pair_table")


def score_links(aligned: DataFrame, counts: DataFrame, shared: int = SHARED_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best``, its links of best pairs, and ``count_sum``, the documents of all its links' pairs added up.

    At most ``shared`` of the most common pairs are sent to every task. Links of
    any other pairs are joined with their counts.
    """
    levels = counts.groupBy(F.length(F.bin("documents")).alias("bits")).count().orderBy(F.desc("bits")).collect()
    least, room = 0, shared
    for level in levels:
        room -= level["count"]
        if room < 0:
            least = 1 << level["bits"]
            break
    common = counts.where(F.col("documents") >= least).toArrow().sort_by("pair")
    table = aligned.sparkSession.sparkContext.broadcast(tuple(common[name].to_numpy() for name in ("pair", "documents", "best")))

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = table.value
        for batch in rows:
            lists, uses = batch["pairs"], batch["uses"].flatten().to_numpy()
            pairs, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            at = np.searchsorted(known, pairs)
            found = at < len(known)
            found[found] = known[at[found]] == pairs[found]
            n_best, count_sum = np.zeros((2, len(lists)), dtype=np.int64)
            at = at[found]
            np.add.at(n_best, owner[found], uses[found] * best[at])
            np.add.at(count_sum, owner[found], uses[found] * documents[at])
            cuts = np.searchsorted(owner[~found], np.arange(len(lists) + 1)).astype(np.int32)
            rest = [pa.ListArray.from_arrays(cuts, pa.array(x[~found], pa.int64())) for x in (pairs, uses)]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in kept), pa.array(n_best), pa.array(count_sum), *rest], [*kept, "n_best", "count_sum", "pairs", "uses"])

    kept = [x for x in aligned.columns if x not in ("pairs", "uses")]
    schema = ", ".join(f"{x} {dict(aligned.dtypes)[x]}" for x in kept)
    scored = aligned.mapInArrow(score, f"{schema}, n_best long, count_sum long, pairs array<long>, uses array<long>")
    if not least:
        return scored.drop("pairs", "uses")
    scored = materialize(scored.withColumn("_row", F.monotonically_increasing_id()), "partly_scored")
    rest = scored.select("_row", F.explode(F.arrays_zip("pairs", "uses")).alias("link")).select("_row", "link.pairs", "link.uses")
    rest = rest.join(counts.where(F.col("documents") < least), F.col("pairs") == F.col("pair"))
    sums = rest.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("uses")).otherwise(0)).alias("_best"), F.sum(F.col("uses") * F.col("documents")).alias("_sum"))
    add = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(sums, "_row", "left").select(*kept, add("n_best", "_best"), add("count_sum", "_sum"))
