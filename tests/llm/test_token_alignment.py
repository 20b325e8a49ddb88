"""Alignment of two tokenizers, against whole texts encoded and compared token by token."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sentiflow.llm.token_alignment import align_tokens, first_at_least, pair_counts, score_links, shared_ends

ODD_TEXTS = [
    None, "", " ", "   ", "The cat, the cat.", "the  cat \n\n  sat\n down ", "don't DON'T", "héé́ ÀB c　d", "a <|endoftext|> <s> b </s>",
    "日本語のテキストは空白なし", "x▁y", "▁", "tab\tand\r\nreturn", "🙂🙃 🙂", "x" * 3000, "aé🙂" * 500, "12 345 6,789.0", "The cat, the cat.", "\x1c \x85 \x00z", "ſtraße Ⅳ ﬁ",
]


@pytest.fixture(scope="module")
def expected():
    """The result for each text, worked out from whole texts."""
    left = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    signs = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(k): k for k in signs} | {chr(256 + n): k for n, k in enumerate(k for k in range(256) if k not in signs)}

    def piece(k):
        name = right.id_to_piece(k)
        return bytes([int(name[3:5], 16)]) if right.is_byte(k) else name.replace("▁", " ").encode()

    aligned = []
    for text in ODD_TEXTS:
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in left.id_to_token(k)) for k in a]
        b_bytes = [piece(k) for k in b]
        groups = []
        if text and b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
            begin = 0
            for end in sorted(set(a_ends) & set(b_ends)):
                groups.append(([k for k, e in zip(a, a_ends) if begin < e <= end], [k for k, e in zip(b, b_ends) if begin < e <= end]))
                begin = end
        aligned.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in aligned]
    count = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    rows = {}
    for k, groups in enumerate(aligned):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        numbers = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links[k].total()
        scores = sum(n for p, n in links[k].items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in links[k].items())
        rows[k] = (*numbers, hashlib.sha256(written.encode()).hexdigest() if groups else "", *scores)
    return rows


@pytest.mark.parametrize("shared", [1 << 20, 20, 0])
def test_alignment_matches_whole_texts(spark, documents, expected, shared):
    docs = documents(list(enumerate(ODD_TEXTS))).selectExpr("*", "1 as pairs", "2 as n_a").repartition(3)
    aligned = align_tokens(docs)
    scored = score_links(aligned, pair_counts(aligned), shared)
    assert scored.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert {r.doc_id: tuple(r)[1:] for r in scored.collect()} == expected


def test_no_documents(spark, documents):
    aligned = align_tokens(documents([]))
    assert score_links(aligned, pair_counts(aligned)).count() == 0


@given(st.sets(st.integers(1, 300)).map(sorted), st.lists(st.integers(0, 301)))
def test_search_in_doubling_steps(values, wanted):
    values, wanted = np.array(values, dtype=np.int64), np.array(wanted, dtype=np.int64)
    place = np.searchsorted(values, wanted)
    assert first_at_least(values, wanted, place // 3).tolist() == place.tolist()


@given(st.sets(st.integers(1, 60)).map(sorted), st.sets(st.integers(1, 60)).map(sorted))
def test_shared_ends(left, right):
    left, right, start = np.array(left, dtype=np.int64), np.array(right, dtype=np.int64), np.zeros(1, dtype=np.int64)
    a, b = shared_ends(left, right, start, start)
    assert left[a].tolist() == right[b].tolist() == sorted(set(left.tolist()) & set(right.tolist()))
