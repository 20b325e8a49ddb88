"""Binary files of token ids, and the compressed lists in them."""

import os
import zlib

import numpy as np
import pyarrow.fs as fs
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sentiflow.llm import queries
from sentiflow.llm.elias_fano import EliasFano
from sentiflow.llm.token_files import TokenFile, read_token_ids, write_token_ids
from sentiflow.llm.word_bpe import word_token_ids

ODD_TEXTS = [None, "", " ", "\n\n", "It's  a\ttest.\nNew line", "don't DON'T", "héé́ ÀB c　d", "a <|endoftext|> b", "x" * 30_000, "word " * 30_000, "日本語のテキスト", "\x1c\x1f \x85 z", "12 345", "Ünï*** ß, l'été. word<|endoftext|>!? ²a º ×÷ Straße_x a<| ABC'S"]


@given(st.lists(st.integers(-(2**62), 2**62)).map(sorted), st.data())
def test_numbers_come_back_from_any_place(values, data):
    found = EliasFano(EliasFano.encode(np.array(values, dtype=np.int64)))
    assert found.between(0, len(values)).tolist() == values
    if values:
        first = data.draw(st.integers(0, len(values) - 1))
        last = data.draw(st.integers(first, len(values)))
        assert found[first] == values[first] and found.between(first, last).tolist() == values[first:last]


def test_lists_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    raw = EliasFano.encode(ends)
    assert len(raw) * 8 / len(ends) < 2 + np.log2(ends[-1] / len(ends)) + 0.1
    assert all(EliasFano(raw)[k] == ends[k] for k in range(0, len(ends), 997))
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))


def test_words_are_encoded_as_the_tokenizer_encodes_whole_texts(spark, documents):
    docs = documents(list(enumerate(ODD_TEXTS)))
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {k: [*plain.encode(text or "", add_special_tokens=False).ids, 7] for k, text in enumerate(ODD_TEXTS)}
    assert {r.doc_id: r.token_ids for r in word_token_ids(docs, end_id=7).collect()} == expected


def test_words_of_real_texts(data_root):
    from sentiflow.llm.word_bpe import WordEncoder

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), None)
    texts = pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet"))["text"].combine_chunks()
    plain = encoder._tokenizer.encode_batch([text or "" for text in texts.to_pylist()], add_special_tokens=False)
    assert encoder.encode(texts).to_pylist() == [found.ids for found in plain]


def test_documents_come_back_with_their_places(spark, tmp_path):
    rows = [(None, [9]), (None, []), (-5, [1, 2]), (3, None), (3, [70_000]), (8, list(range(100)))]
    docs = spark.createDataFrame(rows, "doc_id long, token_ids array<int>").withColumnRenamed("doc_id", "doc_id")
    for files in (1, 3):
        path = str(tmp_path / str(files))
        ordered = docs.selectExpr("*", "1 as start").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "token_ids")
        write_token_ids(ordered, path)
        found = sorted(read_token_ids(spark, path).collect(), key=lambda r: r.start)
        assert sorted((r.doc_id or 0, r.token_ids) for r in found) == sorted((i or 0, ids or []) for i, ids in rows)
        assert [r.start for r in found] == [0, *np.cumsum([len(r.token_ids) for r in found])[:-1]]
        assert [r.doc_id for r in found if r.token_ids] == [None, -5, 3, 8]
    with pytest.raises(Exception, match="2 bytes"):
        write_token_ids(docs.where("doc_id = 3"), str(tmp_path / "narrow"), id_bytes=2)


def test_a_file_gives_any_document_without_spark(spark, tmp_path):
    docs = spark.range(50).selectExpr("id as doc_id", "sequence(1, cast(id as int) + 1) as token_ids").coalesce(1)
    write_token_ids(docs, str(tmp_path / "ids"), id_bytes=2)
    (name,) = [x.path for x in fs.LocalFileSystem().get_file_info(fs.FileSelector(str(tmp_path / "ids"))) if x.path.endswith(".ids")]
    file = TokenFile(fs.LocalFileSystem(), name)
    assert len(file) == 50 and file[17].tolist() == list(range(1, 19)) and file.names(16, 18) == [16, 17]


def test_query_matches_plain_encoding(spark, documents, tmp_path):
    documents([(10 * k, text) for k, text in enumerate(ODD_TEXTS)], "").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    plain, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    rows = {r.doc_id: tuple(r)[1:] for r in queries.token_files(spark, str(tmp_path)).collect()}
    for k, text in enumerate(ODD_TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert rows[10 * k] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
