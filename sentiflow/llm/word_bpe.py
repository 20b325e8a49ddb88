"""Token ids by a tokenizer that never looks past white space.

Such a tokenizer gives a text the ids of its words, one after the other. Words
repeat a great deal, so a worker encodes each one once and looks it up afterwards.
Words of Latin letters go straight to the tokenizer's merges, as all else that it
does to them is to put them in lower case and to write their bytes as signs.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words that a worker remembers before it starts afresh.
REMEMBERED = 1 << 19

#: Documents whose ids a task holds at a time.
_DOCUMENTS = 256

#: Letters up to U+00FF, then other ASCII signs but the apostrophe, with which contractions begin.
_LATIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

# The signs that byte-level vocabularies write for bytes: printable Latin-1 ones for themselves, then U+0100 and on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SIGN_OF = {byte: 0x100 + n for n, byte in enumerate(b for b in range(0x100) if b not in _PRINTABLE)}


class WordEncoder:
    """Encodes Arrow columns inside a task with a tokenizer given as the text of its JSON file."""

    def __init__(self, definition: str, end_id: int | None) -> None:
        self._definition, self._end = definition, b"" if end_id is None else np.int32(end_id).tobytes()
        self._known: dict[str, bytes] = {}
        self._signs: dict[str, bytes] = {"": b""}

    def __reduce__(self) -> tuple:
        return WordEncoder, (self._definition, int(np.frombuffer(self._end, np.int32)[0]) if self._end else None)

    @cached_property
    def _tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self._definition)

    def _whole(self, word: str) -> bytes:
        return array("i", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        merge = self._tokenizer.model.tokenize
        for word in words:
            latin = _LATIN.fullmatch(word)
            if not latin:
                self._known[word] = self._whole(word)
                continue
            letters, signs = latin.groups()
            if signs not in self._signs:
                self._signs[signs] = self._whole(signs)
            letters = letters.lower()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(_SIGN_OF)
            self._known[word] = array("i", [token.id for token in merge(letters)]).tobytes() + self._signs[signs]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, each list closed by the end id."""
        known, encoded = self._known, []
        words_of = [(text.as_py() or "").replace("\n", " ").split(" ") for text in texts]
        new = set().union(*words_of).difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear(), self._signs.clear()
            self._signs[""], new = b"", set().union(*words_of)
        self._learn(new)
        for words in words_of:
            encoded.append(b"".join(map(known.__getitem__, words)) + self._end)
        offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in encoded])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), dtype=np.int32))


def word_token_ids(docs: DataFrame, end_id: int | None = None, path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row, in the order of ``docs``.

    ``end_id`` is added to every document. Empty and null texts have no other id.
    ``path`` names the tokenizer's JSON file, by default the 49k one in the folder
    that ``TOKENIZER_DIR`` names. It must be a byte-level one that puts texts in
    lower case, splits them at white space and between letters, digits and other
    signs, and drops white space.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(file.read(), end_id))

    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part in (batch.slice(first, _DOCUMENTS) for first in range(0, batch.num_rows, _DOCUMENTS)):
                yield pa.RecordBatch.from_arrays([part.column(0), encoder.value.encode(part.column(1))], ["doc_id", "token_ids"])

    return docs.select(id_column, text_column).mapInArrow(encode, f"doc_id {dict(docs.dtypes)[id_column]}, token_ids array<int>")
