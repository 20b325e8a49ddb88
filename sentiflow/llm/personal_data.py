"""Finds e-mail addresses, IP addresses, card numbers, phone numbers and secrets in whole texts.

Patterns find the plain forms of the first four. A character-level bidirectional
LSTM with a conditional random field on top (``tagger``) adds what has no fixed
form: access keys and passwords, which only their surroundings tell from
checksums and other ids, and phone numbers without a country code.

The tagger learns from passages of the collection into which made-up secrets,
phone numbers and checksums are planted, so the labels of these are certain.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.tagger import Tagger, code_points

#: Kinds with a plain form, and one that only the tagger finds.
KINDS = ["email", "ip", "card", "phone"]
ALL_KINDS = [*KINDS, "secret"]

#: About how many documents give a passage to a fit, and the passages' length.
TRAINING_PASSAGES, PASSAGE = 3000, 160

_SECRET_NAMES = ["token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "auth", "private key", "client_secret", "bearer"]
_OTHER_NAMES = ["commit", "sha1", "sha256", "digest", "checksum", "md5", "etag", "build", "revision", "object", "uuid", "hash"]
_PHONES = ["(###) ###-####", "###-###-####", "###.###.####", "1-###-###-####", "1 (###) ###-####", "0### ### ####", "00## ### ### ###"]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY_PHONE = re.compile(r"[+(]?[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9_+/=-]{16,}")

Span = tuple[int, int, int]


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(doubled) + sum(digits[::-2])) % 10 == 0


def plausible(kind: int, text: str) -> bool:
    """Whether the digits or parts of a candidate fit its kind."""
    digits = _digits(text)
    if ALL_KINDS[kind] == "email":
        return "@" in text
    if ALL_KINDS[kind] == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts)
    if ALL_KINDS[kind] == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    if ALL_KINDS[kind] == "phone":
        return 10 <= len(digits) <= 15 and _ANY_PHONE.fullmatch(text) is not None
    return _SECRET.fullmatch(text) is not None


def plain_spans(text: str) -> list[Span]:
    """(start, kind, end) of the plain forms, leftmost and without overlap inside a kind, in order."""
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, 0, match.end()))
            last = match.end()
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return sorted(found)


def _passages(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One passage of each text, around one of its digits or ``@`` signs if it has any."""
    for batch in rows:
        found = []
        for text, place in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            near = [m.start() for m in re.finditer("[0-9@]", text)] or [len(text) // 2]
            start = max(0, near[place % len(near)] - PASSAGE // 2)
            found.append(text[start : start + PASSAGE])
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["passage"])


def _planted(rng: random.Random) -> tuple[str, str, int | None]:
    """What stands before a made-up value, the value, and its kind; none for a checksum or id."""
    if rng.random() < 0.25:
        return rng.choice(["", "", "tel. ", "call "]), re.sub("#", lambda _: rng.choice(string.digits), rng.choice(_PHONES)), 3
    secret = rng.random() < 0.65
    letters = rng.choice(["0123456789abcdef"] * 2 + [string.ascii_letters + string.digits])
    value = "".join(rng.choice(letters) for _ in range(rng.choice([20, 24, 32, 40, 40, 64])))
    lead = rng.choice(_SECRET_NAMES if secret else _OTHER_NAMES) + rng.choice([" = ", "=", ": ", " ", ":"]) + rng.choice(['"', '"', "'", ""])
    if rng.random() < 0.2:
        lead, value = lead.upper(), value.upper()
    return lead, value, 4 if secret else None


def labelled_passage(text: str, rng: random.Random) -> tuple[str, np.ndarray]:
    """The text with a made-up value planted between two words, and the tags of all its characters."""
    lead, value, kind = _planted(rng)
    at = rng.choice([0, *(m.end() for m in re.finditer(" ", text))])
    quote = lead[-1:] if lead[-1:] in ("'", '"') else ""
    before = text[:at] + lead
    text = before + value + quote + rng.choice([" ", " ", ". ", ", ", "\n"]) + text[at:]
    tags = np.zeros(len(text), dtype=np.uint8)
    own = (len(before), kind, len(before) + len(value))
    for start, k, end in [x for x in plain_spans(text) if x[2] <= own[0] or x[0] >= own[2]] + [own] * (kind is not None):
        tags[start:end] = 2 + 2 * k
        tags[start] = 1 + 2 * k
    return text, tags


def _has_unlabelled(text: str) -> bool:
    plain = plain_spans(text)
    found = [(m.start(), 4, m.end()) for m in re.finditer("[A-Za-z0-9_+/=-]+", text)] + [(m.start(), 3, m.end()) for m in _ANY_PHONE.finditer(text)]
    return any(plausible(kind, text[a:b]) and not any(a < end and start < b for start, _, end in plain) for a, kind, b in found)


def fit_tagger(docs: DataFrame, text_column: str = "text", most: int = TRAINING_PASSAGES) -> Tagger:
    """A tagger trained on one passage from each of about ``most`` documents, or of all if there are fewer.

    The documents are chosen by the hash of their text. Passages that may hold
    a secret or a phone number nobody has labelled are left out.
    """
    texts = docs.select(F.col(text_column).alias("text")).where("text is not null").withColumn("place", F.xxhash64(F.lit("tagger"), "text"))
    share = min(1.0, most / max(1, texts.count()))
    chosen = texts.where(F.pmod("place", F.lit(1_000_000)) < int(share * 1_000_000))
    passages = sorted(chosen.mapInArrow(_passages, "passage string").toPandas()["passage"])
    rng, windows, tags = random.Random(7), [], []
    for passage in passages:
        if _has_unlabelled(passage):
            continue
        text, labels = labelled_passage(passage, rng)
        points = code_points(text)
        blocks = Tagger.blocks(points)
        windows.append(Tagger.windows(points, blocks))
        tags.append(Tagger.windows(labels, blocks))
    stack = lambda parts: np.concatenate(parts) if parts else np.zeros((0, 0), dtype=np.uint8)
    return Tagger.fit(stack(windows), stack(tags), 1 + 2 * len(ALL_KINDS))


def _whole(text: str, start: int, end: int) -> tuple[int, int]:
    """The span with the letters and digits that go on at its ends."""
    while start > 0 and text[start - 1].isalnum():
        start -= 1
    while end < len(text) and text[end].isalnum():
        end += 1
    return start, end


def added_spans(text: str, tagged: list[Span], plain: list[Span]) -> list[Span]:
    """The tagger's spans as whole words, without implausible ones and those that cut or repeat a plain span.

    A secret may have digits inside that look like a plain span.
    """
    found = set()
    for start, kind, end in tagged:
        start, end = _whole(text, start, end)
        if plausible(kind, text[start:end]) and not any(a < end and start < b and not (ALL_KINDS[kind] == "secret" and start <= a and b <= end) for a, _, b in plain):
            found.add((start, kind, end))
    return sorted(found)


def personal_data(docs: DataFrame, tagger: Tagger, text: Column | str = "text") -> Column:
    """Array of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``plain``, by start and kind.

    ``plain`` tells spans that a pattern found from those that only the tagger
    found (see ``added_spans``). A null text has no spans.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, plain: boolean>>")
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sent.value
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
        for column in columns:
            texts = [text or "" for text in column.to_pylist()]
            results = []
            for text, tagged in zip(texts, model.spans(texts), strict=True):
                plain = plain_spans(text)
                spans = [(*s, True) for s in plain] + [(*s, False) for s in added_spans(text, tagged, plain)]
                results.append([{"kind": ALL_KINDS[k], "start": a, "end": b, "plain": known} for a, k, b, known in sorted(spans)])
            yield pa.array(results, kind)

    return find(text)
