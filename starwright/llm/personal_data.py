"""Personal data in texts: patterns propose, checks confirm, words nearby decide.

Each kind of data has a pattern that proposes spans.  A check throws out those
that can't be real: the Luhn sum of a card number, the remainder modulo 97 of a
bank account number, the number of digits of a phone number.  What is left gets
the kind's score, and more if a word close by names such data ("phone", "iban").
Some kinds look like plain numbers, and count only with such a word.

Every pattern is read once from left to right in time that grows with the text,
also where a text is one endless word or number.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_slices

#: Characters before and after a span in which a word may speak for it.
NEARBY = 40
#: What such a word adds to a score.
NAMED = 0.3

Span = tuple[int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others: every second one from the right counts double, less 9 above 9."""
    doubled = sum(map(int, digits[-2::-2])) * 2 - 9 * sum(d > "4" for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an account number, its first four characters moved to the end, leaves 1 modulo 97 (A is 10, Z is 35)."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ACCOUNT_GROUPS = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{1,4}(?![a-z])){3,8}")


def _emails(text: str) -> Iterator[Span]:
    """Names as long as possible before every @ that a domain follows."""
    free = 0
    while (at := text.find("@", free)) >= 0:
        start, domain = free + len(text[free:at].rstrip(_LOCAL_PART)), _DOMAIN.match(text, at + 1)
        free = domain.end() if domain and start < at else at + 1
        if domain and start < at:
            yield start, free


def _accounts(text: str) -> Iterator[Span]:
    """Account numbers in groups; capitals that follow one may belong to the next word."""
    for found in _ACCOUNT_GROUPS.finditer(text):
        groups = found[0].split(" ")
        while groups and not (15 <= len(account := "".join(groups)) <= 34 and passes_mod97(account)):
            groups.pop()
        if groups:
            yield found.start(), found.start() + len(" ".join(groups))


def _matching(pattern: str, confirmed: Callable[[str], bool]) -> Callable[[str], Iterator[Span]]:
    """Spans of a pattern, leftmost first and apart from each other, that pass a check."""
    proposed = re.compile(pattern)
    return lambda text: (found.span() for found in proposed.finditer(text) if confirmed(found[0]))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how to find it, its score, and the words that speak for it."""

    name: str
    spans: Callable[[str], Iterator[Span]]
    score: float
    words: str


def _is_address(found: str) -> bool:
    parts = [part.lstrip("0") for part in found.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(found: str) -> bool:
    return 13 <= len(digits := _digits(found)) <= 19 and passes_luhn(digits)


KINDS = [
    Kind("email", _emails, 0.7, "e-?mails?|mail|contact|write"),
    Kind("ip", _matching(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_address), 0.5, "ip|address|host|server|login"),
    Kind("card", _matching(r"[0-9](?:[ -]?[0-9])++", _is_card), 0.6, "card|credit|visa|mastercard|payment|cvv"),
    Kind("phone", _matching(r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(_digits(s)) <= 15), 0.6,
         "phone|tel|telephone|call|mobile|fax|whatsapp"),
    Kind("iban", _accounts, 0.6, "iban|account|bank|konto|compte|cuenta"),
    Kind("local_phone", _matching(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])", lambda s: True), 0.3,
         "phone|tel|telephone|call|mobile|fax|whatsapp"),
    Kind("social_security", _matching(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda s: True), 0.3,
         "ssn|social security"),
]
_NAMED_BY = {kind.name: re.compile(rf"(?<![a-z])(?:{kind.words})(?![a-z])") for kind in KINDS}


def spans_of(text: str, min_score: float = 0.5) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (exclusive) and score of the personal data in a text, by kind and start."""
    found = []
    for kind in KINDS:
        for start, end in kind.spans(text):
            nearby = f"{text[max(0, start - NEARBY):start]} {text[end:end + NEARBY]}".lower()
            score = kind.score + (NAMED if _NAMED_BY[kind.name].search(nearby) else 0)
            if score >= min_score:
                found.append((kind.name, start, end, score))
    return found


def masked(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping ones by the first kind."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, min_score: float = 0.5, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The personal data in every text: ``doc_id``, ``spans`` and ``masked_text``.

    ``spans`` lists ``kind``, ``start``, ``end`` (exclusive, in characters) and
    ``score`` of all that reach ``min_score``, in the order of ``KINDS`` and
    then of the text.  Spans of one kind never overlap, those of two kinds may.

    Null and empty texts have no spans; a null stays null when masked.  Rows
    are treated one by one, whatever their ids; other columns are ignored.
    """
    kind = "struct<spans:array<struct<kind:string,start:int,end:int,score:double>>,masked_text:string>"

    @F.arrow_udf(kind)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_searched(pa.array([], pa.string()), min_score),
                                 *[_searched(part, min_score) for _, part in text_slices(texts)]])

    return docs.select(F.col(id_col).alias("doc_id"), search(F.col(text_col).cast("string")).alias("found")) \
        .select("doc_id", "found.*")


def _searched(texts: pa.Array, min_score: float) -> pa.Array:
    texts = texts.to_pylist()
    found = [spans_of(text, min_score) if text else [] for text in texts]
    kinds, starts, ends, scores = zip(*[span for spans in found for span in spans]) if any(found) else ([],) * 4
    spans = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                                        pa.array(scores, pa.float64())], ["kind", "start", "end", "score"])
    cuts = np.append(0, np.cumsum([len(spans) for spans in found])).astype(np.int32)
    clean = [masked(text, spans) if spans else text for text, spans in zip(texts, found)]
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(cuts), spans), pa.array(clean, pa.string())],
                                      ["spans", "masked_text"])
