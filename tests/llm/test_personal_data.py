"""Personal data against the plain regular expressions, and spans that need a check or a word nearby.

All addresses, numbers and accounts here are made up for the test or standard
examples that belong to nobody.
"""

from __future__ import annotations

import random
import re
import time

from starwright.llm.personal_data import find_personal_data, passes_luhn, spans_of


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 13 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
}


def plain(text):
    return [(kind, *m.span()) for kind, (pattern, holds) in PLAIN.items() for m in re.finditer(pattern, text)
            if holds(m[0], re.sub("[^0-9]", "", m[0]))]


def test_equals_plain_patterns(spark):
    rng = random.Random(6)
    pieces = ["a.b", "@", ".", "c-d", "mail", "1", "255", "256", "0010", "+", " ", "(", ")", "-", "4111 1111 1111 1111",
              "+44 (020) 555-0101", "é", "日", "\n", "x@y.z", "4111111111111111", "10.0.0.1", "٣"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(3000)] + [None, ""]
    docs = spark.createDataFrame([(k % 2900, t, "s", 1) for k, t in enumerate(texts)], "doc_id long, text string, spans string, found int")
    rows = find_personal_data(docs).collect()
    got = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if s.kind in PLAIN]) for r in rows)
    assert got == sorted((k % 2900, plain(t or "")) for k, t in enumerate(texts))
    assert sum(len(spans) for _, spans in got) > 3000
    assert sum(r.masked_text is None for r in rows) == 1
    assert find_personal_data(docs.limit(0)).count() == 0


def kinds_in(text):
    return [(kind, text[start:end]) for kind, start, end, _ in spans_of(text)]


def test_checks_and_nearby_words():
    assert kinds_in("Pay to DE89 3704 0044 0532 0130 00 AT once") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert kinds_in("Pay to DE88 3704 0044 0532 0130 00 AT once") == []
    assert kinds_in("Call 555-555-0142 today") == [("local_phone", "555-555-0142")]
    assert kinds_in("Part 555-555-0142 fits") == []
    assert kinds_in("her SSN is 123-45-6789.") == [("social_security", "123-45-6789")]
    assert kinds_in("item 123-45-6789") == []
    named, unnamed = spans_of("card 4111111111111111")[0], spans_of("item 4111111111111111")[0]
    assert named[3] > unnamed[3]
    assert all(passes_luhn(str(n)) == luhn(str(n)) for n in range(10_000))


def test_masking(spark):
    text = "Write to ann@example.com or call +1 (017) 555-0113, or 4111 1111 1111 1111."
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.masked_text == "Write to <email> or call <phone>, or <card>."


def test_endless_words_take_linear_time():
    for unit in ("a", "1", "1.", "+", "+1 ", "a@", "A", "AB12", "1 ", "AB12 CDEF ", "(", "555-"):
        started = time.process_time()
        spans_of(unit * (1_000_000 // len(unit)))
        assert time.process_time() - started < 20, unit
