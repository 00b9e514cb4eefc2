"""Preference pairs against hand-written expectations and a plain version."""

from __future__ import annotations

import random

from starwright.llm.preferences import preference_pairs

SCHEMA = "conv_id long, turn long, role string, text string, shared int"


def test_pairs(spark):
    # The conversations are made up for this test.
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "2+2?"), (1, 3, "assistant", "4"),
              (2, 0, "user", "Same"), (3, 5, None, None), (3, None, "user", "first"), (4, 0, "user", "alone"),
              (5, 0, "user", "a"), (5, 1, "assistant", "b"), (None, 0, "user", "x")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "2+2?"), (1, 3, "assistant", "5"),
                (1, 4, "user", "Sure?"), (2, 0, "user", "Same"), (3, 1, "user", "first"), (5, 0, "assistant", "a"),
                (None, 0, "user", "x")]
    make = lambda rows: spark.createDataFrame([(*r, 9) for r in rows], SCHEMA)
    got = {r.conv_id: r for r in preference_pairs(make(chosen), make(rejected)).collect()}
    assert sorted(got) == [1, 2, 3, 5]
    one = got[1]
    assert one.shared_turns == 3
    assert one.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\n2+2?<|end|>\n"
    assert [tuple(s) for s in one.chosen] == [("<|assistant|>\n", False), ("4<|end|>\n", True)]
    assert [tuple(s) for s in one.rejected] == [
        ("<|assistant|>\n", False), ("5<|end|>\n", True), ("<|user|>\n", False), ("Sure?<|end|>\n", False)]
    assert (got[2].shared_turns, got[2].chosen, got[2].rejected) == (1, [], [])
    assert (got[3].shared_turns, [s.text for s in got[3].chosen], got[3].rejected) == (1, ["<||>\n", "<|end|>\n"], [])
    assert got[5].shared_turns == 0 and got[5].prompt == ""
    assert preference_pairs(make(chosen).limit(0), make(rejected)).count() == 0


def plain(chosen, rejected):
    def render(turns):
        return [part for role, text in turns
                for part in ((f"<|{role}|>\n", False), (f"{text}<|end|>\n", role == "assistant"))]

    for conv in sorted({c for c, *_ in chosen} & {c for c, *_ in rejected}):
        a, b = ([(role, text) for c, _, role, text in sorted(side) if c == conv] for side in (chosen, rejected))
        shared = 0
        while shared < min(len(a), len(b)) and a[shared] == b[shared]:
            shared += 1
        yield conv, shared, "".join(text for text, _ in render(a[:shared])), render(a[shared:]), render(b[shared:])


def test_equals_plain_version(spark):
    rng = random.Random(9)
    # Made-up conversations of few different turns, so that many begin alike.
    side = lambda: [(c, t, rng.choice(["user", "assistant"]) if rng.random() < 0.2 else ["user", "assistant"][t % 2],
                     rng.choice(["yes", "yes", "yes", "no", ""]))
                    for c in range(80) if rng.random() < 0.9 for t in range(rng.randrange(1, 7))]
    chosen, rejected = side(), side()
    make = lambda rows: spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn long, role string, text string")
    got = [(r.conv_id, r.shared_turns, r.prompt, [tuple(s) for s in r.chosen], [tuple(s) for s in r.rejected])
           for r in preference_pairs(make(chosen), make(rejected)).collect()]
    assert sorted(got) == list(plain(chosen, rejected))
    assert len({shared for _, shared, *_ in got}) > 3
