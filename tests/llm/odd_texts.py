"""Small made-up texts for the tests of corpus operators, with the odd cases mixed in."""

from __future__ import annotations

import random

VOCABULARY = ["ab", "cé", "dog", "Dog", "x1", "über", "the", "of", "run", "sky", "日本", "z"]


def made_up_texts(seed: int = 7, n: int = 60) -> list[tuple[int, str | None]]:
    """Ids and texts: random prose, shared passages, copies, blanks, nulls and one long text."""
    rng = random.Random(seed)
    prose = lambda k: " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", ".", "s"]) for _ in range(k))
    shared = [prose(k) for k in (13, 20, 45)]
    texts: list[str | None] = [None, "", "   \n\t ", "word", prose(12), prose(13)]
    for _ in range(n):
        parts = [prose(rng.randrange(0, 40))]
        if rng.random() < 0.5:
            parts += [rng.choice(shared), prose(rng.randrange(0, 15))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += texts[6:12] + [texts[8]] * 5 + [prose(4000), prose(30).upper()]
    ids = rng.sample(range(-50, 1000), len(texts))
    return list(zip(ids, texts))
