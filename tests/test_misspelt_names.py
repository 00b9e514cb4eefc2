"""Similar customer names against a plain comparison of all pairs."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

from starwright.plans import checks as K

from .test_known_answers import shop


def folded(name):
    return "".join(c for c in unicodedata.normalize("NFD", name.strip().casefold()) if not unicodedata.combining(c))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_all_pairs(spark):
    rng = random.Random(9)
    # Names made up for this test: syllables, a few edits of them, and very short and long ones.
    names = ["", " ", "a", "Ab", "ø", "øl", "Ål", None, "ab", "abc", "ba", "x" * 60, "x" * 58 + "yz"]
    for _ in range(150):
        name = "".join(rng.choice(["ka", "lö", "ren", "Ti", "ø", "mar", " "]) for _ in range(rng.randrange(1, 5)))
        names.append(name)
        at = rng.randrange(len(name))
        names.append(name[:at] + rng.choice(["", "z", "kø"]) + name[at + rng.randrange(3):])
    source = shop(spark, customers=[(f"c{k}", name, "55401") for k, name in enumerate(names)])
    keys = Counter(folded(n) for n in names if n is not None)
    expected = sorted((a, b, d, keys[a], keys[b]) for a in keys for b in keys if a < b and (d := distance(a, b)) <= 2)
    assert sorted(map(tuple, K.misspelt_customer_names(source).collect())) == expected
    assert len(expected) > 100


def test_what_names_leave_is_not_broadcast(spark):
    # Names made up for this test.
    source = shop(spark, customers=[("c1", "Karen", "55401"), ("c2", "Karin", "55401")])
    plan = K.misspelt_customer_names(source)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [rest#" in plan and "BroadcastHashJoin [rest#" not in plan
