"""Recurring lines against a plain version of the template tree."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from starwright.llm.line_templates import drop_recurring_lines

from .odd_texts import made_up_texts


def plain(rows, min_docs, min_words=4, min_fixed=0.5):
    known = []
    for i, text in rows:
        for at, line in enumerate((text or "").split("\n")):
            w = [x for x in re.split(r"[\x09-\x0D ]+", line) if x]
            if w:
                known.append((rows.index((i, text)), at, w, (len(w),)))
    leaves, words, templates = defaultdict(set), defaultdict(set), defaultdict(set)
    for place in range(3):
        children = defaultdict(set)
        named = [leaf + ("<*>" if re.search("[0-9]", "".join(w[place:place + 1])) else "".join(w[place:place + 1]),)
                 for _, _, w, leaf in known]
        for (d, *_), child in zip(known, named):
            children[child].add(d)
        known = [(d, at, w, child if len(children[child]) >= min_docs else leaf + ("<*>",))
                 for (d, at, w, leaf), child in zip(known, named)]
    for d, _, w, leaf in known:
        leaves[leaf].add(d)
        for p, x in enumerate(w):
            words[leaf, p, x].add(d)
    parsed = []
    for d, at, w, leaf in known:
        n = {(p, x): len(words[leaf, p, x]) for p, x in enumerate(w) if len(words[leaf, p, x]) >= min_docs}
        for least in set(n.values()) if len(leaves[leaf]) >= min_docs else ():
            fixed = tuple(k for k in n if n[k] >= least)
            if len(fixed) >= (len(w) if len(w) < min_words else min_fixed * len(w)):
                templates[leaf, fixed].add(d)
                parsed.append((d, at, (leaf, fixed), max(min_docs, least / 2 if len(fixed) < len(n) else 0)))
    gone = {(d, at) for d, at, t, needed in parsed if len(templates[t]) >= needed}
    for i, text in rows:
        d = rows.index((i, text))
        lines = text.split("\n") if text is not None else []
        kept = [x for at, x in enumerate(lines) if (d, at) not in gone]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept) if text is not None else None


def test_equals_plain_tree(spark):
    rng = random.Random(8)
    rows = made_up_texts(seed=8)
    for k in range(40):
        lines = [f"Posted by {rng.choice('ABCDEFGHIJ')}{k} on {k} May", "All rights reserved by the  owner.",
                 f"own line {k} of this text only", "", "short line", "All rights\treserved by nobody here"]
        rng.shuffle(lines)
        rows.append((3000 + k, "\n".join(lines)))
    rows.append(rows[-1])
    docs = spark.createDataFrame([(i, t, "k", 5) for i, t in rows], "doc_id long, text string, key string, line int")
    for min_docs in (3, 10):
        got = [tuple(r) for r in drop_recurring_lines(docs, min_docs).collect()]
        assert sorted(got, key=str) == sorted(plain(rows, min_docs), key=str)
        assert sum(r[2] for r in got) >= 80
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def dropped(spark, lines, **options):
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return sum(r.n_dropped for r in drop_recurring_lines(docs, **options).collect())


def test_short_lines_recur_as_a_whole(spark):
    lines = ["All rights reserved."] * 10 + ["Home"] * 10 + [f"All rights {c}" for c in "abcdefghijkl"]
    assert dropped(spark, lines) == 20


def test_one_template_in_any_number_of_documents(spark):
    rng = random.Random(3)
    months = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
              "October", "November", "December"]
    for n in (100, 1000, 2000, 10_000):
        lines = [f"Posted on {rng.randrange(1, 32)} {rng.choice(months)} by the editorial staff" for _ in range(n)]
        assert dropped(spark, lines) == n


def test_names_among_the_leading_words(spark):
    names = ["Ann", "Bob", "Cleo", "Dan", "Eve", "Finn", "Gus", "Hal", "Ida", "Jo"]
    lines = [f"Posted by {name} on {day} {month}" for name in names for day, month in ((3, "May"), (9, "June"), (12, "July"))]
    assert dropped(spark, lines) == 30


def test_a_very_long_document(spark):
    rows = [(k, "All rights reserved.") for k in range(10)]
    rows.append((99, "\n".join(["All rights reserved.", "kept"] * 200_000)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    long = drop_recurring_lines(docs).filter("doc_id = 99").first()
    assert (long.n_lines, long.n_dropped, long.kept_text) == (400_000, 200_000, "\n".join(["kept"] * 200_000))
