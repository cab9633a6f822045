"""Near words and their forms against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from adfeeds.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, letters, occurrences):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= occurrences}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, n, len(near[w]), form[w], counts.get(form[w]), root))
    return rows


def test_index_finds_exactly_the_words_one_letter_away():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(400)})
    index = spelling.PositionIndex(words)
    for word in [*words, "", "zzz", "abababa"]:
        assert [words[k] for k in spelling.members(index.near(word))] == [v for v in words if one_apart(word, v)]


@pytest.mark.parametrize("size", [4096, 7])
def test_groups_equal_a_comparison_of_all_words(docs_of, monkeypatch, size):
    monkeypatch.setattr(spelling, "LIST", size)  # the small one splits most files
    rng = random.Random(3)
    words = ["".join(rng.choices("abcé", [5, 3, 1, 1], k=rng.randint(4, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=500)) for _ in range(12)]
    texts += [None, "", "ABABA É ÉÉÉÉÉ×÷ é", "x" * 5000 + " " + "x" * 5001, "aaaaa-aaaab_aaaaa1aaaaa", *texts[:2]]
    found = spelling.group_spellings(docs_of(texts), 4, 2)
    rows = {(r["word"], r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found.collect()}
    assert rows == expected(texts, 4, 2) and len(rows) > 100 and any(r[5] not in (r[0], r[3]) for r in rows)


def test_chains_lead_to_their_last_form(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(20)] + [("a", "w3")]
    found = dict(map(tuple, spelling.follow(spark.createDataFrame(chain, "word string, form string")).collect()))
    assert found == {f"w{i}": "w20" for i in range(20)} | {"a": "w20"}


def test_no_words(docs_of):
    assert spelling.group_spellings(docs_of([])).count() == 0
    assert spelling.group_spellings(docs_of([None, "12 34"])).count() == 0
