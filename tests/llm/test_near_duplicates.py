"""Components of similar documents against all pairs, on made-up texts."""

import random
from itertools import combinations

import pytest

from vigil.llm.near_duplicates import near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string"


def made_up_documents() -> list[tuple]:
    random.seed(5)
    words = [f"W{i}" for i in range(60)]
    rows = [(i, None if i == 3 else " ".join(random.choices(words, k=random.choice([0, 1, 3, 4, 30, 100])))) for i in range(60)]
    for i in range(150):
        text = (random.choice(rows[:60])[1] or "").split()
        for _ in range(random.randint(0, 5)):
            if text:
                text[random.randrange(len(text))] = random.choice(words)
        rows.append((100 + i, " ".join(text)))
    return rows


def all_pairs(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    return sorted((i, len(sets[i]), component[i]) for i in sets)


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_components(spark, size, percent):
    rows = made_up_documents()
    assert sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, SCHEMA), size, percent).collect())) == all_pairs(rows, size, percent)


def test_one_of_each_stays(spark):
    rows = [(1, "a b c d e f"), (2, "A b c d e f"), (2, "A b c d e f"), (3, "x y z"), (3, "x y z"), (4, None), (None, "n")]
    left = without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, "n"), (1, "a b c d e f"), (3, "x y z"), (4, "")]


def test_copies_have_one_digest(spark):
    """Equal texts form one class wherever they stand among other texts; the texts are made up for the test."""
    from vigil.llm.near_duplicates import prefixes

    texts = [" ".join(f"w{(i * 7 + k) % 997}" for k in range(i % 90 + 5)) for i in range(400)]
    rows = [(n, text) for n, text in enumerate(texts + texts[::-1])]
    sets = prefixes(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), 4, 85)
    found = {r.doc_id: (r.n, r.digest, r["head"], tuple(r.prefix)) for r in sets.collect()}
    assert all(found[i] == found[799 - i] for i in range(400))
    assert len(set(found.values())) == len(set(texts))
