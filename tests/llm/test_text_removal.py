"""Repeated strings and passages against plain-Python statements, on made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from corpus_pipeline import drop_repeated_text
from vigil.llm import repeated_passages
from vigil.llm.repeated_bytes import remove_repeated_bytes, repeat_digests
from vigil.llm.repeated_passages import passage_digests, remove_repeated_passages

SCHEMA = "doc_id long, text string"


def made_up_documents(letters: str, between: str, length: int) -> list[tuple]:
    random.seed(5)
    rows = [(i, between.join(random.choices(letters, k=random.randint(0, length))) * random.choice([1, 1, 3])) for i in range(40)]
    rows += [(100 + i, text[: length // 2] + "q" * i + text[length // 2 :]) for i, text in rows[:20]]
    return [*rows, (200, None), (201, ""), (202, f"é{between}" * length), (203, f"x{between}" * 19)]


def bytes_left(rows, window):
    texts = [(i, (text or "").encode()) for i, text in rows]
    seen = Counter(t[j : j + window] for _, t in texts for j in range(len(t) - window + 1))
    for i, t in texts:
        gone = [False] * len(t)
        for j in range(len(t) - window + 1):
            if seen[t[j : j + window]] > 1:
                gone[j : j + window] = [True] * window
        spans = sum(x and not before for x, before in zip(gone, [False, *gone]))
        yield i, len(t), sum(gone), spans, hashlib.sha256(bytes(x for x, y in zip(t, gone) if not y)).hexdigest()


def words_left(rows, window):
    first, texts = {}, sorted((i, (text or "").encode().split()) for i, text in rows)
    for i, w in texts:
        for j in range(len(w) - window + 1):
            first.setdefault(tuple(w[j : j + window]), (i, j))
    for i, w in texts:
        gone = [False] * len(w)
        for j in range(len(w) - window + 1):
            if first[tuple(w[j : j + window])] < (i, j):
                gone[j : j + window] = [True] * window
        yield i, len(w), sum(gone), hashlib.sha256(b" ".join(x for x, y in zip(w, gone) if not y)).hexdigest()


def test_repeated_bytes(spark):
    rows = made_up_documents("ab", "", 1500)
    found = repeat_digests(spark.createDataFrame(rows, SCHEMA), 400).collect()
    assert sorted(map(tuple, found)) == sorted(bytes_left(rows, 400))


@pytest.mark.parametrize("largest_group", [2_000, 1])
def test_repeated_passages(spark, monkeypatch, largest_group):
    monkeypatch.setattr(repeated_passages, "GROUP_STRETCHES", largest_group)
    rows = made_up_documents("ab", " ", 150)
    found = passage_digests(spark.createDataFrame(rows, SCHEMA), 20).collect()
    assert sorted(map(tuple, found)) == sorted(words_left(rows, 20))


def test_empty_tables_and_repeated_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repeat_digests(nothing).isEmpty() and passage_digests(nothing).isEmpty()
    rows = spark.createDataFrame([(1, "a" * 500, 7), (1, "a" * 500, 7), (2, "b", 8)], "doc_id long, text string, key int")
    assert [tuple(r) for r in remove_repeated_bytes(rows).collect()] == [(2, "b", 8)]


def test_documents_keep_their_white_space_around_cut_passages(spark):
    rows = [(i, text and text.replace(" a b", "\n a\tb")) for i, text in made_up_documents("ab", " ", 150)]
    left = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), 20).collect()}
    digest = lambda text: hashlib.sha256(b" ".join((text or "").encode().split())).hexdigest()
    found = {i: (removed, kept) for i, _, removed, kept in words_left(rows, 20)}
    assert {i: digest(left.get(i)) for i in found} == {i: kept for i, (_, kept) in found.items()}
    assert all(left[i] == text for i, text in rows if not found[i][0])


def test_short_passages_of_many_words_stay_in_one_document_only(spark):
    # Made-up texts; the passage has 60 words but fewer than 400 bytes.
    passage = " ".join(f"p{i}" for i in range(60))
    own = {i: (" ".join(f"{i}a{j}" for j in range(30)), " ".join(f"{i}b{j}" for j in range(30))) for i in (1, 2, 3)}
    docs = spark.createDataFrame([(i, f"{a}\n{passage}\n{b}") for i, (a, b) in own.items()], SCHEMA)
    left = {r.doc_id: r.text for r in drop_repeated_text(spark, docs, "").collect()}
    assert left == {1: f"{own[1][0]}\n{passage}\n{own[1][1]}", **{i: "\n".join(own[i]) for i in (2, 3)}}
