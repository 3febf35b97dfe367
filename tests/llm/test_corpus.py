"""Quality, mixing, packing, sharding, URL rules, page text and neighbours on small made-up rows."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from vigil.llm import packing
from vigil.llm.html_text import Page, extract_text
from vigil.llm.kernels import blocks
from vigil.llm.mixing import draw_counts, mix_sources, mixed_documents, mixed_shards, target_sizes
from vigil.llm.neighbours import hilbert_keys, nearest_vectors
from vigil.llm.packing import pack_sequences, plan_packing
from vigil.llm.quality import fit_quality, judge_quality
from vigil.llm.sharding import shard_documents
from vigil.llm.url_rules import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def documents(spark):
    random.seed(3)
    words = ["the", "House", "it's", "3.14", "école", "a_b", "İx", "...", "don't", "straße"]
    rows = [(i, " ".join(random.choices(words, k=random.randint(0, 300))), random.choice(["en", "de", None]), random.choice(["web", "book", None])) for i in range(300)]
    return spark.createDataFrame([*rows, (900, None, None, None), (901, "", "en", "web"), rows[5]], SCHEMA)


def test_packed_pieces_are_the_tokens(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 256
    packed = pack_sequences(documents, path, capacity).toPandas().sort_values(["sequence_id", "offset"])
    expected = []
    for row in documents.collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0], "<u4")
        expected += [(row.doc_id, at // capacity, at, len(ids[at : at + capacity]), zlib.crc32(ids[at : at + capacity].tobytes())) for at in range(0, len(ids), capacity)]
    assert sorted(packed[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(expected)
    for _, sequence in packed.groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]] and sequence["length"].sum() <= capacity
    assert packed["sequence_id"].nunique() <= 1.02 * packed["length"].sum() / capacity + 1


def test_training_sequences_hold_their_tokens(spark, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = documents.where("doc_id < 20").dropDuplicates(["doc_id"])
    packed = {r.doc_id: r.ids for r in corpus_pipeline.pack(spark, texts, "").collect()}
    assert packed == {r.doc_id: [*tokenizer.encode(r.text, add_special_tokens=False).ids, 0] for r in texts.collect()}


def test_packing_plan_uses_each_piece_once():
    histogram = {7: 5, 6: 3, 4: 9, 3: 2, 1: 1}
    used = {length: 0 for length in histogram}
    for share in plan_packing(histogram, 10):
        assert share.from_rank == used[share.length]
        used[share.length] = share.to_rank
    assert used == histogram and plan_packing({}, 10) == []


def test_mixture(documents):
    assert target_sizes([10, 100, 100], [8, 1, 1], 3) == [30, 90, 90]
    mixed = mix_sources(documents, block=16).toPandas()
    assert len(mixed) == documents.count() and (mixed["taken"] <= 3 * mixed["size"]).all()
    for _, source in mixed.groupby("source_size"):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 32
    unique = documents.dropDuplicates(["doc_id"])
    texts = mixed_documents(unique, block=16)
    assert texts.columns == documents.columns
    assert sum(len(r.text.split()) for r in texts.collect()) == mix_sources(unique, block=16).agg({"taken": "sum"}).head()[0]


def test_shards_of_the_mixture_draw_their_sources(documents):
    counts = draw_counts([1000, 0, 50, 3000], 7, seed=1)
    assert counts.sum(axis=0).tolist() == [1000, 0, 50, 3000]
    assert counts.sum(axis=1).max() - counts.sum(axis=1).min() <= 1
    assert len({tuple(row) for row in counts.tolist()}) == 7  # every shard has a draw of its own
    assert draw_counts([], 3, seed=1).shape == (3, 0)

    pieces = mixed_shards(documents, block=16, shards=5).toPandas()
    slots = pieces.drop_duplicates(["source", "slot"]).groupby("shard").size()
    assert len(slots) == 5 and slots.max() - slots.min() <= 1
    mixed = mix_sources(documents, block=16, shards=5).toPandas()
    assert (pieces["end"] - pieces["begin"]).sum() == mixed["taken"].sum()
    for doc_id, held in pieces.groupby("doc_id")["shard"]:
        assert set(held) == {shard for row in mixed.loc[mixed["doc_id"] == doc_id, "shards"] for shard in row}
    assert mixed_shards(documents.limit(0)).count() == 0


def test_mixture_tells_rows_apart_without_ids(spark):
    rows = [(i % 2 or None, " ".join(f"w{i}x{j}" for j in range(5 * i)), "en", "web") for i in range(40)] + [(7, text, "en", "web") for text in ("", " ", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, block=16)
    assert mixed.count() == len(rows)
    texts = [r.text.split() for r in mixed_documents(docs, block=16).collect()]
    assert sum(map(len, texts)) == mixed.agg({"taken": "sum"}).head()[0]
    assert max(map(len, texts)) > 100
    assert sorted(r.taken for r in mixed.collect()) == sorted(r.taken for r in mix_sources(docs.repartition(3), block=16).collect())


def test_shards(documents):
    shards = shard_documents(documents, 4).toPandas()
    sizes = shards.groupby("shard")["size"].sum()
    assert len(shards) == documents.count() and len(sizes) == 4 and sizes.max() - sizes.min() < 0.1 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in shards.groupby("shard")["slot"])


def test_quality(spark):
    random.seed(4)
    word = lambda: "".join(random.choices("aeioustnr", k=5))
    good = [(i, " ".join(word() for _ in range(80))) for i in range(60)]
    bad = [(100 + i, " ".join(f"{word()}###" for _ in range(80))) for i in range(60)]
    odd = [(200, "one two three four five\n" * 4), (201, None), (202, "a\n\na\nb $ c")]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i, _ in (good + bad)[::2]], "doc_id long, quality int, toxic int")
    judged = {r.doc_id: r for r in judge_quality(docs, fit_quality(docs, labels)).collect()}
    assert all(judged[i].kept == (i < 100) for i, _ in good + bad)
    counts = lambda i: tuple(judged[i])[1:6] + (judged[i].base_failed,)
    assert counts(200) == (20, 76, 0, 3, 20, True) and counts(201) == (0, 0, 0, 0, 0, True) and counts(202) == (5, 5, 1, 1, 0, True)


def test_url_rules(spark):
    random.seed(2)
    labels = ["a", "b", "com"]
    urls = [(i, "http://" + ".".join(random.choices([*labels, "B", ""], k=random.randint(1, 4))) + random.choice(["", "/"]) + "".join(random.choices("ab/?#", k=5))) for i in range(800)]
    urls += [(900, None), (901, "x"), (902, "a://b://c")]
    rules = {(".".join(random.choices(labels, k=random.randint(1, 3))), "".join(random.choices("/ab", k=random.randint(0, 3)))): random.choice(["allow", "block"]) for _ in range(60)}
    rows = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")
    for r in judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rows).collect():
        after = (dict(urls)[r.page_id] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", after)[0]
        path = re.match(r"[^?#]*", after[len(host) :])[0]
        fitting = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if host and f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host.lower(), path, *(max(fitting)[2:] if fitting else (None, "allow")))


def test_page_text(spark):
    page = (
        "<body><header>Site</header><div class=menu>Home</div><div id='cookie-notice'>Cookies</div><main><div class='post-1'><h1>Big &amp; small</h1>"
        "<p>One<b>two</b>\n three.<p>A &lt; b<br>next<ul><li>item</ul><form>mail</form><div class=comments><p>a reader says a lot here</div></div></main><footer>f</footer>"
    )
    assert Page(page).text(None) == "Big & small Onetwo three. A < b next item"
    rows = spark.createDataFrame([(1, "http://x/1", page), (2, None, None), (3, "http://x/2", "plain")], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in extract_text(rows).collect()} == {1: 41, 2: 0, 3: 5}


def test_neighbours(spark):
    grid = np.stack(np.meshgrid(*[range(8)] * 3), -1).reshape(-1, 3)
    path = grid[np.argsort(hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    vectors = np.random.default_rng(1).standard_normal((400, 16)).round(3)
    vectors[100:140] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(450, None), (500, [0.0] * 16), (550, [float("nan")] * 16)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in range(0, 400, 50):
        score = (unit @ unit[query]).round(12)
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != query][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == best
    assert len(found) == 40


def test_repeated_vectors_have_different_neighbours(spark):
    vectors = np.random.default_rng(2).standard_normal((60, 8)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    once = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    nearest = next(r.vec_id for r in once if (r.query_id, r.rank) == (0, 1))
    again = nearest_vectors(spark.createDataFrame(rows + [rows[0]] * 6 + [rows[nearest]] * 6, "vec_id long, embedding array<double>")).collect()
    assert len(once) == 10 and sorted(again) == sorted(once)


def test_words_are_encoded_once_for_all_tasks_of_a_worker(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = pa.RecordBatch.from_pydict({"text": ["some words, some again", "It's 42 words"]})
    encode = lambda: [x.tolist() for x in packing._tokenizer_of_worker(path)(next(blocks(iter([texts]))))]
    first = encode()
    monkeypatch.setattr(packing.WordTokenizer, "_learn", None)
    assert encode() == first
