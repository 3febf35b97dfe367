"""Empty tables, clashing column names, shared texts and the whole pipeline, on made-up rows."""

import random

import pytest

import corpus_pipeline
from vigil.llm import queries
from vigil.llm.html_text import Page
from vigil.llm.mixing import mixed_documents
from vigil.llm.near_duplicates import without_near_duplicates
from vigil.llm.repeated_bytes import remove_repeated_bytes
from vigil.llm.sharding import shard_documents

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
JOBS = [f for name, f in vars(queries).items() if getattr(f, "__module__", "") == queries.__name__ and name != "word_tokenizer"]


def _prose(seed, words=120):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioustnrlm", k=pick.randint(2, 8))) for _ in range(words))


def _corpus():
    """Good and poor texts, copies under other ids, a shared passage, nulls in every column and repeated rows."""
    shared = _prose("shared", 90)
    rows = [(i, f"{_prose(i)} {shared if i % 10 == 0 else ''}", "en", "web" if i % 3 else "book", 1) for i in range(80)]
    rows += [(100 + i, rows[i][1], None, "web", None) for i in range(10)] + [(200 + i, "### " * 50, "en", "web", 1) for i in range(20)]
    return [*rows, (None, _prose("no id"), None, None, None), (300, None, None, None, None), (301, "", "en", None, 0), rows[5], rows[5]]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_pipeline(spark, empty, tmp_path):
    assert corpus_pipeline.run(spark, empty).count() == 0
    rows = _corpus()
    spark.createDataFrame(rows, TABLES["documents"]).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(r[0], int(r[0] < 200), 0) for r in rows if r[0] is not None and r[0] < 300]
    spark.createDataFrame(labels, TABLES["labels"]).dropDuplicates(["doc_id"]).write.parquet(f"{tmp_path}/labels.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = docs.collect()
        assert name == "packing" or docs.columns == [c.split()[0] for c in TABLES["documents"].split(", ")]
    good = sorted((r.doc_id for r in seen["quality rules"]), key=str)
    assert good == sorted([*range(80), 5, 5, *range(100, 110), None], key=str)
    assert sorted((r.doc_id for r in seen["near duplicates"]), key=str) == sorted([*range(80), None], key=str)
    assert not any(_prose("shared", 90) in r.text for r in seen["repeated text"]) and len(seen["repeated text"]) == 81
    assert {r.doc_id for r in seen["packing"]} == {r.doc_id for r in seen["source mixture"]}
    assert sorted(r.length for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(r.length for r in seen["packing"])


@pytest.mark.parametrize("work", [without_near_duplicates, remove_repeated_bytes, mixed_documents], ids=lambda work: work.__name__)
def test_columns_named_like_inner_ones_are_kept(spark, work):
    names = ["_key", "_copy", "_row", "_taken", "_cut_key", "_left", "key", "text_key", "kept", "spans"]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names)
    rows = [(i, _prose(i), "web", *(f"{n} {i}" for n in names)) for i in range(6)]
    found = {tuple(r) for r in work(spark.createDataFrame(rows, schema)).collect()}
    assert {r[0] for r in found} == set(range(6)) and {(r[0], *r[2:]) for r in found} == {(r[0], *r[2:]) for r in rows}


def test_equal_texts_share_a_shard(spark):
    texts = [_prose(i, 5 + i % 40) for i in range(1500)] + ["", None]
    rows = [(3 * i + j, text, lang) for i, text in enumerate(texts) for j, lang in enumerate(("en", "de", None))]
    shards = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 4).toPandas()
    assert (shards.groupby(["text_crc32", "size"])["shard"].nunique() == 1).all()
    sizes = shards.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() < 0.02 * sizes.mean()


def test_every_part_of_an_article_is_kept():
    lead, rest = "A lead of some length, with a few words more.", "The rest is longer. " * 8
    pages = [
        f"<body><div class=intro><p>{lead}</div><div class=rest><p>{rest}</div>",
        f"<body><p>{lead}</p><div><p>{rest}</div>",
        f"<body><main><p>{lead}</p><article><p>{rest}</article></main>",
        f"<body><div><p>{lead}</p><div class=article-body><p>{rest}</div></div>",
        f"<body><article><div class=related-work><p>{lead}</div><p>{rest}</article>",
    ]
    paths = {Page(html).path[Page(html).best()] for html in pages} | {">body>main>article", ">body>div>div.article-body"}
    left_out = "<div class=menu>Menu</div><ul><li><a href=/a>Another page</a></ul><div class=related><a href=/b>More</a></div><div class=comments>No!</div>"
    for html in pages:
        for path in paths:
            assert Page(html + left_out).text(path) == f"{lead} {rest.strip()}"
