"""Fill-in-the-middle samples and byte-pair encoding against plain statements of what they return, on made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from vigil.llm import fill_middle, packing
from vigil.llm.bpe_automaton import TokenAutomaton, decode_ids, encode_texts
from vigil.llm.fill_middle import fill_in_middle, restore_texts
from vigil.llm.kernels import blocks
from vigil.llm.queries import word_tokenizer

SCHEMA = "doc_id long, text string, form string, output string, ids string"


@pytest.fixture(scope="module")
def texts():
    random.seed(5)
    parts = ["the", "House", "it's", "3.14", "école", "a_b", "İx", "...", "don't", "中文", " ", "\n\t ", " ", "<", "P>", "é", "\x00"]
    made = ["".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(400)]
    return [*enumerate(made), (7, "the same id twice"), (None, "no id"), (901, None), (902, ""), (903, " \n"), (904, "a <P> b"), (905, "<|endoftext|> x<|startoftext|>y"), (906, "word " * 60_000), (907, "x1" * 40_000)]


def sample(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_and_restored_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in texts], SCHEMA)
    rows = restore_texts(fill_in_middle(docs)).collect()
    assert Counter(map(tuple, rows)) == Counter((i, *sample(i, t or ""), t or "") for i, t in texts)
    assert {r.form for r in rows} == {"plain", "spm", "psm"}
    assert restore_texts(fill_in_middle(docs.limit(0))).count() == 0


def test_displacement_in_stretches(monkeypatch):
    import numpy as np

    start, shift = np.array([0, 3, 3, 7]), np.array([5, 9, -2, 1])
    expected = [5, 6, 7, 1, 2, 3, 4, 8, 9, 10]
    for size in (1, 2, 3, 100):
        monkeypatch.setattr(fill_middle, "BLOCK_BYTES", size)
        assert [int(x) for _, part in fill_middle._displaced(start, shift, 10) for x in part] == expected


def test_ids_and_decoded_texts(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in texts], SCHEMA)
    encoded = encode_texts(docs, path)
    found = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in decode_ids(encoded, path).collect())
    expected = [(i, tuple(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts]
    assert found == Counter((i, ids, library.decode(list(ids), skip_special_tokens=False)) for i, ids in expected)
    assert decode_ids(encode_texts(docs.limit(0), path), path).count() == 0


def merged(word, merges):
    """Apply the merges in order, each from left to right."""
    parts = list(word)
    for a, b in merges:
        i = 0
        while i < len(parts) - 1:
            if (parts[i], parts[i + 1]) == (a, b):
                parts[i : i + 2] = [a + b]
            i += 1
    return parts


def test_automaton_equals_merging_in_order():
    random.seed(6)
    for _ in range(150):
        tokens, merges = ["a", "b", "c"], []
        for _ in range(random.randint(0, 12)):
            pair = (random.choice(tokens), random.choice(tokens))
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        automaton = TokenAutomaton({t: i for i, t in enumerate(tokens)}, merges)
        for _ in range(60):
            word = random.choices("abc", k=random.randint(1, 12))
            assert [tokens[i] for i in automaton.encode(word)] == merged(word, merges), (word, merges)


def test_automaton_refuses_ambiguous_merges():
    with pytest.raises(ValueError, match="of its own"):
        TokenAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("a", "a"), ("a", "aa"), ("aa", "a")])
    with pytest.raises(ValueError, match="before its parts"):
        TokenAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])


def test_known_words_take_sixteen_bytes_each(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 300)
    tokenizer = packing.WordTokenizer(word_tokenizer())
    # Made-up texts with more different words than are remembered.
    texts = [" ".join(f"word{i * n % 211} {chr(97 + i % 26) * n}" for i in range(60)) for n in range(1, 12)]
    for text in texts:
        (block,) = blocks(iter([pa.record_batch({"text": [text]})]))
        ids, _ = tokenizer(block)
        assert ids.tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert tokenizer.known.nbytes + tokenizer.place.nbytes == 16 * (len(tokenizer.first) - 1)
