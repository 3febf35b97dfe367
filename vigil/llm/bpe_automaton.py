"""Byte-pair encoding by an automaton that reads tokens.

The automaton starts with one state that takes any base token and leads to
itself. Each merge then adds its gadget: after the left token the right one
can no longer follow, and a new arc, labelled with the merged token, leads where
the two arcs led before. What the finished automaton accepts is exactly what
merging in order gives, so a word has one path, and so has each of its beginnings.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.kernels import blocks
from vigil.llm.packing import WordTokenizer

KNOWN_ARCS = 1 << 18


class TokenAutomaton:
    """States, arcs and labels for a vocabulary and its merges, most important merge first.

    A gadget copies a state but for one arc, so states are kept as differences:
    the state after a token that m gadgets have changed is (token, m), and
    `blocked` says which gadget took which arc from it. Arcs made later begin
    with an older arc (`left`) and are open where that one is; a state made from
    another (`follows`) has its arcs as they were at that time.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.labels = {number: text for text, number in vocabulary.items()}
        self.arcs = dict(vocabulary)
        self.left: dict[int, int] = {}
        self.follows: dict[int, int] = {}
        self.made: dict[int, int] = {}
        self.blocked: dict[tuple[int, int], int] = {}
        self.known: dict[tuple[int, int], bool] = {}
        made = {a + b for a, b in merges}
        if len(made) != len(merges):
            raise ValueError("each merge must make a token of its own")
        ready = set(vocabulary) - made
        for step, (a, b) in enumerate(merges):
            if a not in ready or b not in ready:
                raise ValueError(f"the merge of {a!r} and {b!r} comes before its parts")
            self._add_gadget(step, vocabulary[a], vocabulary[b], vocabulary[a + b])
            ready.add(a + b)
        for text in vocabulary:
            for n in range(1, len(text)):
                self.arcs.setdefault(text[:n], -1)

    def _add_gadget(self, step: int, left: int, right: int, merged: int) -> None:
        """Close the arc `right` after `left`; `merged` leads to the state that `right` leads to now."""
        if self._is_open(left, right):
            self.blocked[left, right] = step
            self.left[merged], self.follows[merged], self.made[merged] = left, right, step
        else:
            del self.arcs[self.labels[merged]]

    def _is_open(self, state: int, arc: int) -> bool:
        """Whether the state after the token `state` has the arc `arc`."""
        never = len(self.labels)
        before: int | None = state
        until = never
        while before is not None:
            own: int | None = arc
            since = never
            while own is not None:
                step = self.blocked.get((before, own), never)
                if step < until and step <= since and step < never:
                    return False
                own, since = self.left.get(own), self.made.get(own, never)
            before, until = self.follows.get(before), self.made.get(before, never)
        return True

    def encode(self, word: list[str]) -> list[int]:
        """The labels on the one path that spells `word`, given as a list of its base tokens.

        Every beginning of the word has one path as well; `last` holds its last arc.
        """
        size = len(word)
        last: list[int] = [-1] * (size + 1)
        begin = [0] * (size + 1)
        for at in range(size):
            state, text = last[at], ""
            for to in range(at, size):
                text += word[to]
                arc = self.arcs.get(text)
                if arc is None:
                    break
                if arc < 0:
                    continue
                if at:
                    open_ = self.known.get((state, arc))
                    if open_ is None:
                        if len(self.known) > KNOWN_ARCS:
                            self.known.clear()
                        open_ = self.known[state, arc] = self._is_open(state, arc)
                    if not open_:
                        continue
                last[to + 1], begin[to + 1] = arc, at
        path = []
        while size:
            path.append(last[size])
            size = begin[size]
        return path[::-1]


class AutomatonTokenizer(WordTokenizer):
    """Token ids of whole blocks; the file's own rules split the text into words, the automaton encodes them."""

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(self.tokenizer.to_str())["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.automaton = TokenAutomaton(model["vocab"], [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]])

    def _encode(self, text: str) -> list[int]:
        ids: list[int] = []
        at = 0
        for found in self.special.finditer(raw := text.encode()):
            ids += self._encode_words(raw[at : found.start()].decode())
            ids.append(self.tokenizer.token_to_id(found[0].decode()))
            at = found.end()
        return ids + self._encode_words(raw[at:].decode())

    def _encode_words(self, text: str) -> list[int]:
        ids: list[int] = []
        for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text)) if text else ():
            ids += self.automaton.encode([*word[:-1], word[-1] + self.suffix])
        return ids

    def _learn(self, new: list[str]) -> np.ndarray:
        encoded = [np.array(self._encode(word), np.uint32) for word in new]
        places = np.arange(len(new)) + len(self.first) - 1
        self.ids = np.concatenate((self.ids, *encoded))
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum([len(x) for x in encoded], dtype=np.int64)))
        return places


@lru_cache(maxsize=1)
def _compiled(path: str) -> AutomatonTokenizer:
    """Compiled once in each Python worker."""
    return AutomatonTokenizer(path)


def arc_labels(path: str) -> pa.Array:
    """The text of each id; empty where the file has none."""
    from tokenizers import Tokenizer

    texts = {number: text for text, number in Tokenizer.from_file(path).get_vocab(with_added_tokens=True).items()}
    return pa.array([texts.get(i, "") for i in range(max(texts) + 1)])


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every text of `docs` (doc_id, text), without special tokens added.

    `tokenizer` is the path of a byte-pair tokenizer file that splits at white space,
    keeps nothing of it and marks the ends of words. Returns doc_id and ids. Null
    and empty texts have no ids, repeated rows are encoded each for itself, other
    columns are ignored, and no rows give no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids, begins = _compiled(tokenizer)(block)
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids.view(np.int32)))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add `decoded`, the labels of the arcs named by `ids`, joined by one space; null or no ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = arc_labels(tokenizer)
        for batch in batches:
            ids = batch.column("ids").fill_null([])
            begins = np.asarray(ids.offsets) - ids.offsets[0].as_py()
            texts = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), labels.take(ids.flatten()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(texts, " ")], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, encoded.select("*", F.lit("").alias("decoded")).schema)
