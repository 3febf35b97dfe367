"""Best-fit packing of tokenised documents into sequences of a fixed length.

Minimum bin slack: the longest piece left opens a sequence, and a subset-sum
over the lengths still available, held as one bit per sum, finds the fullest
feasible filling. That combination is taken out as often as the lengths allow,
so the search sees a histogram of at most `capacity` lengths however many
pieces there are, and each piece then finds its place by its rank among the
pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.kernels import Block, SpanHash, blocks, words
from vigil.llm.storage import running_total, stored

KNOWN_WORDS = 1 << 20


class Share(NamedTuple):
    """Pieces of one length, ranked `from_rank` to `to_rank`, fill `per_sequence` places in each of a row of sequences."""

    length: int
    from_rank: int
    to_rank: int
    per_sequence: int
    first_sequence: int
    offset: int


class WordTokenizer:
    """Token ids of whole blocks for a tokenizer that never joins across white space.

    Each different word is encoded once, for as long as it is remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.special = re.compile(b"|".join(re.escape(x.content.encode()) for x in self.tokenizer.get_added_tokens_decoder().values()) or b"(?!)")
        self._forget()

    def _forget(self) -> None:
        # Digests of the known words in order, and the place of each one's ids; arrays take a tenth of a dictionary's memory.
        self.known = np.zeros(0, np.int64)
        self.place = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.first = np.zeros(1, np.int64)

    def _cut(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words in lower case, parted further where a letter meets a punctuation mark or digit."""
        data, found = block.data, words(block)
        if self.special.search(data.tobytes()):
            return data, found.start, found.end
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        letter = (data >= 97) & (data <= 122)
        mark = (data > 32) & (data < 127) & ~letter
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-1] = (letter[:-1] & mark[1:]) | (mark[:-1] & (data[:-1] != 39) & letter[1:])
        ends = starts.copy()
        starts[found.start] = ends[found.end] = True
        return data, np.flatnonzero(starts[:-1]), np.flatnonzero(ends)

    def _learn(self, new: list[str]) -> np.ndarray:
        """Encode words met for the first time and return their places; together where each is one run of letters, else one by one."""
        joined = [i for i, w in enumerate(new) if w.isalpha() and w.lower().isalpha()]
        letters = np.array(self.tokenizer.encode_batch_fast([" ".join(new[i] for i in joined)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends[letters]) + 1
        if len(ends) != len(joined):
            joined, letters, ends = [], letters[:0], ends[:0]
        known = set(joined)
        single = [i for i in range(len(new)) if i not in known]
        others = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast([new[i] for i in single], add_special_tokens=False)]
        lengths = np.concatenate((np.diff(ends, prepend=0), [len(x) for x in others])).astype(np.int64)
        places = np.empty(len(new), np.int64)
        places[[*joined, *single]] = np.arange(len(new)) + len(self.first) - 1
        self.ids = np.concatenate((self.ids, letters, *others))
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum(lengths)))
        return places

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text begins."""
        data, start, end = self._cut(block)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(block.offsets), np.int64)
        digest = SpanHash(data)(start, end).view(np.int64)
        unique, where, inverse = np.unique(digest, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(unique, self.known, assume_unique=True))
        if len(new):
            raw, at = data.tobytes(), where[new]
            places = self._learn([raw[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist())])
            before = np.searchsorted(self.known, unique[new])
            self.known, self.place = np.insert(self.known, before, unique[new]), np.insert(self.place, before, places)
        place = self.place[np.searchsorted(self.known, unique)][inverse]
        counts = self.first[place + 1] - self.first[place]
        begins = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.repeat(self.first[place] - begins[:-1], counts) + np.arange(begins[-1])]
        return ids, begins[np.searchsorted(start, block.offsets)]


@lru_cache(maxsize=1)
def _tokenizer_of_worker(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs in turn, so that each finds the words of those before it."""
    return WordTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Every document as token ids followed by id 0, cut every `capacity` ids.

    Returns doc_id, piece (from 0), start, length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers) and, if asked for, the ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer_of_worker(tokenizer)
        for block in blocks(batches):
            ids, begins = encode(block)
            out: list[tuple] = []
            for doc_id, a, b in zip(block.rows.column("doc_id").to_pylist(), begins[:-1].tolist(), begins[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(0)).astype("<u4")
                for i, at in enumerate(range(0, len(own), capacity)):
                    piece = own[at : at + capacity]
                    out.append((doc_id, i, at, len(piece), zlib.crc32(piece), *([piece.astype(np.int32)] if with_ids else [])))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def _fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """Lengths, with how many of each, whose sum comes closest to `room` without passing it. Long pieces go first."""
    sums, steps = 1, []
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        steps.append((length, sums))
        left, step = min(int(counts[length]), room // length), 1
        while left:
            step = min(step, left)
            sums |= sums << (step * length)
            left, step = left - step, step * 2
        sums &= (1 << (room + 1)) - 1
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def plan_packing(histogram: dict[int, int], capacity: int) -> list[Share]:
    """Which ranks of each length share sequences; `histogram` has the number of pieces of each length."""
    counts, used = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    for length, many in histogram.items():
        counts[length] = many
    shares, sequence = [], 0
    while len(left := np.flatnonzero(counts)):
        longest = int(left[-1])
        counts[longest] -= 1
        filling = _fullest(counts, capacity - longest)
        counts[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times, offset = min(int(counts[x]) // n for x, n in filling.items()), 0
        for length, many in sorted(filling.items(), reverse=True):
            shares.append(Share(length, int(used[length]), int(used[length]) + times * many, many, sequence, offset))
            used[length] += times * many
            counts[length] -= times * many
            offset += length * many
        sequence += times
    return shares


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Pack all of `docs` (doc_id, text) into few sequences of at most `capacity` tokens.

    `tokenizer` is the path of a tokenizer file that ends words with `</w>`. Returns
    the rows of tokenized_pieces with sequence_id and offset, the piece's place in
    its sequence; pieces of a sequence follow each other without gaps. A null
    or empty text is one end token. Repeated rows are packed each for itself,
    other columns are ignored, and no rows give no sequences.
    """
    cut = tokenized_pieces(docs, tokenizer, capacity, with_ids)
    table = stored(cut.withColumn("_piece", F.monotonically_increasing_id()) if with_ids else cut, "pieces")
    # The ids stay out of the ranking and join their places once these are known.
    pieces = table.drop("ids")
    shares = plan_packing({r[0]: r[1] for r in pieces.groupBy("length").count().collect()}, capacity)
    plan = docs.sparkSession.createDataFrame(shares or [Share(0, 0, 0, 1, 0, 0)], "of_length long, from_rank long, to_rank long, per_sequence long, first_sequence long, base long")
    ranked = running_total(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], F.lit(1), "rank")
    own = (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    place = F.col("rank") - F.col("from_rank")
    placed = ranked.join(F.broadcast(plan), own).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("base") + place % F.col("per_sequence") * F.col("length")).alias("offset"),
    )
    return placed.join(table.select("_piece", "ids"), "_piece").drop("_piece") if with_ids else placed
