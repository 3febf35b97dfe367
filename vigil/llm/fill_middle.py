"""Fill-in-the-middle samples: a text cut in three whose parts change places around markers.

Displacement scatter: the cuts of all texts of a block go into a difference
array, whose running sum says how far each byte moves. One scatter then writes
the samples of the whole block. To restore a text, the markers found in its sample
give the same array for the way back, and one gather reads the bytes in
their old order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.kernels import BLOCK_BYTES, blocks, words

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
# The order of the parts (0 prefix, 1 middle, 2 suffix) in each form, with the marker before each.
FORMS = {"psm": ((0, PREFIX), (2, SUFFIX), (1, MIDDLE)), "spm": ((2, SUFFIX), (0, PREFIX), (1, MIDDLE))}
SAMPLE = "n long, form string, prefix_chars long, middle_chars long, output string"


def _displaced(start: np.ndarray, shift: np.ndarray, length: int) -> Iterator[tuple[slice, np.ndarray]]:
    """New places of `length` bytes, a stretch at a time; bytes from start[i] up to start[i + 1] move by shift[i]."""
    step = np.diff(shift, prepend=0)
    carried = 0
    for low in range(0, length, BLOCK_BYTES):
        high = min(low + BLOCK_BYTES, length)
        a, b = np.searchsorted(start, (low, high))
        change = np.ones(high - low, np.int64)
        np.add.at(change, start[a:b] - low, step[a:b])
        change[0] += low - 1 + carried
        carried += int(step[a:b].sum())
        yield slice(low, high), np.cumsum(change)


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _layout(cuts: np.ndarray, spm: np.ndarray) -> tuple[np.ndarray, dict[bytes, np.ndarray]]:
    """For texts cut at cuts[:, 0..3], how far each part moves from its text's start, and where each marker goes."""
    size = np.diff(cuts, axis=1)
    moved, marks = np.zeros_like(size), {m: np.zeros(len(cuts), np.int64) for m in (PREFIX, SUFFIX, MIDDLE)}
    for form, chosen in (("psm", ~spm), ("spm", spm)):
        at = np.zeros(len(cuts), np.int64)
        for part, mark in FORMS[form]:
            marks[mark] = np.where(chosen, at, marks[mark])
            at = at + MARK
            moved[:, part] = np.where(chosen, at - (cuts[:, part] - cuts[:, 0]), moved[:, part])
            at = at + size[:, part]
    return moved, marks


def _number(digits: int) -> Column:
    """The given group of eight hexadecimal digits of `_hash` as a number."""
    return F.conv(F.substring("_hash", 8 * digits + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Turn `percent` of the texts of `docs` (doc_id, text) into samples with the middle at the end.

    A unit is a word with the white space before it, or white space at the end of
    the text. Two hashes of seed and doc_id cut the text between units; of the
    texts chosen, `spm_percent` begin with the suffix (form spm), the others with the
    prefix (psm). Returns doc_id, n (units), form, prefix_chars, middle_chars (code points) and output.
    Empty and null texts, and texts that hold a marker, stay as they are
    (form plain, no part lengths). Rows with equal ids are cut by the same hashes; a null id
    counts as an empty one. Other columns are ignored, and no rows give no samples.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets, found = block.data, block.offsets, words(block)
            column = lambda name, block=block: np.asarray(block.rows.column(name))
            first, many = found.first[:-1], np.diff(found.first)
            last = np.where(many > 0, np.append(found.end, 0)[found.first[1:] - 1], offsets[:-1])
            units = many + (last < offsets[1:])
            marked = np.zeros(len(units), bool)
            for m in re.finditer(b"<[PSM]>", data.tobytes()):
                row = int(np.searchsorted(offsets, m.start(), "right")) - 1
                marked[row] |= m.end() <= offsets[row + 1]
            plain = (units == 0) | marked | (column("draw") % 100 >= percent)
            spm = column("spm") % 100 < spm_percent
            ends = np.append(found.end, 0)
            place = lambda unit: np.where(unit == 0, offsets[:-1], np.where(unit > many, offsets[1:], ends[np.maximum(first + unit - 1, 0)]))
            one, two = column("one") % (units + 1), column("two") % (units + 1)
            cuts = np.stack((offsets[:-1], place(np.minimum(one, two)), place(np.maximum(one, two)), offsets[1:]), 1)
            moved, marks = _layout(cuts, spm)
            moved[plain] = 0
            begins = offsets + np.concatenate(([0], np.cumsum(np.where(plain, 0, 3 * MARK))))
            out = np.empty(begins[-1], np.uint8)
            for mark, at in marks.items():
                for i, letter in enumerate(mark):
                    out[(begins[:-1] + at)[~plain] + i] = letter
            shift = (moved + (begins - offsets)[:-1, None]).ravel()
            for own, target in _displaced(cuts[:, :3].ravel(), shift, len(data)):
                out[target] = data[own]
            letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)))
            chars = np.diff(letters[cuts], axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id"),
                    pa.array(units, pa.int64()),
                    pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm"))),
                    pa.array(chars[:, 0], pa.int64(), mask=plain),
                    pa.array(chars[:, 1], pa.int64(), mask=plain),
                    _texts(out, begins),
                ],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    hashed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256).alias("_hash"))
    drawn = hashed.select("doc_id", "text", *(_number(i).alias(name) for i, name in enumerate(("one", "two", "draw", "spm"))))
    return drawn.mapInArrow(make, f"doc_id long, {SAMPLE}")


def restore_texts(samples: DataFrame) -> DataFrame:
    """Rebuild the texts of `samples` from `form` and `output`; adds the column `restored`.

    A null output is empty. The samples must be those of fill_in_middle: each
    marker stands once in a form other than plain.
    """

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "output"):
            data, offsets = block.data, block.offsets
            form = np.asarray(block.rows.column("form").to_pylist(), object)
            plain, spm = form == "plain", form == "spm"
            at = {m: offsets[:-1].copy() for m in (PREFIX, SUFFIX, MIDDLE)}
            for m in re.finditer(b"<[PSM]>", data.tobytes()):
                row = int(np.searchsorted(offsets, m.start(), "right")) - 1
                if not plain[row] and m.end() <= offsets[row + 1]:
                    at[m[0]][row] = m.start()
            prefix, suffix, middle = (at[m] + MARK for m in (PREFIX, SUFFIX, MIDDLE))
            size = np.stack((np.where(spm, at[MIDDLE], at[SUFFIX]) - prefix, offsets[1:] - middle, np.where(spm, at[PREFIX], at[MIDDLE]) - suffix), 1)
            size[plain] = 0
            size[plain, 0] = np.diff(offsets)[plain]
            source = np.stack((np.where(plain, offsets[:-1], prefix), middle, suffix), 1).ravel()
            start = np.concatenate(([0], np.cumsum(size.ravel())))
            out = np.empty(start[-1], np.uint8)
            for own, origin in _displaced(start[:-1], source - start[:-1], len(out)):
                out[own] = data[origin]
            yield pa.RecordBatch.from_arrays([*block.rows.columns, _texts(out, start[::3])], [*block.rows.schema.names, "restored"])

    return samples.mapInArrow(restore, samples.select("*", F.lit("").alias("restored")).schema)
