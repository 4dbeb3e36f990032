"""Packing documents into training sequences by best-fit decreasing.

Overlong documents are first cut into full windows.  What is left of them,
and all shorter documents, go by decreasing length into the open window with
the least room that still holds them, found in a segment tree over the
remaining capacities.  The few windows that stay rather empty are cut at
powers of two, lengths at which a sequence needs no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices
from .tokens import word_encoder


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least
        ``length``, and that room; None if there is none."""
        at = length + self.leaves
        while not self.count[at]:
            # up to the next subtree on the right
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset in it for pieces of at most ``capacity``."""
    window, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_windows, used = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_windows.take_tightest(length)
        if found is None:
            found, used = (used, capacity), used + 1
        window[i], offset[i] = found[0], capacity - found[1]
        if found[1] > length:
            open_windows.add(found[0], found[1] - length)
    return window, offset


def pack(sizes: np.ndarray, capacity: int, min_fill: float) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that place all tokens of
    documents of the given sizes, sorted by sequence and offset."""
    full = sizes // capacity
    doc = np.repeat(np.arange(len(sizes)), full)
    first = np.repeat(np.cumsum(full) - full, full)
    whole = np.stack([doc, (np.arange(len(doc)) - first) * capacity, np.full(len(doc), capacity),
                      np.arange(len(doc)), np.zeros(len(doc), np.int64)], axis=1)
    rest = np.flatnonzero(sizes % capacity)
    lengths = sizes[rest] % capacity
    window, offset = best_fit(lengths, capacity)
    pieces = np.stack([rest, sizes[rest] - lengths, lengths, window, offset], axis=1)
    pieces = pieces[np.lexsort((offset, window))]
    fill = np.bincount(window, weights=lengths).astype(np.int64)
    sparse = (fill < min_fill * capacity)[pieces[:, 3]] if len(pieces) else np.zeros(0, bool)
    kept, used = pieces[~sparse], len(doc) + len(fill)
    kept[:, 3] += len(doc)
    cut = [part for w in np.unique(pieces[sparse, 3]) for part in _cut_at_powers(pieces[pieces[:, 3] == w], int(fill[w]))]
    for k, part in enumerate(cut):
        part[:, 3] = used + k
    return np.concatenate([whole, kept, *cut])


def _cut_at_powers(pieces: np.ndarray, fill: int) -> Iterator[np.ndarray]:
    """The pieces of one window as sequences whose lengths are the powers of
    two that add up to ``fill``, longest first."""
    start = 0
    for bit in range(fill.bit_length() - 1, -1, -1):
        if size := fill & (1 << bit):
            low, high = np.maximum(pieces[:, 4], start), np.minimum(pieces[:, 4] + pieces[:, 2], start + size)
            part = pieces[high > low].copy()
            low, high = low[high > low], high[high > low]
            part[:, 1] += low - part[:, 4]
            part[:, 2], part[:, 4] = high - low, low - start
            yield part
            start += size


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, min_fill: float = 0.98,
                   pool_tokens: int = 4_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All tokens of ``docs`` as pieces of sequences of at most ``capacity`` tokens.

    One row per piece: id, start (tokens of its document before it), ids
    (binary, little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset.  A document is its token ids and ``end_id``; a null or empty text
    is that id alone.  Every task packs its own documents in pools of about
    ``pool_tokens``, so nothing is shuffled and memory stays bounded; more
    documents to a pool mean less padding.  Repeated rows are packed each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_id = word_encoder(tokenizer), TaskContext.get().partitionId() << 33
        held, tokens = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encoder.encode(part.column("text"))
                # the end id goes behind each document
                held.append((part.column("id"), np.insert(ids, ends[1:], end_id), np.diff(ends) + 1))
                tokens += len(ids) + len(part)
                if tokens >= pool_tokens:
                    out, next_id = emit(held, next_id)
                    yield from out
                    held, tokens = [], 0
        if held:
            yield from emit(held, next_id)[0]

    def emit(held: list, next_id: int) -> tuple[list[pa.RecordBatch], int]:
        names = pa.concat_arrays([h[0] for h in held])
        ids, sizes = (np.concatenate([h[k] for h in held]) for k in (1, 2))
        doc, start, length, sequence, offset = pack(sizes, capacity, min_fill).T
        data, begin = ids.astype("<u4").tobytes(), 4 * ((np.cumsum(sizes) - sizes)[doc] + start)
        found = [names.take(pa.array(doc)), pa.array(start),
                 pa.array([data[b:b + n] for b, n in zip(begin.tolist(), (4 * length).tolist())], pa.binary()),
                 pa.array(sizes[doc]), pa.array(sequence + next_id), pa.array(offset)]
        batch = pa.RecordBatch.from_arrays(found, names=["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
        return [batch.slice(k, 5000) for k in range(0, len(doc), 5000)], next_id + int(sequence.max()) + 1

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long") \
        .withColumnRenamed("id", id_col)
