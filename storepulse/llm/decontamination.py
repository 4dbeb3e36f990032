"""Benchmark passages in training documents: find them, and cut them out.

Every run of ten words of a benchmark item is a window; a shorter item is one
window.  The windows are broadcast as a hash set.  Each task slides over its
documents' words, looks up the windows whose hash is known, and verifies them
word by word.

One broadcast holds at most about ``BLOCK_WORDS`` benchmark words.  A larger
benchmark is dealt into blocks of that size, and the documents pass them one
after the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, stage

WINDOW = 10
BLOCK_WORDS = 1_000_000
#: Words of one piece of a benchmark item; pieces overlap so that no window is cut.
PIECE_WORDS = 10_000

#: Letters in lower case, digits and all bytes beyond ASCII; the rest parts words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64())])


def normalised_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: ASCII digits and letters, in lower case, and all other characters beyond ASCII."""
    return (text or b"").translate(_FOLD).split()


class WindowSet:
    """The windows of some benchmark texts, each with the items that hold it."""

    BITS = 22

    def __init__(self, pieces: list[tuple[str | None, list[bytes]]]):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set]] = {}
        for item, words in pieces:
            if words:
                width = min(WINDOW, len(words))
                known = self.items.setdefault(width, {})
                codes = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32)
                for k in range(len(codes) - width + 1):
                    known.setdefault(codes[k:k + width].tobytes(), set()).add(item)
        self.filters = {width: self._filter(width, known) for width, known in self.items.items()}

    def _filter(self, width: int, known: dict[bytes, set]) -> np.ndarray:
        marks = np.zeros(1 << self.BITS, bool)
        windows = np.frombuffer(b"".join(known), np.int32).reshape(-1, width)
        marks[self._hash(windows.T, len(windows))] = True
        return marks

    def _hash(self, columns, n: int) -> np.ndarray:
        mixed = np.zeros(n, np.uint64)
        for column in columns:
            mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed >> np.uint64(64 - self.BITS)

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """start and width of every window that stands in ``words``, and the items that hold them."""
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))
        hits, items = [], set()
        for width, known in self.items.items():
            n = len(codes) - width + 1
            if n < 1:
                continue
            hashes = self._hash((codes[k:n + k] for k in range(width)), n)
            seen = set()
            for k in np.flatnonzero(self.filters[width][hashes]).tolist():
                window = codes[k:k + width].tobytes()
                if window in known:
                    hits.append((k, width))
                    if window not in seen:
                        seen.add(window)
                        items |= known[window]
        return hits, items


def _joined(n: int, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans (start, length) within ``n`` words, those that touch made one."""
    edge = np.zeros(n + 1, np.int64)
    for start, length in spans:
        edge[start] += 1
        edge[start + length] -= 1
    turns = np.flatnonzero(np.diff(np.cumsum(edge) > 0, prepend=False))
    return [(int(s), int(e - s)) for s, e in zip(turns[::2], turns[1::2])]


def _benchmark_pieces(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for item, text in zip(part.column("item").to_pylist(), part.column("text").cast(pa.large_binary()).to_pylist()):
                    words = normalised_words(text)
                    for k in range(0, max(len(words) - WINDOW + 1, min(len(words), 1)), PIECE_WORDS):
                        piece = words[k:k + PIECE_WORDS + WINDOW - 1]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([item], pa.string()), pa.array([len(piece)], pa.int64()), pa.array([b" ".join(piece)])],
                            names=["item", "n", "words"])

    return stage(rows.mapInArrow(cut, "item string, n long, words binary"), "benchmark-pieces")


def _scan(docs: DataFrame, windows: WindowSet) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, spans, items = [], [], []
                before = zip(part.column("spans").to_pylist(), part.column("items").to_pylist())
                for text, (old, names) in zip(part.column("text").cast(pa.large_binary()).to_pylist(), before):
                    words = normalised_words(text)
                    hits, found = shared.value.search(words)
                    sizes.append(len(words))
                    hits += [(s["start"], s["length"]) for s in old]
                    spans.append(_joined(len(words), hits) if hits else hits)
                    items.append(sorted((found - {None}).union(names)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text"), pa.array(sizes, pa.int64()),
                     pa.array(spans, pa.list_(_SPAN)), pa.array(items, pa.list_(pa.string()))],
                    names=["id", "text", "n_words", "spans", "items"])

    return docs.mapInArrow(scan, docs.schema)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text",
                            block_words: int = BLOCK_WORDS) -> DataFrame:
    """id, text, n_words, spans and items for every row of ``docs``.

    spans are the stretches of words (start, length) that stand in some window
    of the benchmark, and items the ids, as text, of the benchmark items that
    hold these windows.  Null, empty and wordless texts have neither, on both
    sides.  Rows with one item id make one item; a text without an item id is
    found, but not listed.  Repeated documents get the same result each.  Other
    columns of either table are not read.
    """
    pieces = _benchmark_pieces(benchmark, item_col, item_text_col)
    blocks = -(-(pieces.agg(F.sum("n")).first()[0] or 0) // block_words)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<struct<start: long, length: long>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    for block in range(max(blocks, 1)):
        if block:
            # one set of windows in a task's memory at a time
            found = stage(found, "benchmark-passages")
        chosen = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(max(blocks, 1))) == block)
        found = _scan(found, WindowSet([(r["item"], r["words"].split()) for r in chosen.toLocalIterator()]))
    return found.withColumnsRenamed({"id": id_col, "text": text_col})


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given stretches of words (start, length); what stands between other words stays."""
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_FOLD))]
    kept, at = [], 0
    for start, length in spans:
        kept.append(data[at:places[start][0]])
        at = places[start + length - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              most_hit: float = 0.5, **names) -> DataFrame:
    """id and text of the documents, without the passages that the benchmark also holds.

    A document that stands in the benchmark with more than the share
    ``most_hit`` of its words is dropped whole.  All others stay, null and
    empty texts too.
    """
    found = find_benchmark_passages(docs, benchmark, id_col, text_col, **names)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["length"])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                texts = [cut_spans(t, [(s["start"], s["length"]) for s in spans]) if spans else t
                         for t, spans in zip(part.column(text_col).to_pylist(), part.column("spans").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(id_col), pa.array(texts, pa.string())], names=[id_col, text_col])

    kept = found.where(hit <= F.lit(most_hit) * F.col("n_words")).select(id_col, text_col, "spans")
    return kept.mapInArrow(clean, kept.drop("spans").schema)
