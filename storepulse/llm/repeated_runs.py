"""Periodic runs of words: passages that repeat themselves over and over.

A run is a stretch of words that has a smallest period q, spans it at least
four times and six words at least, and cannot be extended to either side.

Every run is found at its last word.  Word by word, the suffix automaton gives
the node of the text read so far.  The path from there to the root holds all
its suffixes, and each piece of the path has a colour: the place where those
suffixes ended last.  A link-cut tree yields these pieces and recolours the
whole path.  A suffix of length L that ended d words earlier makes a repetition
of period d and length L + d, which is a square or more once L reaches d.

In a run every window of five words occurs twice, so the automaton reads only
the stretches that such windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices

REPEATS, SHORTEST = 4, 6
WINDOW = 5

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_automaton(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links, longest lengths and the node of each prefix.  Node 1 is the root, 0 stands for none."""
    follow, link, length, ends = [{}, {}], [0, 0], [0, 0], []
    last = 1
    for code in codes:
        node, at = len(length), last
        length.append(length[last] + 1)
        follow.append({})
        link.append(1)
        while at and code not in follow[at]:
            follow[at][code] = node
            at = link[at]
        if at:
            old = follow[at][code]
            if length[old] == length[at] + 1:
                link[node] = old
            else:
                split = len(length)
                length.append(length[at] + 1)
                follow.append(follow[old].copy())
                link.append(link[old])
                while at and follow[at].get(code) == old:
                    follow[at][code] = split
                    at = link[at]
                link[old] = link[node] = split
        last = node
        ends.append(node)
    return link, length, ends


class PathColours:
    """Colours of the nodes of a tree, where a whole path to the root is recoloured at once.

    Each piece of one colour is a splay tree ordered by depth; its top holds the colour.
    """

    def __init__(self, parent: list[int]):
        self.up = parent[:]
        self.left, self.right = [0] * len(parent), [0] * len(parent)
        self.colour = [-1] * len(parent)

    def _to_top(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while True:
            p = up[x]
            if left[p] == x:
                on_left = True
            elif right[p] == x:
                on_left = False
            else:
                return
            g = up[p]
            below = left[g] == p or right[g] == p
            if below:
                # two levels: straight lines turn the upper edge first, bends the lower one
                top = up[g]
                if left[g] == p:
                    if on_left:
                        b = left[g] = right[p]
                        if b:
                            up[b] = g
                        right[p], up[g] = g, p
                        b = left[p] = right[x]
                        if b:
                            up[b] = p
                        right[x], up[p] = p, x
                    else:
                        b = right[p] = left[x]
                        if b:
                            up[b] = p
                        b = left[g] = right[x]
                        if b:
                            up[b] = g
                        left[x], right[x], up[p], up[g] = p, g, x, x
                elif on_left:
                    b = left[p] = right[x]
                    if b:
                        up[b] = p
                    b = right[g] = left[x]
                    if b:
                        up[b] = g
                    left[x], right[x], up[g], up[p] = g, p, x, x
                else:
                    b = right[g] = left[p]
                    if b:
                        up[b] = g
                    left[p], up[g] = g, p
                    b = right[p] = left[x]
                    if b:
                        up[b] = p
                    left[x], up[p] = p, x
                replaced = g
            else:
                top = g
                if on_left:
                    b = left[p] = right[x]
                    right[x] = p
                else:
                    b = right[p] = left[x]
                    left[x] = p
                if b:
                    up[b] = p
                up[p] = x
                replaced = p
            up[x] = top
            if left[top] == replaced:
                left[top] = x
            elif right[top] == replaced:
                right[top] = x
            else:
                self.colour[x] = self.colour[replaced]
                return

    def recolour(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Give the path from ``node`` to the root a new colour.  Yields the
        deepest node and the old colour of each piece it had, deepest piece first."""
        below, x = 0, node
        while x:
            self._to_top(x)
            old, cut = self.colour[x], self.right[x]
            yield x, old
            if cut:
                self.colour[cut] = old
            self.right[x] = below
            below, x = x, self.up[x]
        self.colour[below] = colour


def runs_of(codes: list[int]) -> list[tuple[int, int, int]]:
    """start, length and period of every run, by its last word."""
    link, length, ends = suffix_automaton(codes)
    paths, found = PathColours(link), []
    for i, node in enumerate(ends):
        for deepest, end in paths.recolour(node, i):
            period = i - end
            span = length[deepest] + period
            if end >= 0 and span >= SHORTEST and span >= REPEATS * period \
                    and (i + 1 == len(codes) or codes[i + 1] != codes[i + 1 - period]):
                found.append((i + 1 - span, span, period))
    return found


def repeated_stretches(codes: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the stretches in which every window of ``WINDOW`` words occurs twice or more."""
    n = len(codes) - WINDOW + 1
    if n < 2:
        return []
    mixed = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        # equal hashes of different windows only lengthen a stretch
        mixed = (mixed ^ codes[k:n + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    place = np.minimum(np.searchsorted(twice, mixed), len(twice) - 1)
    edges = np.flatnonzero(np.diff(twice[place] == mixed, prepend=False, append=False))
    return [(int(s), int(e) + WINDOW - 1) for s, e in zip(edges[::2], edges[1::2]) if e - s + WINDOW - 1 >= SHORTEST]


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """start, length and period of every run of a text, by start, then period."""
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(w, len(known)) for w in words], np.uint64)
    return sorted((start + s, length, period) for start, end in repeated_stretches(codes)
                  for s, length, period in runs_of(codes[start:end].tolist()))


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_words, runs (start, length and period in words, by start, then
    period) and collapsed_text for every row of ``docs``.

    Words are parted by ASCII white space.  collapsed_text keeps the first
    period of each run and drops its other words; the words left are joined by
    one space.  Null texts count as empty and have no runs; repeated rows get
    the same result each; columns other than the id and the text are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, runs, texts = [], [], []
                for text in part.column("text").cast(pa.large_binary()).to_pylist():
                    words = (text or b"").split()
                    sizes.append(len(words))
                    runs.append(text_runs(words))
                    for start, length, period in reversed(runs[-1]):
                        words[start + period:start + length] = [None] * (length - period)
                    texts.append(b" ".join(w for w in words if w is not None) if runs[-1] else b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(_RUN)),
                     pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "n_words", "runs", "collapsed_text"])

    kind = rows.schema["id"].dataType.simpleString()
    run = "struct<start: long, length: long, period: long>"
    return rows.mapInArrow(search, f"id {kind}, n_words long, runs array<{run}>, collapsed_text string") \
        .withColumnRenamed("id", id_col)
