"""Near-duplicate join: all links between documents whose word n-grams overlap.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  The join works on distinct shingle sets, so exact
copies cost nothing:

1. Each set gets a MinHash signature; sets that agree in one band of it are
   tied together, and tied sets form clusters that hold every possible link.
2. Within a cluster the signatures are compared a few values at a time.  A
   pair is dropped once the posterior probability that it reaches the
   threshold, given the matches so far, falls below ``TOLERANCE``.
3. The pairs left are verified exactly on the shingles themselves.

Large clusters are cut into blocks that are compared pairwise in separate
tasks.  A task returns link counts and as many links as it takes to connect
its documents, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import number_rows, slices, stage

SHINGLE = 5
THRESHOLD = 0.8
#: Signature length: BANDS bands of ROWS values.  A pair at the threshold shares
#: no band with probability (1 - 0.8 ** ROWS) ** BANDS, about 7 in a million.
BANDS, ROWS = 30, 5
#: Values compared before each look at the posterior.
STEP = 15
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-6
#: A block holds about so many shingles and at most so many documents.
BLOCK_SHINGLES, BLOCK_DOCS = 500_000, 500

_draw = np.random.default_rng(7)
_FACTORS = (_draw.integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * 2 + 1).astype(np.uint32)
_OFFSETS = _draw.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``SHINGLE`` words.

    Words are lower-cased and parted by white space; punctuation at their
    ends does not count.  A shorter text is one shingle; a text without words
    has none.
    """
    words = [w for w in (x.strip(_PUNCTUATION) for x in (text or "").lower().split()) if w]
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(_word_code, words), np.uint64, len(words))
    width = min(SHINGLE, len(codes))
    mixed = np.zeros(len(codes) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ codes[k:len(codes) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


@lru_cache(maxsize=200_000)
def _word_code(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values (uint32) of a non-empty set of shingles."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 1024):
        values = low[start:start + 1024, None] * _FACTORS + _OFFSETS
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(least, values.min(axis=0), out=least)
    return least


@lru_cache(maxsize=None)
def least_matches(seen: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest matches among ``seen`` MinHash values with which a pair stays.

    Before any value every similarity is held equally likely.  After m matches
    the similarity is Beta(m + 1, seen - m + 1) distributed, which exceeds the
    threshold with the probability that a Binomial(seen + 1, threshold) is at
    most m.
    """
    total = 0.0
    for m in range(seen + 1):
        total += comb(seen + 1, m) * threshold ** m * (1 - threshold) ** (seen + 1 - m)
        if total >= tolerance:
            return m
    return seen


def _candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pairs (row of left, row of right) that the signatures do not rule out."""
    matches = np.zeros((len(left), len(right)), np.uint8 if BANDS * ROWS < 256 else np.uint16)
    for k in range(STEP):
        matches += left[:, k, None] == right[:, k]
    pairs = np.argwhere(matches >= least_matches(STEP))
    same = matches[pairs[:, 0], pairs[:, 1]].astype(np.int64)
    for start in range(STEP, BANDS * ROWS, STEP):
        same += (left[pairs[:, 0], start:start + STEP] == right[pairs[:, 1], start:start + STEP]).sum(axis=1)
        stay = same >= least_matches(start + STEP)
        pairs, same = pairs[stay], same[stay]
    return pairs


def _verified(left: list[np.ndarray], right: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """The pairs whose exact Jaccard similarity reaches the threshold."""
    keep = np.zeros(len(pairs), bool)
    order = np.argsort(pairs[:, 0], kind="stable")
    bounds = np.flatnonzero(np.diff(pairs[order, 0], prepend=-1, append=-1))
    for start, end in zip(bounds[:-1], bounds[1:]):
        rows = order[start:end]
        own = left[pairs[rows[0], 0]]
        for part in np.array_split(rows, len(rows) // 256 + 1):
            others = [right[j] for j in pairs[part, 1]]
            sizes = np.array([len(x) for x in others])
            theirs = np.concatenate(others)
            found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            shared = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
            # in whole numbers: shared / union >= threshold
            keep[part] = shared * 1000 >= round(THRESHOLD * 1000) * (len(own) + sizes - shared)
    return pairs[keep]


def _set_key(hashes: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None


def _band_keys(hashes: np.ndarray) -> list[int] | None:
    values = signature(hashes).reshape(BANDS, ROWS) if len(hashes) else ()
    return [xxhash.xxh3_64_intdigest(v.tobytes(), seed=k) - (1 << 63) for k, v in enumerate(values)] or None


def sign_texts(rows: DataFrame) -> DataFrame:
    """row, id, n_shingles, set_key (128-bit hash of the shingle set) and bands
    (a hash of each band of the signature) of every row of ``rows`` (row, id,
    text); set_key and bands are null for texts without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [shingles(t) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(map(_set_key, sets), pa.binary()), pa.array(map(_band_keys, sets), pa.list_(pa.int64()))],
                    names=["row", "id", "n_shingles", "set_key", "bands"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("row", "id", "text").mapInArrow(
        sign, f"row long, id {kind}, n_shingles long, set_key binary, bands array<long>")


def components(edges: DataFrame) -> DataFrame:
    """node and root (its component's smallest node) for every node of the
    undirected ``edges`` (a, b: long); loops alone do not make a node.

    In each round every node first ties its larger neighbours, then its
    smaller ones, to the smallest node it knows, until nothing changes.  The
    rounds grow with the logarithm of the longest chain, and each is written
    to the shared work folder.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = stage(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = larger.join(least, "a")
        edges = tied.select("a", F.col("m").alias("b")).union(tied.where("b <> m").select("b", "m")).distinct()


def _connect(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row that ``pairs`` connect it to."""
    least = np.arange(n)
    while True:
        new = least.copy()
        np.minimum.at(new, pairs[:, 0], least[pairs[:, 1]])
        np.minimum.at(new, pairs[:, 1], least[pairs[:, 0]])
        new = new[new]
        if (new == least).all():
            return least
        least = new


def compare_block(members: pd.DataFrame) -> pd.DataFrame:
    """Links between the sets of one block, or of two blocks of a cluster.

    ``members``: node, copies, part and text, and the two parts i and j to
    compare.  Returns node, least (the smallest node that links of this
    block connect it to) and partners (linked documents, copies counted).
    """
    members = members.sort_values("node", ignore_index=True)
    sets = [shingles(t) for t in members["text"]]
    empty = pd.DataFrame({"node": [], "least": [], "partners": []}, dtype="int64")
    if len(sets) < 2:
        return empty
    signs = np.stack([signature(s) for s in sets])
    first, second = members["i"][0], members["j"][0]
    left, right = (np.flatnonzero(members["part"] == k) for k in (first, second))
    pairs = _candidates(signs[left], signs[right])
    if first == second:
        pairs = pairs[pairs[:, 0] < pairs[:, 1]]
    pairs = _verified([sets[k] for k in left], [sets[k] for k in right], pairs)
    if not len(pairs):
        return empty
    pairs = np.stack([left[pairs[:, 0]], right[pairs[:, 1]]], axis=1)
    nodes, copies = members["node"].to_numpy(), members["copies"].to_numpy()
    partners = np.zeros(len(nodes), np.int64)
    np.add.at(partners, pairs[:, 0], copies[pairs[:, 1]])
    np.add.at(partners, pairs[:, 1], copies[pairs[:, 0]])
    linked = partners > 0
    return pd.DataFrame({"node": nodes[linked], "least": nodes[_connect(len(nodes), pairs)][linked],
                         "partners": partners[linked]})


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, class_id and n_links for every row of ``docs``.

    Linked documents share a class, named by its smallest id.  n_links is the
    number of other rows within the threshold, exact copies counted.  Null and
    empty texts, and texts of punctuation alone, have no links and a class of
    their own.  Repeated rows are copies of each other; rows may share an id or have none,
    and other columns are not read.
    """
    # texts are fetched again by their row, as ids can be null or repeated
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = stage(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    signed = stage(sign_texts(rows), "signatures")
    sets = stage(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("row", "bands")).alias("one"), F.min("id").alias("id"), F.count("*").alias("copies"),
        F.first("n_shingles").alias("n_shingles"))
        .select("set_key", F.col("one.row").alias("node"), "id", "copies", "n_shingles", F.col("one.bands").alias("bands")),
        "shingle-sets")
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    clusters = components(banded.join(shared, "band").select(F.col("node").alias("a"), F.col("least").alias("b")))

    members = stage(clusters.join(sets.drop("bands"), "node"), "cluster-members")
    parts = members.groupBy("root").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS)).cast("int").alias("parts"))
    # every pair of parts meets in one task; a part also meets itself
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    # members and texts both grow with the corpus, so neither is broadcast
    blocks = (members.drop("id").hint("merge").join(rows.select(F.col("row").alias("node"), "text"), "node").join(parts, "root")
              .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
              .select("root", "node", "copies", "text", "part", other)
              .withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")}).drop("other"))
    links = stage(blocks.groupBy("root", "i", "j").applyInPandas(compare_block, "node long, least long, partners long"),
                  "near-copy-links")

    classes = components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    partners = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    placed = stage(sets.select("set_key", "node", "id", "copies").join(classes, "node", "left").join(partners, "node", "left")
                   .withColumn("root", F.coalesce("root", "node")), "near-copy-classes")
    names = placed.groupBy("root").agg(F.min("id").alias("class_id"))
    found = placed.join(names, "root").select(
        "set_key", "class_id", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"))
    return (signed.select("id", "set_key").join(found, "set_key", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def drop_near_copies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the first row of each class of near copies.

    Rows are told apart by their place, so null and repeated ids make no
    difference.  Texts without words are no copies of each other: all stay.
    """
    rows, row = number_rows(docs, "numbered-documents")
    kept = link_near_copies(rows, row, text_col).where(F.col(row) == F.col("class_id")).select(row)
    return rows.join(kept, row, "left_semi").select(*docs.columns)
