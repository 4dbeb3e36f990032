"""Training sequences in a shuffled global order, in shards of fixed stride.

Documents are tokenized into sequences of equal length.  A keyed Feistel
permutation gives each sequence its slot in the order: the same key always
yields the same order, and no list of positions is kept anywhere.  A shard
holds a range of slots as binary records of one size, so a reader finds slot
``s`` at byte ``s % shard_records * stride`` of shard ``s // shard_records``
and can go on from any record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import dense_index, slices
from .tokens import word_encoder


def feistel(index: np.ndarray, n: int, key: int, rounds: int = 6) -> np.ndarray:
    """A keyed permutation of 0 .. n - 1.

    The network permutes the numbers of an even number of bits; a result of
    ``n`` or more is put through it again until it is below (cycle-walking).
    """
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for k in range(rounds):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + k * 0xD1B54A32D192ED03) % (1 << 64))) \
                * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(31)) & mask)
        out[walking] = left << half | right
        walking[walking] = out[walking] >= n
    return out.astype(np.int64)


def slot_of(index: Column, n: int, key: int) -> Column:
    """``feistel`` as a column function."""
    @F.pandas_udf("long")
    def permute(numbers: pd.Series) -> pd.Series:
        return pd.Series(feistel(numbers.to_numpy(), n, key))
    return permute(index)


def cut_sequences(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Sequences of ``length`` tokens: first_doc (id of the document of the first
    token), first_start (its tokens before that), n_tokens (what follows is
    padding with ``end_id``) and record (binary, unsigned 16-bit little-endian).

    The documents of a task follow one another, each closed by ``end_id``;
    only a task's last sequence is padded.  Null and empty texts are that id
    alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        if encoder.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary does not fit 16-bit records")
        rest = np.empty(0, np.uint16)
        names, starts = None, np.empty(0, np.int64)  # documents of the rest, and where each starts in it
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encoder.encode(part.column("text"))
                new = np.insert(ids, ends[1:], end_id).astype("<u2")
                begin = len(rest) + ends[:-1] + np.arange(len(part))
                names = part.column("id") if names is None else pa.concat_arrays([names, part.column("id")])
                rest, starts = np.concatenate([rest, new]), np.concatenate([starts, begin])
                cut = len(rest) // length * length
                if cut:
                    yield records(rest[:cut], names, starts)
                    first = max(int(np.searchsorted(starts, cut, side="right")) - 1, 0)
                    rest, names, starts = rest[cut:], names.slice(first), starts[first:] - cut
        if len(rest):
            yield records(rest, names, starts)

    def records(tokens: np.ndarray, names: pa.Array, starts: np.ndarray) -> pa.RecordBatch:
        at = np.arange(0, len(tokens), length)
        doc = np.searchsorted(starts, at, side="right") - 1
        padded = np.pad(tokens, (0, -len(tokens) % length), constant_values=end_id).tobytes()
        return pa.RecordBatch.from_arrays(
            [names.take(pa.array(doc)), pa.array(at - starts[doc]), pa.array(np.minimum(length, len(tokens) - at)),
             pa.array([padded[2 * k:2 * (k + length)] for k in at.tolist()], pa.binary())],
            names=["first_doc", "first_start", "n_tokens", "record"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"first_doc {kind}, first_start long, n_tokens long, record binary")


def write_training_order(sequences: DataFrame, path: str, key: int = 1, shard_records: int = 8192) -> DataFrame:
    """Write ``sequences`` (a column ``record`` of equal-sized binaries and any
    others) in permuted order to ``path``, a new folder.

    Each shard is the one file of its folder ``shard=<number>``: its records by
    slot, each followed by a line feed, so the stride is the record's size plus
    one.  Returns the index of the order: slot, shard, position (of the record
    in its shard) and the other columns.
    """
    numbered = dense_index(sequences, "_number", "training-sequences")
    total = max(numbered.count(), 1)
    ordered = numbered.withColumn("slot", slot_of(F.col("_number"), total, key)) \
        .withColumn("shard", F.floor(F.col("slot") / shard_records))
    (ordered.select("shard", "slot", F.col("record").cast("string").alias("value"))
     .repartitionByRange(-(-total // shard_records), "shard").sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").text(path, lineSep="\n"))
    return ordered.select("slot", "shard", (F.col("slot") % shard_records).alias("position"),
                          *(c for c in sequences.columns if c != "record"))


def read_records(content: bytes, length: int, start: int = 0) -> np.ndarray:
    """Token ids of a shard's records from record ``start`` on, one per row."""
    stride = 2 * length + 1
    rows = np.frombuffer(content, np.uint8, offset=start * stride).reshape(-1, stride)[:, :-1]
    return np.ascontiguousarray(rows).view("<u2")
