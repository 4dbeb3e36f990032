"""Trie of conversation prefixes: where conversations run alike, and what sharing saves.

Each distinct sequence of first turns is a node; the conversations that start
with it are its members, and the smallest member's id names it.

A count-min sketch over the digests of all prefixes comes first.  A prefix
whose estimate is one has a single member, and so has every longer one of that
conversation: these tails are emitted where they stand.  Only the prefixes up
to there are shuffled and grouped exactly.

Figures of a whole subtree need no walk over the tree.  Each node has one owner,
its smallest member, and a conversation owns its prefixes from some depth on.
So every figure is a sum over the members of what each of them adds by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from .common import stage

#: Cells of each of the sketch's two rows: eight for a prefix, and never more than this (one bit each is broadcast).
MOST_CELLS = 1 << 27
#: Nodes with more children than this hand them their name by broadcast.
MANY_CHILDREN = 10_000

_NODE = ["depth", "a", "b"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row for each prefix of each conversation (columns conv, turn, role,
    text), the empty one included: depth, digest (a, b), digest of the prefix
    before (pa, pb), rest (characters from its last turn on) and last (whether
    the conversation ends here)."""
    said = turns.select("conv", "turn", F.char_length("text").alias("chars"),
                        F.xxhash64("role", "text").alias("x"), F.xxhash64(F.lit(1), "role", "text").alias("y"))
    whole = Window.partitionBy("conv")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    placed = said.select("conv", "chars", "x", "y", F.row_number().over(order).alias("depth"),
                         F.count("*").over(whole).alias("turns"), F.sum("chars").over(whole).alias("all"),
                         F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("so_far"))
    marked = placed.withColumns({"x": F.xxhash64("depth", "x"), "y": F.xxhash64("depth", "y")})
    running = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    digests = marked.withColumns({"a": F.bit_xor("x").over(running), "b": F.bit_xor("y").over(running)})
    own = F.struct("depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("pa"), F.col("b").bitwiseXOR(F.col("y")).alias("pb"),
                   (F.col("all") - F.col("so_far") + F.col("chars")).alias("rest"), (F.col("depth") == F.col("turns")).alias("last"))
    zero = F.lit(0).cast("long")
    root = F.struct(F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("pa"), zero.alias("pb"),
                    F.col("all").alias("rest"), F.lit(False).alias("last"))
    return digests.select("conv", F.inline(F.when(F.col("depth") == 1, F.array(root, own)).otherwise(F.array(own))))


def _shared_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """The sketch, as far as it matters: a bit for each cell that counts two prefixes or more."""
    cell = F.explode(F.array(F.pmod("a", F.lit(cells)), F.pmod("b", F.lit(cells)) + cells)).alias("cell")
    shared = prefixes.where("depth > 0").select(cell).groupBy("cell").count().where("count > 1")
    # Spark's bitmaps hold 32,768 bits each
    parts = (shared.groupBy(F.shiftright("cell", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("cell").bitwiseAND(F.lit(32_767))).alias("bits")))
    sketch = np.zeros((2 * cells // 32_768, 4096), np.uint8)
    for row in parts.toLocalIterator():
        sketch[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return sketch.ravel()


def _mark_tails(prefixes: DataFrame, sketch: np.ndarray, cells: int) -> DataFrame:
    """Add alone (the sketch proves a single member) and tail (so it does for a
    shorter prefix of the conversation).  Prefixes of a conversation stand
    together, by depth; where a file is cut between them, tail may be false too
    often, which costs a row in the shuffle and changes nothing."""
    shared = prefixes.sparkSession.sparkContext.broadcast(sketch)

    def counted_twice(cell: np.ndarray) -> np.ndarray:
        return shared.value[cell // 8] >> (cell % 8).astype(np.uint8) & 1 == 1

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, was_alone = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            alone = (column("depth") > 0) & ~(counted_twice(column("a") % cells) & counted_twice(column("b") % cells + cells))
            convs = column("conv")
            start = np.flatnonzero(np.append(True, convs[1:] != convs[:-1]))
            before = np.cumsum(alone) - alone
            tail = before > np.repeat(before[start], np.diff(np.append(start, len(convs))))
            if was_alone and convs[0] == conv:
                tail[:start[1] if len(start) > 1 else len(convs)] = True
            conv, was_alone = convs[-1], bool(tail[-1] | alone[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone), pa.array(tail)],
                                             names=[*batch.schema.names, "alone", "tail"])

    return prefixes.mapInArrow(mark, StructType([*prefixes.schema, StructField("alone", BooleanType()),
                                                 StructField("tail", BooleanType())]))


def _hash_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids (conv) of each node's rows.
    The ids are read in order, a batch at a time, so a node's size does not matter."""
    dealt = ends.select(*_NODE, "conv").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def done(nodes: list) -> pa.RecordBatch:
            columns = list(zip(*nodes)) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()),
                                               pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.string())],
                                              names=[*_NODE, "ends_sha256"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in _NODE])
            edges = np.append(np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))), batch.num_rows)
            ids, ready = batch.column("conv").to_pylist(), []
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                key, text = tuple(keys[:, start].tolist()), ",".join(map(str, ids[start:end])).encode()
                if key == node:
                    state.update(b"," + text)
                else:
                    if node is not None:
                        ready.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(text)
            yield done(ready)
        if node is not None:
            yield done([(*node, state.hexdigest())])

    return dealt.mapInArrow(digest, "depth int, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each node of the trie of ``turns``.

    conv_id: the smallest member; depth: the number of turns, 0 for the root;
    parent_conv_id: the smallest member of the node above (root: null);
    n_convs: members; n_children: nodes right below; n_leaves: childless nodes
    in the subtree; saved_tokens: characters that need not be stored again if
    each node of the subtree stores its last turn once; ends_sha256: SHA-256 of
    the ids of the members that end here, ascending, comma-joined.

    Conversation ids are integers.  Turns stand in ascending order, null first;
    those that share a number are ordered by a hash of role and text, and
    repeated rows count as turns of their own.  A null role or text is empty.
    Rows without a conversation id are left out, and other columns are not
    read.  ``conversations`` may name conversations without any turn, which
    count at the root.  Without any conversation there are no nodes.
    """
    said = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).where("conv is not null")
    prefixes = stage(_prefixes(said), "conversation-prefixes")
    count = prefixes.where("depth > 0").count()
    cells = 1 << min(max(15, (8 * count).bit_length()), MOST_CELLS.bit_length() - 1)
    marked = stage(_mark_tails(prefixes, _shared_cells(prefixes, cells), cells), "conversation-tails")
    open_ones = marked.where("not tail")
    if conversations is not None:
        silent = (conversations.select(F.col(conv_col).cast("long").alias("conv")).where("conv is not null").distinct()
                  .join(prefixes.where("depth = 0").select("conv"), "conv", "left_anti"))
        zero = F.lit(0).cast("long")
        open_ones = open_ones.unionByName(silent.select(
            "conv", F.lit(0).alias("depth"), *[zero.alias(c) for c in ("a", "b", "pa", "pb", "rest")],
            F.lit(True).alias("last"), F.lit(False).alias("alone"), F.lit(False).alias("tail")))

    # from which depth on a conversation owns its prefixes, and whether its end is a leaf of its own
    first = open_ones.groupBy(*_NODE).agg(F.min(F.struct("conv", "rest")).alias("owner"),
                                          F.bool_or(~F.col("last")).alias("grows"), F.bool_or("alone").alias("alone"))
    owners = first.groupBy(F.col("owner.conv").alias("conv")).agg(
        F.min(F.struct("depth", F.col("owner.rest").alias("rest"))).alias("own"),
        F.bool_or(F.col("alone") | ~F.col("grows")).alias("leaf"))
    known = open_ones.join(owners, "conv", "left")
    nodes = stage(known.groupBy(*_NODE).agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.min("pa").alias("pa"), F.min("pb").alias("pb"),
        F.count_if(~F.col("last") & (F.col("own.depth") <= F.col("depth") + 1)).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("rest") - F.coalesce("own.rest", F.lit(0)), F.lit(0))).alias("saved_tokens")), "prefix-nodes")

    # children ask for the name of the node above; few nodes have many, and those few are broadcast
    above = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"),
                                                 F.col("conv_id").alias("parent_conv_id"), "n_children")
    link, busy = ["depth", "pa", "pb"], F.col("n_children") > MANY_CHILDREN
    crowded, others = F.broadcast(above.where(busy).drop("n_children")), above.where(~busy).drop("n_children")
    named = nodes.join(crowded, link).unionByName(nodes.join(crowded, link, "left_anti").join(others, link, "left"))

    hashed = _hash_ends(open_ones.where("last"))
    no_ids, own_id = F.sha2(F.lit(""), 256), F.sha2(F.col("conv_id").cast("string"), 256)
    numbers = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    shared = named.join(hashed, _NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        # a node above that is not among them was emitted as a tail of the same conversation
        F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        *numbers, F.coalesce("ends_sha256", no_ids).alias("ends_sha256"))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    tails = marked.where("tail").select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("conv").alias("parent_conv_id"),
        one.alias("n_convs"), F.when(F.col("last"), zero).otherwise(one).alias("n_children"), one.alias("n_leaves"),
        zero.alias("saved_tokens"), F.when(F.col("last"), own_id).otherwise(no_ids).alias("ends_sha256"))
    return shared.unionByName(tails)
