"""The best new products for each user, from what buyers of the same products bought.

A user's score for a product adds up, over the products the user has, how many
users bought both.  Nearly every user scores nearly every product, far too many
numbers to store or shuffle.  So users are dealt into parts and products into
blocks; each pair of part and block is scored on its own and passes on only its
best products.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Purchases in a part of the users, and pairs of products in a block.
PART_PURCHASES, BLOCK_PAIRS = 300_000, 2_000_000
#: Numbers that are added up at a time.
_AT_ONCE = 2_000_000


def _best_of_block(bought: pd.DataFrame, together: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` best products of a block for each user of a part."""
    found = {"user_id": [], "sku_id": [], "score": []}
    if len(bought) and len(together):
        together = together.sort_values("held_id")
        skus, users = together["held_id"].to_numpy(), together["users"].to_numpy()
        others, column = np.unique(together["other_id"].to_numpy(), return_inverse=True)
        codes, names = pd.factorize(bought["user_id"])
        order = np.argsort(codes, kind="stable")
        codes, has = codes[order], bought["sku_id"].to_numpy()[order]
        begin = np.searchsorted(skus, has, "left")
        count = np.searchsorted(skus, has, "right") - begin
        # whole users at a time, as many as fit
        work = np.cumsum(np.bincount(codes, weights=count) + len(others))
        starts = np.searchsorted(codes, np.flatnonzero(np.diff(work // _AT_ONCE, prepend=-1)))
        for lo, hi in zip(starts, [*starts[1:], len(codes)]):
            first, n = codes[lo], count[lo:hi]
            user, own = codes[lo:hi] - first, has[lo:hi]
            pair = np.arange(n.sum()) + np.repeat(begin[lo:hi] - np.cumsum(n) + n, n)
            score = np.bincount(np.repeat(user * len(others), n) + column[pair], weights=users[pair],
                                minlength=(user[-1] + 1) * len(others)).reshape(-1, len(others)).astype("int64")
            place = np.minimum(np.searchsorted(others, own), len(others) - 1)
            held = others[place] == own
            score[user[held], place[held]] = 0
            # equal scores go to the smaller product, which comes first
            rank = np.arange(len(others)) - score * len(others)
            best = np.argpartition(rank, most - 1, axis=1)[:, :most] if most < len(others) else np.broadcast_to(
                np.arange(len(others)), score.shape)
            values = np.take_along_axis(score, best, axis=1)
            row, at = np.nonzero(values)
            found["user_id"].append(names.to_numpy()[first + row])
            found["sku_id"].append(others[best[row, at]])
            found["score"].append(values[row, at])
    return pd.DataFrame({c: np.concatenate(v) if v else [] for c, v in found.items()})


def recommend(bought: DataFrame, most: int) -> DataFrame:
    """user_id, rank, sku_id and score of the ``most`` best products that each user has not bought.

    ``bought`` holds each pair of user_id and sku_id once and is read several times."""
    one, other = (bought.select(F.col("user_id").alias("buyer"), F.col("sku_id").alias(c)) for c in ("held_id", "other_id"))
    together = one.join(other.hint("merge"), "buyer").where("held_id <> other_id").groupBy("held_id", "other_id").agg(F.count("*").alias("users"))
    size = bought.groupBy("user_id").agg(F.count("*").alias("n")).agg(F.sum("n"), F.sum(F.col("n").cast("double") * F.col("n"))).first()
    products = bought.select("sku_id").distinct().count()
    parts = int((size[0] or 0) // PART_PURCHASES) + 1
    blocks = int(min(size[1] or 0, products ** 2) // BLOCK_PAIRS) + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    buyers = bought.select("*", F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int").alias("part"), every(blocks).alias("block"))
    pairs = together.select("*", F.pmod(F.xxhash64("other_id"), F.lit(blocks)).cast("int").alias("block")).select("*", every(parts).alias("part"))
    scores = (buyers.groupBy("part", "block").cogroup(pairs.groupBy("part", "block"))
              .applyInPandas(partial(_best_of_block, most=most), "user_id string, sku_id long, score long"))
    best = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "sku_id"))
    return scores.select("user_id", best.alias("rank"), "sku_id", "score").where(F.col("rank") <= most)
