"""Recommended products against a plain count over all pairs of users."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from storepulse.operators import recommend as rc


def _expected(bought: list[tuple[str, int]], most: int) -> list[tuple]:
    baskets = {}
    for user, sku in bought:
        baskets.setdefault(user, set()).add(sku)
    found = []
    for user, own in baskets.items():
        score = Counter()
        for other, theirs in baskets.items():
            if other != user:
                for sku in theirs - own:
                    score[sku] += len(own & theirs)
        best = sorted((-n, sku) for sku, n in score.items() if n)[:most]
        found += [(user, rank, sku, -n) for rank, (n, sku) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("most", [1, 4, 50])
def test_parts_and_blocks_find_the_best_of_all_products(spark, monkeypatch, most):
    draw = random.Random(most)
    bought = sorted({(f"u{draw.randrange(40)}", int(draw.paretovariate(0.7)) % 37) for _ in range(220)} | {("alone", 99)})
    for limit, value in (("PART_PURCHASES", 60), ("BLOCK_PAIRS", 300), ("_AT_ONCE", 100)):
        monkeypatch.setattr(rc, limit, value)
    found = rc.recommend(spark.createDataFrame(bought, "user_id string, sku_id long"), most)
    assert sorted(map(tuple, found.collect())) == _expected(bought, most)


def test_scores_of_all_products_are_not_shuffled(spark):
    plan = rc.recommend(spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "user_id string, sku_id long"), 10)
    text = plan._jdf.queryExecution().executedPlan().toString()
    # the only sums are the users per pair of products; those per user and product stay within a block
    assert "sum(users" not in text and "FlatMapCoGroupsInPandas" in text
