"""Frequent product sets against brute-force enumeration of the baskets."""

from collections import Counter
from itertools import combinations

import pytest

from starloom.catalog import jobs
from support import data_dir, duck


def _baskets(scale):
    rows = duck(data_dir(scale)).sql("SELECT DISTINCT sales_order_id, product_id FROM order_detail").fetchall()
    baskets = {}
    for order, product in rows:
        baskets.setdefault(order, set()).add(product)
    return list(baskets.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_frequent_itemsets_match_enumeration(spark, scale):
    baskets = _baskets(scale)
    n = len(baskets)
    counts = Counter()
    for basket in baskets:
        items = sorted(basket)
        for size in range(1, len(items) + 1):
            for subset in combinations(items, size):
                counts[subset] += 1
    want = {s: c for s, c in counts.items() if c * 50 >= n}
    got = {tuple(r.items): r.freq for r in jobs()["frequent_itemsets"](spark, data_dir(scale)).collect()}
    assert got == want
