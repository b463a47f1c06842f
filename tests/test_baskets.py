"""Products bought together: every pair of every basket, a very large one included."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from tallyspark.plans.baskets import basket_pairs

FACT = "customer_id string, product_id string, sale_date timestamp_ntz"


@pytest.mark.parametrize("group", [3, 64])
def test_pairs_match_a_plain_count(spark, group):
    rnd = random.Random(2)
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour)
    rows = [(f"c{rnd.randrange(12)}", f"p{int(rnd.random() ** 2 * 25):02}", at(rnd.randrange(1, 6), rnd.randrange(24))) for _ in range(400)]
    rows += [("wholesale", f"p{i:02}", at(1)) for i in range(40)] + [(None, "p01", at(1)), ("c1", None, at(1))]
    baskets = {}
    for customer, product, time in rows:
        if customer and product:
            baskets.setdefault((customer, time.date()), set()).add(product)
    one = Counter(p for b in baskets.values() for p in b)
    two = Counter(pair for b in baskets.values() for pair in itertools.combinations(sorted(b), 2))
    n, least = len(baskets), 3 / len(baskets)
    want = {pair: (k, k / n, (k / n) / ((one[pair[0]] / n) * (one[pair[1]] / n))) for pair, k in two.items() if k / n >= least}
    found = basket_pairs(spark.createDataFrame(rows, FACT), least, group).collect()
    assert len(found) == len(want) > 20
    for r in found:
        assert (r.pair_baskets, r.support, r.lift) == pytest.approx(want[r.product_a, r.product_b])


def test_no_sales(spark):
    assert basket_pairs(spark.createDataFrame([], FACT)).count() == 0
