"""Basket rules by listing all sets, recommendations by their quality, calibration by pooling in plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabulon.functions.columns import SALES_SCHEMA
from tabulon.plans import baskets, calibration
from tests.conftest import duck_rows
from tabulon.plans.sales import SALES_KEYED_TABLE_SQL


def write_lines(spark, folder, rows):
    lines = spark.createDataFrame(rows, SALES_SCHEMA + ", source_file string")
    lines.write.parquet(os.path.join(folder, "invoice_lines.parquet"))
    return folder


@pytest.mark.parametrize("folder,least", [("small_dir", 0.02), ("odd_dir", 0.01)])
def test_rules_by_counting_every_set(spark, request, folder, least):
    tables_dir = request.getfixturevalue(folder)
    sql = f"SELECT invoice_no, upper(trim(stock_code)) FROM ({SALES_KEYED_TABLE_SQL}) WHERE invoice_no NOT LIKE 'C%'"
    held = {}
    for invoice, code in duck_rows(tables_dir, sql)[1]:
        held.setdefault(invoice, set()).add(code)
    singles = Counter(code for codes in held.values() for code in codes)
    counts, size = {(code,): n for code, n in singles.items() if n / len(held) >= least}, 2
    common = {code for code, in counts}
    while True:
        larger = Counter(s for codes in held.values() for s in itertools.combinations(sorted(codes & common), size))
        larger = {s: n for s, n in larger.items() if n / len(held) >= least}
        if not larger:
            break
        counts |= larger
        size += 1
    expected = {}
    for items, n in counts.items():
        for code in items if len(items) > 1 else ():
            others = tuple(c for c in items if c != code)
            confidence = n / counts[others]
            expected[others, code] = (n, n / len(held), confidence, confidence / (counts[(code,)] / len(held)))
    found = {(tuple(r.if_codes), r.then_code): tuple(r)[2:] for r in baskets.basket_rules(spark, tables_dir, least).collect()}
    assert found.keys() == expected.keys() and len(found) > 1
    for key, values in found.items():
        assert values == pytest.approx(expected[key])


def test_recommendations_stay_in_the_customers_group(spark, scratch):
    rng = random.Random(6)
    rows = []  # made-up sales: three groups of customers and products
    for customer in range(180):
        group = customer % 3
        for product in rng.sample(range(36), 18):
            day = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(300))
            code = f"{group}{product:02}"
            rows.append((f"{customer:04}{product:02}", code, "THING", 1, f"{day} 10:00:00", 1.0, float(customer), "X", f"{day}.csv"))
    rows.append(("C1", "999", "THING", -1, "2023-01-01 10:00:00", 1.0, 5.0, "X", "2023-01-01.csv"))
    write_lines(spark, scratch, rows)
    found = baskets.product_recommendations(spark, scratch, show=False).collect()
    bought = {(row[6], row[1]) for row in rows}
    assert len(found) == 1800 == len({(r.customer_id, r.stock_code) for r in found} - bought)
    assert {r.rank for r in found} == set(range(1, 11))
    own = sum(int(r.stock_code[0]) == int(r.customer_id) % 3 for r in found)
    assert own >= 0.9 * len(found)
    hits = baskets.recommendation_hits(baskets.bought_products(spark, scratch), 10).first()
    assert hits.later_purchases > 300 and hits.recommended > 1.5 * hits.best_sellers > 0


def test_few_products(spark, scratch):
    sale = lambda customer, code: (f"{customer}{code}", code, "THING", 1, None, 1.0, customer, "X", "2023-01-01.csv")
    write_lines(spark, scratch, [sale(1.0, "A"), sale(1.0, " b"), sale(2.0, "B"), sale(2.0, "C "), sale(3.0, "c")])
    found = {(r.customer_id, r.stock_code) for r in baskets.product_recommendations(spark, scratch, show=False).collect()}
    assert found == {(1.0, "C"), (2.0, "A"), (3.0, "A"), (3.0, "B")}


def plain_rates(points):
    """Blocks of (score, rate) by pooling neighbours that fall."""
    blocks = []
    for score, target in sorted(points):
        if blocks and blocks[-1][1] == score:
            first, _, total, n = blocks.pop()
            blocks.append([first, score, total + target, n + 1])
        else:
            blocks.append([score, score, target, 1])
    pooled = []
    for block in blocks:
        pooled.append(block)
        while len(pooled) > 1 and pooled[-2][2] / pooled[-2][3] >= pooled[-1][2] / pooled[-1][3]:
            (first, _, a, n), (_, last, b, m) = pooled[-2:]
            pooled[-2:] = [[first, last, a + b, n + m]]
    return [point for first, last, total, n in pooled for point in ((first, total / n), (last, total / n))]


def rate_at(points, score):
    if score <= points[0][0]:
        return points[0][1]
    for (a, x), (b, y) in itertools.pairwise(points):
        if a <= score <= b:
            return x if a == b else x + (y - x) * (score - a) / (b - a)
    return points[-1][1]


def test_rates_by_pooling(spark):
    rng = random.Random(8)
    schema = "score double, target int, rate string"
    learning = [(s, int(rng.random() < s)) for s in (rng.randrange(1, 40) / 50 for _ in range(400))]
    scores = [i / 97 for i in range(97)] + [None, float("nan")]
    points = plain_rates(learning)
    odd = [(None, 1, "x"), (float("nan"), 1, "x"), (0.5, None, "x")]
    rows = spark.createDataFrame([(*row, "x") for row in learning] + odd, schema).drop("rate").repartition(4)
    found = calibration.with_rates(rows, spark.createDataFrame([(s, 1) for s in scores], "score double, target int")).collect()
    assert len(found) == len(scores)
    for row in found:
        if row.score is None or row.score != row.score:
            assert row.rate is None
        else:
            assert row.rate == pytest.approx(rate_at(points, row.score), abs=1e-9)
    nothing = calibration.with_rates(rows.limit(0), rows)
    assert nothing.where(F.col("rate").isNotNull()).count() == 0


def test_rates_fit_later_days_better_than_scores(spark, mid_dir):
    rated = calibration.calibrated_scores(spark, mid_dir, show=False)
    errors = calibration.calibration_errors(rated).first()
    assert errors.rows > 100 and errors.rate_error < errors.score_error
