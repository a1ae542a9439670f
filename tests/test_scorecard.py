"""The scorecard's bins against plain Python, and its ranking against single features."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabulon.operators.evaluation import roc_auc
from tabulon.plans import scorecard


def test_bins_and_ranking(spark, mid_dir):
    table = {}
    for row in scorecard.default_scorecard(spark, mid_dir).orderBy("slot", "bin").collect():
        table.setdefault(row.slot, []).append(row)
    complete = scorecard.complete_rows(spark, mid_dir)
    train = complete.where("segment = 'train'").collect()
    n, defaults = len(train), sum(row.default_flag for row in train)
    cuts = []
    for slot in range(16):
        values = sorted(row.selected[slot] for row in train)
        cuts.append(sorted({values[math.ceil(n * i / 5) - 1] for i in range(1, 5)} - {values[-1]}))
        bins = table[slot]
        assert [row.upper for row in bins] == [*cuts[slot], None] and [row.bin for row in bins] == list(range(1, len(bins) + 1))
        for low, row in zip([-math.inf, *cuts[slot]], bins):
            inside = [r.default_flag for r in train if low < r.selected[slot] <= (math.inf if row.upper is None else row.upper)]
            assert (row.rows, row.defaults) == (len(inside), sum(inside))
            good = math.log((row.rows - row.defaults + 0.5) / (n - defaults + 0.5))
            assert math.isclose(row.woe, math.log((row.defaults + 0.5) / (defaults + 0.5)) - good, abs_tol=1e-12)
    test = complete.where("segment = 'test'").withColumn("bins", scorecard.bins_of(cuts))
    looked_up = scorecard._looked_up([[row.points for row in table[slot]] for slot in range(16)])
    score = F.aggregate(looked_up, F.lit(0.0), lambda total, x: total + x)
    assert roc_auc(test.select(score.alias("score"), F.col("default_flag").alias("target"))).first()[0] > 0.55
