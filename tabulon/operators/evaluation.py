"""Ranking-quality metrics for scored populations.

All metrics are aggregations Spark distributes: the K best rows come from a
``TakeOrderedAndProject`` (memory bounded by K), per-group cut-offs use a
window whose ``row_number() <= k`` filter Spark turns into a per-task group
limit before the shuffle, and ROC areas reduce rows to one row per distinct
score before any ordering is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.ranking import IN_MEMORY_TOP_K, global_rank, ntile_of_rank, score_order, top_k, top_k_ranked
from tabulon.sources.storage import shared_root


def scored_holdout_join(
    scored: DataFrame,
    holdout: DataFrame,
    keys: Sequence[str] = ("msisdn_hash", "request_date"),
    columns: Sequence[str] = ("msisdn_hash", "request_date", "score", "target"),
) -> DataFrame:
    """Inner join of scored rows with the hold-out keys, keeping the scored side.

    Only the key columns of the hold-out are read, so its own label never
    reaches the plan.  Null keys never match; repeated keys on either side
    multiply rows, exactly as an inner join does.
    """
    return scored.select(*columns).join(holdout.select(*keys), list(keys), "inner").select(*columns)


def share_of_positives(label: str = "target") -> Column:
    """Count of label 1 over the count of non-null labels; null when none."""
    return F.try_divide(
        F.count(F.when(F.col(label) == 1, 1)).cast("double"), F.count(F.col(label)).cast("double")
    )


def precision_at_k(
    joined: DataFrame,
    k: int,
    order: Sequence[Column] | None = None,
    label: str = "target",
    in_memory_limit: int = IN_MEMORY_TOP_K,
) -> DataFrame:
    """Share of positives among the first ``k`` rows under ``order``: one row."""
    order = order or score_order(label=label)
    return top_k(joined, order, k, in_memory_limit).agg(share_of_positives(label).alias("precision"))


def precision_at_k_curve(
    joined: DataFrame,
    ks: Sequence[int],
    order: Sequence[Column] | None = None,
    label: str = "target",
    in_memory_limit: int = IN_MEMORY_TOP_K,
) -> DataFrame:
    """Precision at several cut-offs from a single top-K pass.

    The largest cut-off is taken once; each smaller one is a conditional count
    over those rows, so the data is ordered only once.
    """
    if not ks:
        raise ValueError("ks must name at least one cut-off")
    if min(ks) < 0:
        raise ValueError("cut-offs must be at least 0")
    order = order or score_order(label=label)
    top = top_k_ranked(joined, order, max(ks), rank_col="_pos", in_memory_limit=in_memory_limit)
    structs = []
    for k in ks:
        inside = F.col("_pos") <= k
        structs.append(
            F.struct(
                F.lit(int(k)).cast("int").alias("k"),
                F.count(F.when(inside, 1)).alias("kept"),
                F.count(F.when(inside & (F.col(label) == 1), 1)).alias("positives"),
                F.count(F.when(inside & F.col(label).isNotNull(), 1)).alias("labelled"),
            )
        )
    curve = top.agg(F.array(*structs).alias("_c")).select(F.inline("_c"))
    return curve.select(
        "k",
        "kept",
        "positives",
        F.try_divide(F.col("positives").cast("double"), F.col("labelled").cast("double")).alias("precision"),
    )


def precision_at_k_per_group(
    joined: DataFrame,
    group: str,
    k: int,
    order: Sequence[Column] | None = None,
    label: str = "target",
) -> DataFrame:
    """Precision at ``k`` within each value of ``group``.

    ``row_number() <= k`` over a per-group window is planned with a
    ``WindowGroupLimit`` on the map side, so a group holding most of the rows
    still ships only ``k`` rows per task to the shuffle.
    """
    order = order or score_order(label=label)
    w = Window.partitionBy(group).orderBy(*order)
    kept = joined.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k)
    return kept.groupBy(group).agg(F.count(F.lit(1)).alias("kept"), share_of_positives(label).alias("precision"))


def lift_by_rank_group(
    joined: DataFrame,
    groups: int = 10,
    order: Sequence[Column] | None = None,
    label: str = "target",
    group_col: str = "decile",
) -> DataFrame:
    """Rows, positives, positive rate and lift of each rank group (deciles by default).

    Rows are ranked across the cluster (range-partitioned sort, no single
    task), cut into ``groups`` groups of near-equal size like SQL ``ntile``,
    and aggregated; lift is a group's rate over the rate of all rows.
    """
    if groups < 1:
        raise ValueError("groups must be at least 1")
    order = order or score_order(label=label)
    ranked = global_rank(joined, order)
    total = ranked.count()
    grouped = ranked.withColumn(group_col, ntile_of_rank(F.col("_rank"), F.lit(total), groups))
    per = grouped.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(label) == 1, 1)).alias("positives"),
        F.count(F.col(label)).alias("_labelled"),
    )
    everything = Window.partitionBy(F.lit(0))
    rate = F.try_divide(F.col("positives").cast("double"), F.col("_labelled").cast("double"))
    base = F.try_divide(
        F.sum("positives").over(everything).cast("double"), F.sum("_labelled").over(everything).cast("double")
    )
    return per.select(
        group_col, "rows", "positives", rate.alias("rate"), F.try_divide(rate, base).alias("lift")
    )


def approx_precision_at_k(
    joined: DataFrame, k: int, score: str = "score", label: str = "target", relative_error: float = 0.001
) -> DataFrame:
    """Precision above a score threshold chosen to keep about ``k`` rows.

    The threshold is an approximate quantile (rank error at most
    ``relative_error * n``), so no global sort is needed.  The threshold and
    the smallest score above it are both evaluated, and the one keeping a
    count closer to ``k`` wins; this guards against a large tie at the cut.
    """
    pairs = joined.where(F.col(score).isNotNull()).select(score, label)
    shared_root(joined.sparkSession)
    pairs = pairs.checkpoint(eager=True)
    n = pairs.count()
    if n == 0 or k <= 0:
        return pairs.agg(
            F.lit(None).cast("double").alias("threshold"),
            F.lit(0).cast("long").alias("kept"),
            F.lit(None).cast("double").alias("precision"),
        )
    prob = max(0.0, min(1.0, (n - k) / n))
    t = pairs.approxQuantile(score, [prob], relative_error)[0]
    s = F.col(score)
    ge, gt = s >= F.lit(t), s > F.lit(t)
    stats = pairs.agg(
        F.count(F.when(ge, 1)).alias("kept_ge"),
        F.count(F.when(ge & (F.col(label) == 1), 1)).alias("pos_ge"),
        F.count(F.when(ge & F.col(label).isNotNull(), 1)).alias("lab_ge"),
        F.count(F.when(gt, 1)).alias("kept_gt"),
        F.count(F.when(gt & (F.col(label) == 1), 1)).alias("pos_gt"),
        F.count(F.when(gt & F.col(label).isNotNull(), 1)).alias("lab_gt"),
        F.min(F.when(gt, s)).alias("next_score"),
    )
    use_gt = (F.col("kept_gt") > 0) & (F.abs(F.col("kept_gt") - k) < F.abs(F.col("kept_ge") - k))

    def pick(at_threshold: str, above_threshold: str) -> Column:
        return F.when(use_gt, F.col(above_threshold)).otherwise(F.col(at_threshold))

    return stats.select(
        F.when(use_gt, F.col("next_score")).otherwise(F.lit(t)).cast("double").alias("threshold"),
        pick("kept_ge", "kept_gt").cast("long").alias("kept"),
        F.try_divide(pick("pos_ge", "pos_gt").cast("double"), pick("lab_ge", "lab_gt").cast("double")).alias(
            "precision"
        ),
    )


def _splits(cuts: Sequence[float]) -> list[float]:
    """Strictly increasing Bucketizer splits from -inf to +inf around ``cuts``.

    Bucketizer needs at least one inner split; any value serves, since the
    buckets only have to be ordered ranges.
    """
    inner = sorted({c for c in cuts if c is not None and math.isfinite(c)}) or [0.0]
    return [-math.inf, *inner, math.inf]


def _tie_group_auc(groups: DataFrame, order_col: str, bucket_col: str) -> DataFrame:
    """ROC area from tie groups carrying ``_pos`` and ``_neg`` counts.

    Each positive beats every negative of a lower group and half of those in
    its own group.  Negatives below a group are a prefix sum: per-bucket
    totals (a handful of rows, broadcast) plus a running sum inside the
    group's bucket.
    """
    before = groups.groupBy(bucket_col).agg(F.sum("_neg").alias("_bneg"))
    before = before.select(
        bucket_col,
        F.coalesce(
            F.sum("_bneg").over(Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_neg_before"),
    )
    w = Window.partitionBy(bucket_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_neg_before") + F.coalesce(F.sum("_neg").over(w), F.lit(0))
    parts = groups.join(F.broadcast(before), bucket_col).select(
        "_pos", "_neg", (F.col("_pos").cast("double") * (below + F.col("_neg") * 0.5)).alias("_wins")
    )
    return parts.agg(
        F.try_divide(
            F.sum("_wins"), F.sum("_pos").cast("double") * F.sum("_neg").cast("double")
        ).alias("auc"),
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negatives"),
    )


def _labelled(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.where(F.col(score).isNotNull() & F.col(label).isNotNull())


def roc_auc(df: DataFrame, score: str = "score", label: str = "target", buckets: int | None = None) -> DataFrame:
    """Exact ROC area of ``score`` against a 0/1 ``label``: auc, positives, negatives.

    Rows collapse to one row per distinct score (a partial aggregation), the
    distinct scores are cut into ``buckets`` ranges of similar size with an
    approximate quantile, and the negatives below each score come from a
    prefix sum.  No step holds more than one bucket of distinct scores.
    """
    spark = df.sparkSession
    per_score = _labelled(df, score, label).groupBy(F.col(score).alias("_s")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("_neg"),
    )
    shared_root(spark)
    per_score = per_score.checkpoint(eager=True)
    nb = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = per_score.approxQuantile("_s", [i / nb for i in range(1, nb)], 1.0 / (4 * nb)) if nb > 1 else []
    bucketizer = Bucketizer(splits=_splits(cuts), inputCol="_s", outputCol="_b", handleInvalid="keep")
    return _tie_group_auc(bucketizer.transform(per_score), "_s", "_b")


def auc_by_group(df: DataFrame, groups: Sequence[str], score: str, positive: str) -> DataFrame:
    """Rows, positives and exact ROC area of ``score`` for each group.

    ``positive`` is a boolean column; every other row counts as negative, and
    equal scores count half.  Rows collapse to one per group and distinct score
    before scores are ordered, which suits models with a limited number of
    different outputs.  The area is null where positives or negatives are missing.
    """
    per_score = df.groupBy(*groups, score).agg(
        F.count(F.when(F.col(positive), 1)).alias("_pos"), F.count(F.lit(1)).alias("_rows")
    )
    lower = Window.partitionBy(*groups).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    negatives = F.col("_rows") - F.col("_pos")
    below = F.coalesce(F.sum(negatives).over(lower), F.lit(0))
    wins = F.col("_pos").cast("double") * (below + negatives * 0.5)
    total = per_score.withColumn("_wins", wins).groupBy(*groups).agg(
        F.sum("_rows").alias("rows"), F.sum("_pos").alias("positives"), F.sum("_wins").alias("_wins")
    )
    pairs = F.col("positives").cast("double") * (F.col("rows") - F.col("positives"))
    return total.select(*groups, "rows", "positives", F.try_divide("_wins", pairs).alias("auc"))


def roc_auc_binned(df: DataFrame, score: str = "score", label: str = "target", num_bins: int = 1000) -> DataFrame:
    """ROC area from at most ``num_bins`` score thresholds taken at quantiles.

    Scores falling in one bin count as tied, which is how a down-sampled ROC
    curve treats them.  Only the bins (at most ``num_bins`` rows) are ordered.
    """
    rows = _labelled(df, score, label)
    cuts = rows.approxQuantile(score, [i / num_bins for i in range(1, num_bins)], 1.0 / (10 * num_bins))
    bucketizer = Bucketizer(splits=_splits(cuts), inputCol=score, outputCol="_b", handleInvalid="keep")
    bins = bucketizer.transform(rows).groupBy("_b").agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("_neg"),
    )
    return _tie_group_auc(bins.withColumn("_one", F.lit(0)), "_b", "_one").select("auc")


def hard_prediction_auc(df: DataFrame, score: str = "score", label: str = "target", threshold: float = 0.5) -> DataFrame:
    """ROC area of 0/1 predictions ``score >= threshold``: (TPR + TNR) / 2."""
    rows = _labelled(df, score, label)
    pred = F.col(score) >= F.lit(threshold)
    y = F.col(label)
    stats = rows.agg(
        F.count(F.when(pred & (y == 1), 1)).alias("tp"),
        F.count(F.when(y == 1, 1)).alias("p"),
        F.count(F.when(~pred & (y == 0), 1)).alias("tn"),
        F.count(F.when(y == 0, 1)).alias("n"),
    )
    return stats.select(
        F.when(
            (F.col("p") > 0) & (F.col("n") > 0),
            (F.col("tp") / F.col("p") + F.col("tn") / F.col("n")) / 2.0,
        ).alias("auc")
    )


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row per probability with a value of ``col`` at about that rank.

    ``percentile_approx`` keeps a mergeable sketch per task, so the rank error
    is at most ``n / accuracy`` whatever the table size.  All-null or empty
    input gives null values, still one row per probability.
    """
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    sketch = df.agg(F.percentile_approx(F.col(col), probs_col, accuracy).alias("_v"))
    rows = sketch.select(
        F.inline(
            F.transform(
                probs_col,
                lambda q, i: F.struct(q.alias("quantile"), F.col("_v")[i].cast("double").alias(col)),
            )
        )
    )
    return rows
