"""Jobs that evaluate a scored population against its outcomes.

Each job takes a session and the folder holding the Parquet tables
``scored_population`` (msisdn_hash, request_date, score, target) and
``holdout_population`` (msisdn_hash, request_date, target) and returns a lazy
DataFrame.  The SQL constants state the same results in plain SQL over tables
registered under those names; the tests run them in DuckDB as a cross-check.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators import evaluation as ev
from tabulon.operators.ranking import score_order, top_k_ranked
from tabulon.sources.tables import read_table

SCORED = "scored_population"
HOLDOUT = "holdout_population"
DEFAULT_K = 5608
DEFAULT_CURVE_KS = (100, 500, 1000, 5608, 10000, 50000)
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))

_JOINED_SQL = """
  SELECT s.msisdn_hash, s.request_date, s.score, s.target
  FROM scored_population s
  JOIN holdout_population h
    ON s.msisdn_hash = h.msisdn_hash AND s.request_date = h.request_date
"""
_ORDER_SQL = "score DESC NULLS LAST, msisdn_hash, request_date, target ASC NULLS FIRST"

SCORED_HOLDOUT_JOIN_SQL = _JOINED_SQL

PRECISION_AT_K_SQL = f"""
WITH joined AS ({_JOINED_SQL}),
top AS (SELECT * FROM joined ORDER BY {_ORDER_SQL} LIMIT {DEFAULT_K})
SELECT CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / NULLIF(count(target), 0) AS precision
FROM top
"""

PRECISION_AT_K_CURVE_SQL = f"""
WITH joined AS ({_JOINED_SQL}),
ordered AS (SELECT *, row_number() OVER (ORDER BY {_ORDER_SQL}) AS pos FROM joined),
ks AS (SELECT unnest({list(DEFAULT_CURVE_KS)}) AS k)
SELECT CAST(ks.k AS INTEGER) AS k,
       count(o.pos) AS kept,
       count(*) FILTER (WHERE o.target = 1) AS positives,
       CAST(count(*) FILTER (WHERE o.target = 1) AS DOUBLE) / NULLIF(count(o.target), 0) AS precision
FROM ks LEFT JOIN ordered o ON o.pos <= ks.k
GROUP BY ks.k
"""

PRECISION_AT_K_PER_DATE_SQL = f"""
WITH joined AS ({_JOINED_SQL}),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY request_date ORDER BY {_ORDER_SQL}) AS pos FROM joined)
SELECT request_date, count(*) AS kept,
       CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / NULLIF(count(target), 0) AS precision
FROM ordered WHERE pos <= 100
GROUP BY request_date
"""

SCORE_AUC_SQL = """
WITH g AS (
  SELECT score,
         count(*) FILTER (WHERE target = 1) AS pos,
         count(*) FILTER (WHERE target = 0) AS neg
  FROM scored_population
  WHERE score IS NOT NULL AND target IS NOT NULL
  GROUP BY score),
c AS (
  SELECT CAST(pos AS DOUBLE) AS pos, CAST(neg AS DOUBLE) AS neg,
         CAST(coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS DOUBLE) AS below
  FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives,
       CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives
FROM c
"""

HARD_PREDICTION_AUC_SQL = """
WITH s AS (
  SELECT count(*) FILTER (WHERE score >= 0.5 AND target = 1) AS tp,
         count(*) FILTER (WHERE target = 1) AS p,
         count(*) FILTER (WHERE score < 0.5 AND target = 0) AS tn,
         count(*) FILTER (WHERE target = 0) AS n
  FROM scored_population
  WHERE score IS NOT NULL AND target IS NOT NULL)
SELECT CASE WHEN p > 0 AND n > 0 THEN (CAST(tp AS DOUBLE) / p + CAST(tn AS DOUBLE) / n) / 2 END AS auc
FROM s
"""

TARGET_RATE_BY_DATE_SQL = """
SELECT request_date, count(*) AS rows, count(target) AS labelled,
       avg(target) AS mean_target, avg(score) AS mean_score
FROM scored_population
GROUP BY request_date
"""

HOLDOUT_COVERAGE_SQL = """
WITH k AS (SELECT DISTINCT msisdn_hash, request_date FROM scored_population)
SELECT h.request_date, count(*) AS holdout_rows, count(k.msisdn_hash) AS scored,
       count(*) - count(k.msisdn_hash) AS unscored,
       CAST(count(k.msisdn_hash) AS DOUBLE) / count(*) AS coverage
FROM holdout_population h
LEFT JOIN k ON h.msisdn_hash = k.msisdn_hash AND h.request_date = k.request_date
GROUP BY h.request_date
"""

SCORE_LIFT_BY_DECILE_SQL = f"""
WITH joined AS ({_JOINED_SQL}),
ordered AS (SELECT *, ntile(10) OVER (ORDER BY {_ORDER_SQL}) AS decile FROM joined),
d AS (SELECT decile, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives, count(target) AS labelled
      FROM ordered GROUP BY decile),
t AS (SELECT CAST(sum(positives) AS DOUBLE) / NULLIF(sum(labelled), 0) AS base FROM d)
SELECT CAST(decile AS INTEGER) AS decile, rows, positives,
       CAST(positives AS DOUBLE) / NULLIF(labelled, 0) AS rate,
       (CAST(positives AS DOUBLE) / NULLIF(labelled, 0)) / NULLIF(t.base, 0) AS lift
FROM d CROSS JOIN t
"""

SCORE_STABILITY_BY_DATE_SQL = """
WITH s AS (
  SELECT request_date,
         CASE WHEN isnan(score) THEN 9 ELSE least(greatest(CAST(floor(score * 10) AS INTEGER), 0), 9) END AS bin
  FROM scored_population WHERE score IS NOT NULL),
c AS (SELECT request_date, bin, count(*) AS n FROM s GROUP BY request_date, bin),
d AS (SELECT request_date, count(*) AS rows FROM s GROUP BY request_date),
r AS (SELECT bin, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM s) AS share FROM s GROUP BY bin),
grid AS (SELECT d.request_date, d.rows, b.bin FROM d CROSS JOIN (SELECT unnest(range(10)) AS bin) b),
x AS (
  SELECT g.request_date, g.rows,
         greatest(coalesce(CAST(c.n AS DOUBLE), 0) / g.rows, 1e-6) AS dp,
         greatest(coalesce(r.share, 0), 1e-6) AS rp
  FROM grid g
  LEFT JOIN c ON c.request_date = g.request_date AND c.bin = g.bin
  LEFT JOIN r ON r.bin = g.bin)
SELECT request_date, rows, sum((dp - rp) * ln(dp / rp)) AS psi
FROM x GROUP BY request_date, rows
"""

TOP_SCORES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER_SQL}) AS INTEGER) AS rank,
       msisdn_hash, request_date, score, target
FROM scored_population
QUALIFY rank <= 1000
"""


HOLDOUT_PRIOR_SCORES_SQL = """
WITH known AS (
  SELECT msisdn_hash, request_date AS score_date, max(score) AS score
  FROM scored_population WHERE score IS NOT NULL AND NOT isnan(score)
  GROUP BY 1, 2)
SELECT h.msisdn_hash, h.request_date, h.target, k.score, k.score_date,
       CAST(datediff('day', k.score_date, h.request_date) AS INTEGER) AS age_days
FROM holdout_population h
ASOF LEFT JOIN known k ON h.msisdn_hash = k.msisdn_hash AND h.request_date > k.score_date
"""


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.scored_holdout_join(read_table(spark, tables_dir, SCORED), read_table(spark, tables_dir, HOLDOUT))


def scored_holdout_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows restricted to the hold-out's (subscriber, date) keys."""
    return _joined(spark, tables_dir)


def precision_at_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Share of positives among the K best-scored hold-out rows (one row)."""
    return ev.precision_at_k(_joined(spark, tables_dir), k)


def precision_at_k_curve(
    spark: SparkSession, tables_dir: str, ks: Sequence[int] = DEFAULT_CURVE_KS
) -> DataFrame:
    """Precision, kept rows and positives at each cut-off in ``ks``."""
    return ev.precision_at_k_curve(_joined(spark, tables_dir), ks)


def precision_at_k_per_date(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Precision at K computed separately within each request date."""
    return ev.precision_at_k_per_group(_joined(spark, tables_dir), "request_date", k)


def approx_precision_at_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Precision above a quantile threshold keeping about K rows, without a sort."""
    return ev.approx_precision_at_k(_joined(spark, tables_dir), k)


def score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of score against target, with the class counts."""
    return ev.roc_auc(read_table(spark, tables_dir, SCORED))


def score_auc_binned(spark: SparkSession, tables_dir: str, num_bins: int = 1000) -> DataFrame:
    """ROC area from at most ``num_bins`` quantile thresholds."""
    return ev.roc_auc_binned(read_table(spark, tables_dir, SCORED), num_bins=num_bins)


def hard_prediction_auc(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """ROC area of hard predictions ``score >= threshold``."""
    return ev.hard_prediction_auc(read_table(spark, tables_dir, SCORED), threshold=threshold)


def target_rate_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, labelled rows, mean target and mean score per request date."""
    scored = read_table(spark, tables_dir, SCORED)
    return scored.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("target").alias("labelled"),
        F.avg("target").alias("mean_target"),
        F.avg("score").alias("mean_score"),
    )


def score_deciles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score deciles (rank error well under 1% of the rows)."""
    scored = read_table(spark, tables_dir, SCORED)
    return ev.approx_quantiles(scored, "score", DECILES)


def top_scores(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The K best-scored rows with their rank."""
    scored = read_table(spark, tables_dir, SCORED).select("msisdn_hash", "request_date", "score", "target")
    return top_k_ranked(scored, score_order(), k)


def holdout_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request date: hold-out rows, how many have a score, how many do not.

    A hold-out row without a score silently leaves every precision-at-K
    figure; this shows how many do.  The scored keys are deduplicated first,
    so a key scored twice cannot multiply hold-out rows.
    """
    keys = ["msisdn_hash", "request_date"]
    scored_keys = read_table(spark, tables_dir, SCORED).select(*keys).distinct().withColumn("_hit", F.lit(1))
    holdout = read_table(spark, tables_dir, HOLDOUT).select(*keys)
    joined = holdout.join(scored_keys, keys, "left")
    return joined.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.count("_hit").alias("scored"),
        (F.count(F.lit(1)) - F.count("_hit")).alias("unscored"),
        (F.count("_hit") / F.count(F.lit(1))).alias("coverage"),
    )


def score_lift_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive rate and lift of each score decile of the hold-out rows (best scores first)."""
    return ev.lift_by_rank_group(_joined(spark, tables_dir), groups=10)


def score_stability_by_date(
    spark: SparkSession, tables_dir: str, bins: int = 10, floor_share: float = 1e-6
) -> DataFrame:
    """Population stability index of each request date's scores against all dates.

    Scores fall into ``bins`` equal-width bins on [0, 1] (outside values go to
    the end bins, NaN to the top bin).  For each date, PSI is the sum over
    bins of ``(d - r) * ln(d / r)``, with ``d`` the date's share of the bin,
    ``r`` the share over all dates, both floored at ``floor_share``.  Rows are
    counted per date and bin in one partial aggregation; the all-dates shares
    come from a window over the per-date rows (one row per date).
    """
    scored = read_table(spark, tables_dir, SCORED).where(F.col("score").isNotNull())
    raw_bin = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1))
    b = F.when(F.isnan("score"), F.lit(bins - 1)).otherwise(raw_bin).cast("int")
    per = scored.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.when(b == i, 1)).alias(f"_c{i}") for i in range(bins)]
    )
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("rows").over(everything)
    terms = []
    for i in range(bins):
        d = F.greatest(F.col(f"_c{i}") / F.col("rows"), F.lit(floor_share))
        r = F.greatest(F.sum(f"_c{i}").over(everything) / total, F.lit(floor_share))
        terms.append((d - r) * F.log(d / r))
    return per.select("request_date", "rows", reduce(lambda a, c: a + c, terms).alias("psi"))


def holdout_prior_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hold-out row with its subscriber's latest score from an earlier day.

    That is the score a decision made before the outcome would have used;
    without one the score columns are null.  Both sides shrink to one row per
    subscriber and day before they are ordered by day, so a subscriber with very
    many rows has no more of them than there are days; the scores found then
    join the hold-out rows.
    """
    keys = ["msisdn_hash", "request_date"]
    holdout = read_table(spark, tables_dir, "holdout_population").select(*keys, "target")
    scored = read_table(spark, tables_dir, "scored_population").where(F.col("score").isNotNull() & ~F.isnan("score"))
    known = scored.groupBy(*keys).agg(F.max("score").alias("score"))
    days = known.select(*keys, F.struct("score", F.col("request_date").alias("score_date")).alias("found"), F.lit(False).alias("asked"))
    asked = holdout.select(*keys).distinct().select(*keys, F.lit(None).cast(days.schema["found"].dataType).alias("found"), F.lit(True).alias("asked"))
    by_day = days.union(asked).withColumn("request_day", F.unix_date("request_date"))
    earlier = Window.partitionBy("msisdn_hash").orderBy("request_day").rangeBetween(Window.unboundedPreceding, -1)
    latest = by_day.withColumn("latest", F.last("found", ignorenulls=True).over(earlier)).where("asked").select(*keys, "latest.*")
    return holdout.join(latest, keys, "left").select(
        *keys, "target", "score", "score_date", F.datediff("request_date", "score_date").alias("age_days")
    )
