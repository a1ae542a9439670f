"""What is bought together, and what to recommend: jobs over the keyed sales table.

Cancellations are left out.  Stock codes are one product if they agree but for case and
the spaces around them.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators.ranking import global_rank
from tabulon.plans.sales import invoice_day, keyed_sales
from tabulon.sources.storage import run_path

#: Size and weights of the recommendation model.
FACTORS, ITERATIONS, REGULARISATION, CONFIDENCE = 16, 10, 0.05, 20.0
#: Share of the days, the latest ones, on which recommendations are tried out.
HELD_OUT_DAYS = 0.2


def bought_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases: ``invoice_no``, ``customer_id``, ``day`` (null if unreadable) and ``code``."""
    rows = keyed_sales(spark, tables_dir).read(columns=["invoice_no", "stock_code", "invoice_date", "customer_id"])
    code = F.upper(F.trim("stock_code")).alias("code")
    return rows.where(~F.col("invoice_no").startswith("C")).select("invoice_no", "customer_id", invoice_day().alias("day"), code)


def frequent_sets(baskets: DataFrame, items: str, least_support: float) -> tuple[DataFrame, int]:
    """Sets of items that at least ``least_support`` of the baskets hold, with ``baskets``, and how many baskets there are.

    Sets of any size come from prefix trees of the baskets, grown in parallel, so sets
    that are too rare are never formed.
    """
    total = baskets.count()
    # A touch below the share, lest rounding asks for one basket too many; the exact test follows.
    model = FPGrowth(itemsCol=items, minSupport=least_support * (1 - 1e-9)).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))
    return sets.where(F.col("baskets") / F.lit(max(1, total)) >= least_support), total


def basket_rules(spark: SparkSession, tables_dir: str, least_support: float = 0.01) -> DataFrame:
    """Products often bought together, of any number, each as a rule that the others suggest.

    ``support`` is the share of invoices with all products of a rule, ``confidence`` how
    many of those with ``if_codes`` have ``then_code`` too, and ``lift`` how many times
    that is the share of all invoices with it.
    """
    baskets = bought_products(spark, tables_dir).groupBy("invoice_no").agg(F.collect_set("code").alias("codes"))
    found, total = frequent_sets(baskets, "codes", least_support)
    path = f"{run_path(spark, 'basket_rules')}/sets"
    found.write.parquet(path)
    sets = spark.read.parquet(path)
    rules = sets.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("then_code"))
    rules = rules.withColumn("if_codes", F.array_remove("items", F.col("then_code")))
    given = sets.select(F.col("items").alias("if_codes"), F.col("baskets").alias("given"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("then_code"), F.col("baskets").alias("alone"))
    confidence = F.col("baskets") / F.col("given")
    return rules.join(given, "if_codes").join(alone, "then_code").select(
        "if_codes",
        "then_code",
        "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("alone") / F.lit(total))).alias("lift"),
    )


def numbered(values: DataFrame, name: str, number: str) -> DataFrame:
    """The distinct values of a column with numbers from 1."""
    ranked = global_rank(values.select(name).distinct(), [F.col(name)], number)
    return ranked.select(name, F.col(number).cast("int").alias(number))


def recommend(purchases: DataFrame, k: int) -> DataFrame:
    """The ``k`` products that each customer hasn't bought and is most likely to want: ``customer_id``, ``rank``, ``code``, ``score``.

    Learned by alternating least squares on how many invoices of a customer hold a
    product.  The model ranks all products; to have ``k`` left, customers who bought
    many are asked for more, in groups of similar counts.
    """
    spark = purchases.sparkSession
    folder = run_path(spark, "recommendations")
    counts = purchases.groupBy("customer_id", "code").agg(F.count_distinct("invoice_no").cast("float").alias("times"))
    counts = counts.join(numbered(counts, "customer_id", "customer"), "customer_id").join(numbered(counts, "code", "product"), "code")
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{folder}/counts")
    schema = "customer_id double, rank int, code string, score double"
    if counts.isEmpty():
        return spark.createDataFrame([], schema)
    als = ALS(
        userCol="customer", itemCol="product", ratingCol="times", implicitPrefs=True, seed=42,
        rank=FACTORS, maxIter=ITERATIONS, regParam=REGULARISATION, alpha=CONFIDENCE,
    )
    model = als.fit(counts)
    group = F.ceil(F.log2(F.count("*"))).cast("int").alias("group")
    sizes = counts.groupBy("customer").agg(group)
    sizes.write.parquet(f"{folder}/groups")
    sizes = spark.read.schema(sizes.schema).parquet(f"{folder}/groups")
    for row in sizes.select("group").distinct().collect():
        asked = model.recommendForUserSubset(sizes.where(F.col("group") == row.group), k + 2**row.group)
        asked.select("customer", F.inline("recommendations")).write.parquet(f"{folder}/scored/group={row.group}")
    scored = spark.read.schema("customer int, product int, rating float").parquet(f"{folder}/scored")
    scored = scored.join(counts.select("customer", "product"), ["customer", "product"], "left_anti")
    named = scored.join(counts.select("customer", "customer_id").distinct(), "customer").join(counts.select("product", "code").distinct(), "product")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "code")
    ranked = named.select("customer_id", "code", F.col("rating").cast("double").alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("customer_id", "rank", "code", "score")


def recommendation_hits(purchases: DataFrame, k: int) -> DataFrame:
    """How recommendations and best-sellers do on later purchases: one row with the share that each hits.

    Recommendations are learned from the earlier days.  What known customers then buy for
    the first time, of products known by then, counts; a best-seller is one of the ``k``
    products with most customers that this customer hadn't bought.
    """
    dated = purchases.where("day IS NOT NULL").withColumn("number", F.datediff("day", F.lit("1970-01-01")))
    ends = dated.agg(F.percentile_approx("number", 1 - HELD_OUT_DAYS, 10_000)).first()[0]
    earlier = dated.where(F.col("number") <= F.lit(ends))
    before = earlier.select("customer_id", "code").distinct()
    popular = before.groupBy("code").agg(F.count("*").alias("customers"))
    popular = global_rank(popular, [F.desc("customers"), F.col("code")], "place").select("code", "place")
    later = dated.where(F.col("number") > F.lit(ends)).select("customer_id", "code").distinct()
    later = later.join(before, ["customer_id", "code"], "left_anti").join(before.select("customer_id").distinct(), "customer_id", "left_semi")
    # A product's place among those that a customer hadn't bought: its own less the bought ones above it.
    both = before.withColumn("bought", F.lit(1)).union(later.withColumn("bought", F.lit(0))).join(popular, "code")
    above = F.sum("bought").over(Window.partitionBy("customer_id").orderBy("place"))
    tried = both.withColumn("open_place", F.col("place") - above).where("bought = 0")
    tried = tried.join(recommend(earlier, k).select("customer_id", "code", "rank"), ["customer_id", "code"], "left")
    share = lambda hit: F.avg(F.when(hit, 1.0).otherwise(0.0))
    return tried.agg(
        F.count("*").alias("later_purchases"),
        share(F.col("rank").isNotNull()).alias("recommended"),
        share(F.col("open_place") <= k).alias("best_sellers"),
    )


def product_recommendations(spark: SparkSession, tables_dir: str, k: int = 10, show: bool = True) -> DataFrame:
    """The ``k`` products to recommend to each customer; with ``show`` also how well that works on later purchases.

    The report is stored under the run folder of ``recommendation_hits``.
    """
    purchases = bought_products(spark, tables_dir)
    if show:
        path = run_path(spark, "recommendation_hits")
        recommendation_hits(purchases, k).write.parquet(path)
        spark.read.parquet(path).show()
    return recommend(purchases, k).withColumnRenamed("code", "stock_code")
