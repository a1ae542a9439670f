"""Sales jobs against their SQL statements, plus tokenizer and upsert laws."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tabulon.functions.columns import SALES_SCHEMA
from tabulon.functions.tokens import first_tokens
from tabulon.operators.tokenizer import FirstTokens
from tabulon.plans import sales
from tabulon.sources.files import csv_options, read_daily_csv
from tabulon.sources.keyed import KeyedTable
from tests.conftest import assert_same_rows, duck_rows

EXACT = [
    (sales.sales_clean, sales.SALES_CLEAN_SQL),
    (sales.sales_reject_counts, sales.SALES_REJECT_COUNTS_SQL),
    (sales.sales_key_collisions, sales.SALES_KEY_COLLISIONS_SQL),
    (sales.invoice_totals, sales.INVOICE_TOTALS_SQL),
    (sales.sales_line_totals_keyed, sales.LINE_TOTALS_KEYED_SQL),
    (sales.sales_line_totals_catalog, sales.LINE_TOTALS_KEYED_SQL),
    (sales.country_profile, sales.COUNTRY_PROFILE_SQL),
    (sales.group_profile, sales.GROUP_PROFILE_SQL),
    (sales.frequent_stock_codes, sales.FREQUENT_STOCK_CODES_SQL),
    (sales.description_first_tokens, sales.DESCRIPTION_FIRST_TOKENS_SQL),
    (sales.first_tokens_stage, sales.DESCRIPTION_FIRST_TOKENS_SQL),
    (sales.description_token_counts, sales.DESCRIPTION_TOKEN_COUNTS_SQL),
    (sales.sales_arrival_lag, sales.SALES_ARRIVAL_LAG_SQL),
    (sales.customer_rfm, sales.CUSTOMER_RFM_SQL),
    (sales.stock_code_variants, sales.STOCK_CODE_VARIANTS_SQL),
    (sales.monthly_country_sales, sales.MONTHLY_COUNTRY_SALES_SQL),
    (sales.sales_merge_changes, sales.SALES_MERGE_CHANGES_SQL),
    (sales.customer_retention, sales.CUSTOMER_RETENTION_SQL),
    (sales.similar_products, sales.SIMILAR_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql, rel=1e-9)


def test_group_profile_empty_filter_gives_null_row(spark, small_dir):
    rows = sales.group_profile(spark, small_dir, invoice_no="no such invoice").collect()
    assert [tuple(r) for r in rows] == [(None, None)]


def test_partition_profile_shape(spark, small_dir):
    row = sales.partition_profile(spark, small_dir).collect()[0]
    _, n = duck_rows(small_dir, "SELECT count(*) FROM invoice_lines")
    assert row.partitions >= 1 and 0 < row.max_rows <= n[0][0] and row.max_dates >= 1


def test_approx_distinct_customers_within_bound(spark, mid_dir):
    got = {r.country: r.customers for r in sales.approx_distinct_customers(spark, mid_dir).collect()}
    _, exact = duck_rows(mid_dir, "SELECT country, count(DISTINCT customer_id) FROM invoice_lines GROUP BY country")
    assert set(got) == {c for c, _ in exact}
    for country, n in exact:
        assert abs(got[country] - n) <= 0.05 * n, (country, got[country], n)


TOKEN_CASES = [
    ("A b c d", ["A", "b", "c"]),
    ("a\tb\nc", ["a", "b", "c"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\u00a0b", ["a\u00a0b"]),
    ("a\x0bb\x0cc", ["a", "b", "c"]),
    ("x\r\n", ["x"]),
    (None, None),
]


def test_first_tokens_edge_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "t string")
    got = [r.tok for r in df.select(first_tokens("t", 3).alias("tok")).collect()]
    assert got == [want for _, want in TOKEN_CASES]
    zero = df.select(first_tokens("t", 0).alias("tok")).collect()
    assert [r.tok for r in zero] == [[] if t is not None else None for t, _ in TOKEN_CASES]


def test_first_tokens_stage_validates_saves_and_pipelines(spark, scratch):
    with pytest.raises(ValueError):
        FirstTokens(inputCol="t", outputCol="o", maxWords=-1)
    with pytest.raises(ValueError):
        FirstTokens(inputCol="t", outputCol="o").setMaxWords(-2)
    with pytest.raises(ValueError):
        FirstTokens(inputCol="t", outputCol="o").transform(spark.createDataFrame([("a",)], "t string"))
    stage = FirstTokens(inputCol="t", outputCol="o", maxWords=2)
    stage.write().overwrite().save(os.path.join(scratch, "stage"))
    loaded = FirstTokens.load(os.path.join(scratch, "stage"))
    assert loaded.getMaxWords() == 2 and loaded.getInputCol() == "t"
    df = spark.createDataFrame([("a b c",), (None,)], "t string")
    model = Pipeline(stages=[loaded]).fit(df)
    model.write().overwrite().save(os.path.join(scratch, "model"))
    again = PipelineModel.load(os.path.join(scratch, "model"))
    assert [r.o for r in again.transform(df).collect()] == [["a", "b"], None]


def _write_day(spark, root, day, rows):
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    df.coalesce(1).write.mode("overwrite").options(**csv_options()).csv(os.path.join(root, f"{day}.csv"))


# a made-up sales line; tests vary one field at a time
ROW = ("100", "A1", "THING", 1, "2023-01-01 10:00:00", 1.5, 17.0, "X")


def _row(**changes):
    names = SALES_SCHEMA.replace(",", "").split()[::2]
    values = dict(zip(names, ROW))
    values.update(changes)
    return tuple(values[n] for n in names)


def test_upsert_rules_and_idempotence(spark, scratch):
    files = os.path.join(scratch, "files")
    _write_day(spark, files, "2023-01-01", [_row(), _row(quantity=3), _row(stock_code="A1 "), _row(customer_id=None)])
    _write_day(spark, files, "2023-01-02", [_row(quantity=2), _row(invoice_no="101", description="  spaced  ")])
    loaded = sales.load_sales_files(spark, files, os.path.join(scratch, "t1"))
    got = {(r.invoice_no, r.stock_code): r for r in loaded.collect()}
    # the later file wins even with a smaller quantity; trailing space makes another key
    assert got[("100", "A1")].quantity == 2
    assert got[("100", "A1 ")].quantity == 1
    assert got[("101", "A1")].description == "  spaced  "
    assert len(got) == 3
    # loading the same files twice, or replaying them one by one, gives the same table
    table = KeyedTable(spark, os.path.join(scratch, "t1"))
    table.absorb(sales.clean_sales(read_daily_csv(spark, files)))
    assert sorted(table.rows().collect()) == sorted(loaded.collect())
    step = os.path.join(scratch, "t2")
    sales.merge_sales_file(spark, os.path.join(files, "2023-01-01.csv"), step)
    merged = sales.merge_sales_file(spark, os.path.join(files, "2023-01-02.csv"), step)
    assert sorted(merged.collect()) == sorted(loaded.collect())
    twice = sales.merge_sales_file(spark, os.path.join(files, "2023-01-02.csv"), step)
    assert sorted(twice.collect()) == sorted(loaded.collect())


def test_values_with_line_breaks_and_quotes_survive(spark, scratch):
    files = os.path.join(scratch, "files")
    texts = ["two\nlines", 'a "quoted" word', "back\\slash\\", '"\n,\\"', " , "]
    _write_day(spark, files, "2023-01-01", [_row(stock_code=str(i), description=text) for i, text in enumerate(texts)])
    loaded = sales.load_sales_files(spark, files, os.path.join(scratch, "t1"))
    assert [r.description for r in loaded.orderBy("stock_code").collect()] == texts
    merged = sales.merge_sales_file(spark, os.path.join(files, "2023-01-01.csv"), os.path.join(scratch, "t2"))
    assert sorted(merged.collect()) == sorted(loaded.collect())
    totals = sales.line_totals_from_files(spark, files, os.path.join(scratch, "totals"))
    assert [r.line_total for r in totals.collect()] == [1.5] * len(texts)


def test_null_keys_are_rejected(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"))
    rows = spark.createDataFrame([_row(invoice_no=None), _row()], SALES_SCHEMA).withColumn("source_file", F.lit("f"))
    table.load(rows)
    assert [r.invoice_no for r in table.rows().collect()] == ["100"]


def test_line_totals_text_fails_on_existing_folder(spark, scratch):
    totals = spark.createDataFrame([(1e7,), (-2.5,), (None,)], "line_total double")
    out = os.path.join(scratch, "out")
    back = sales.write_line_totals(spark, totals, out)
    assert sorted(back.collect(), key=repr) == sorted(totals.collect(), key=repr)
    assert any("[1.0E7]" in open(os.path.join(out, f)).read() for f in os.listdir(out) if f.startswith("part-"))
    with pytest.raises(Exception):
        sales.write_line_totals(spark, totals, out)


def test_keyed_totals_scan_two_columns(spark, scratch, small_dir):
    root = os.path.join(scratch, "t")
    sales.load_sales(spark, spark.read.parquet(f"{small_dir}/invoice_lines.parquet"), root)
    rows = KeyedTable(spark, root).read(columns=["quantity", "unit_price"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<quantity:int,unit_price:double>" in plan


def test_merge_shuffles_only_the_batch(spark, scratch, small_dir):
    raw = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    clean = sales.clean_sales(raw)
    table = KeyedTable(spark, os.path.join(scratch, "t"), buckets=4)
    table.load(clean.where("source_file < 'by-day/2023-06-01.csv'"))
    stored = table.read()
    batch = table._bucketed(table._winners(clean.where("source_file >= 'by-day/2023-06-01.csv'")), 4)
    joined = stored.join(batch.select(*table.keys), list(table.keys), "left_anti")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
        batch_plan = batch.select(*table.keys)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Bucketed: true" in plan
    # the join adds no exchange: the stored side is read bucket by bucket
    assert plan.count("Exchange") == batch_plan.count("Exchange")


def test_read_format_prunes_columns(spark, small_dir):
    from tabulon.sources.tables import read_format

    df = read_format(spark, "parquet", {"path": f"{small_dir}/invoice_lines.parquet"}, ["quantity", "unit_price"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<quantity:int,unit_price:double>" in plan
    assert df.count() > 0


def test_bucket_count_setting_and_persistence(spark, scratch):
    from tabulon.sources.keyed import BUCKETS_SETTING

    rows = spark.createDataFrame([_row(), _row(invoice_no="101")], SALES_SCHEMA).withColumn("source_file", F.lit("f"))
    spark.conf.set(BUCKETS_SETTING, "3")
    try:
        table = KeyedTable(spark, os.path.join(scratch, "t"))
        table.load(rows)
    finally:
        spark.conf.unset(BUCKETS_SETTING)
    assert table.bucket_count() == 3
    # a later session setting does not change an existing table's layout
    again = KeyedTable(spark, os.path.join(scratch, "t"), buckets=5)
    again.merge(rows.withColumn("source_file", F.lit("g")))
    assert again.bucket_count() == 3 and again.rows().count() == 2


def test_empty_keyed_table(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"))
    assert table.rows().count() == 0 and table.rows().columns == list(table.columns)
    empty = spark.createDataFrame([], SALES_SCHEMA).withColumn("source_file", F.lit("f"))
    table.load(empty)
    assert table.versions() == [1] and table.rows().count() == 0
    name = table.register(namespace="empty_sales", table="sales_keyed")
    assert spark.read.table(name).count() == 0
    table.merge(spark.createDataFrame([_row()], SALES_SCHEMA).withColumn("source_file", F.lit("g")))
    assert table.rows().count() == 1


def test_merge_changes_outcomes(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), buckets=2)
    first = spark.createDataFrame([_row(), _row(invoice_no="101"), _row(invoice_no="102", invoice_date=None)], SALES_SCHEMA)
    table.load(first.withColumn("source_file", F.lit("d1")))
    batch = spark.createDataFrame(
        [_row(quantity=5), _row(invoice_no="101"), _row(invoice_no="102", invoice_date=None), _row(invoice_no="103")],
        SALES_SCHEMA,
    ).withColumn("source_file", F.lit("d1"))
    got = {r.invoice_no: (r.change, r.old_quantity, r.new_quantity) for r in sales.merge_changes(table, batch).collect()}
    assert got == {
        "100": ("replaced", 1, 5),
        "101": ("unchanged", 1, 1),
        "102": ("unchanged", 1, 1),
        "103": ("inserted", None, 1),
    }
