"""Retail sales jobs: validate raw lines, load the keyed sales table, totals, profiles.

Raw sales lines arrive in daily CSV files (or as a table of such rows with a
``source_file`` column naming the daily file).  Loading keeps the rows that
have a description and a customer, binds them to the eight typed columns of
the sales table and upserts them on (invoice_no, stock_code): the row from
the latest file wins, then the greatest quantity, unit price, description,
invoice date, customer and country.

Functions taking ``(spark, tables_dir)`` run a job over the Parquet table
``invoice_lines`` in that folder; the others take explicit input and output
paths.  The SQL constants state the exact results over ``invoice_lines``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import (
    SALES_COLUMNS,
    SALES_REQUIRED,
    conform_columns,
    line_total,
    require_present,
)
from tabulon.functions.tokens import first_tokens, token_counts
from tabulon.operators import profiling
from tabulon.operators.tokenizer import FirstTokens
from tabulon.sources.files import read_bracketed_text, read_daily_csv, write_bracketed_text
from tabulon.sources.keyed import KeyedTable
from tabulon.sources.storage import job_path, run_path, tables_run_id
from tabulon.sources.tables import read_table

INVOICE_LINES = "invoice_lines"
_COLS = ", ".join(name for name, _ in SALES_COLUMNS)
SALES_CLEAN_WITH_SOURCE_SQL = f"SELECT {_COLS}, source_file FROM invoice_lines WHERE description IS NOT NULL AND customer_id IS NOT NULL"
SALES_WINNER_ORDER_SQL = (
    "source_file DESC, quantity DESC, unit_price DESC, description DESC, "
    "invoice_date DESC NULLS LAST, customer_id DESC, country DESC"
)

SALES_CLEAN_SQL = f"SELECT {_COLS} FROM ({SALES_CLEAN_WITH_SOURCE_SQL})"

SALES_REJECT_COUNTS_SQL = """
SELECT 'missing_description' AS reason, count(*) FILTER (WHERE description IS NULL) AS rows FROM invoice_lines
UNION ALL
SELECT 'missing_customer', count(*) FILTER (WHERE customer_id IS NULL) FROM invoice_lines
UNION ALL
SELECT 'dropped', count(*) FILTER (WHERE description IS NULL OR customer_id IS NULL) FROM invoice_lines
"""

SALES_KEY_COLLISIONS_SQL = f"""
SELECT invoice_no, stock_code, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT ({_COLS})) AS versions
FROM ({SALES_CLEAN_WITH_SOURCE_SQL})
GROUP BY invoice_no, stock_code
HAVING count(*) > 1
"""

SALES_KEYED_TABLE_SQL = f"""
SELECT {_COLS} FROM ({SALES_CLEAN_WITH_SOURCE_SQL})
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_no, stock_code ORDER BY {SALES_WINNER_ORDER_SQL}) = 1
"""

SALES_MERGE_LAST_FILE_SQL = f"""
WITH clean AS ({SALES_CLEAN_WITH_SOURCE_SQL}),
last_file AS (SELECT max(source_file) AS f FROM invoice_lines),
existing AS (
  SELECT * FROM clean WHERE source_file < (SELECT f FROM last_file)
  QUALIFY row_number() OVER (PARTITION BY invoice_no, stock_code ORDER BY {SALES_WINNER_ORDER_SQL}) = 1),
batch AS (
  SELECT * FROM clean WHERE source_file = (SELECT f FROM last_file)
  QUALIFY row_number() OVER (PARTITION BY invoice_no, stock_code ORDER BY {SALES_WINNER_ORDER_SQL}) = 1)
SELECT {_COLS} FROM batch
UNION ALL
SELECT {_COLS} FROM existing e
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.invoice_no = e.invoice_no AND b.stock_code = e.stock_code)
"""

_NULL_SAFE_SAME_SQL = " AND ".join(f"b.{c} IS NOT DISTINCT FROM e.{c}" for c, _ in SALES_COLUMNS)
SALES_MERGE_CHANGES_SQL = f"""
WITH clean AS ({SALES_CLEAN_WITH_SOURCE_SQL}),
last_file AS (SELECT max(source_file) AS f FROM invoice_lines),
existing AS (
  SELECT * FROM clean WHERE source_file < (SELECT f FROM last_file)
  QUALIFY row_number() OVER (PARTITION BY invoice_no, stock_code ORDER BY {SALES_WINNER_ORDER_SQL}) = 1),
batch AS (
  SELECT * FROM clean WHERE source_file = (SELECT f FROM last_file)
  QUALIFY row_number() OVER (PARTITION BY invoice_no, stock_code ORDER BY {SALES_WINNER_ORDER_SQL}) = 1)
SELECT b.invoice_no, b.stock_code,
       CASE WHEN e.invoice_no IS NULL THEN 'inserted'
            WHEN {_NULL_SAFE_SAME_SQL} THEN 'unchanged'
            ELSE 'replaced' END AS change,
       e.quantity AS old_quantity, b.quantity AS new_quantity,
       e.unit_price AS old_unit_price, b.unit_price AS new_unit_price
FROM batch b LEFT JOIN existing e ON b.invoice_no = e.invoice_no AND b.stock_code = e.stock_code
"""

LINE_TOTALS_CLEAN_SQL = f"SELECT quantity * unit_price AS line_total FROM ({SALES_CLEAN_WITH_SOURCE_SQL})"

LINE_TOTALS_KEYED_SQL = f"SELECT quantity * unit_price AS line_total FROM ({SALES_KEYED_TABLE_SQL})"

INVOICE_TOTALS_SQL = f"""
SELECT invoice_no, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * unit_price) AS total
FROM ({SALES_KEYED_TABLE_SQL})
GROUP BY invoice_no
"""

COUNTRY_PROFILE_SQL = f"""
SELECT country, count(*) AS rows, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_date) AS dates
FROM ({SALES_CLEAN_WITH_SOURCE_SQL})
GROUP BY country
"""

GROUP_PROFILE_SQL = """
WITH g AS (SELECT country, count(*) AS n, count(DISTINCT invoice_date) AS d FROM invoice_lines GROUP BY country)
SELECT max(n) AS max_rows, max(d) AS max_dates FROM g
"""

FREQUENT_STOCK_CODES_SQL = """
WITH c AS (SELECT stock_code, count(*) AS rows FROM invoice_lines GROUP BY stock_code),
t AS (SELECT count(*) AS total FROM invoice_lines)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, stock_code) AS INTEGER) AS rank,
       stock_code, rows, CAST(rows AS DOUBLE) / total AS share
FROM c, t
QUALIFY rank <= 20
"""

SALES_ARRIVAL_LAG_SQL = r"""
WITH d AS (
  SELECT datediff('day',
           CAST(coalesce(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'),
                         try_strptime(invoice_date, '%m/%d/%Y %H:%M')) AS DATE),
           CAST(try_strptime(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1), '%Y-%m-%d') AS DATE))
         AS lag_days
  FROM invoice_lines)
SELECT CAST(lag_days AS INTEGER) AS lag_days, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM invoice_lines) AS share
FROM d GROUP BY lag_days
"""

CUSTOMER_RFM_SQL = f"""
SELECT customer_id,
       max(CAST(coalesce(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'),
                         try_strptime(invoice_date, '%m/%d/%Y %H:%M')) AS DATE)) AS last_invoice_day,
       count(DISTINCT invoice_no) AS invoices, count(*) AS lines, sum(quantity * unit_price) AS spend
FROM ({SALES_KEYED_TABLE_SQL})
GROUP BY customer_id
"""

_INVOICE_TIME_SQL = """coalesce(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'),
                          try_strptime(invoice_date, '%m/%d/%Y %H:%M'))"""
CUSTOMER_RETENTION_SQL = f"""
WITH bought AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', {_INVOICE_TIME_SQL}) AS DATE) AS month
  FROM ({SALES_KEYED_TABLE_SQL})
  WHERE invoice_no NOT LIKE 'C%' AND {_INVOICE_TIME_SQL} IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS month_no,
       count(*) AS customers, CAST(count(*) AS DOUBLE) / any_value(size) AS share
FROM bought JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
"""

SIMILAR_PRODUCTS_SQL = f"""
WITH held AS (
  SELECT DISTINCT invoice_no, upper(trim(stock_code)) AS code
  FROM ({SALES_KEYED_TABLE_SQL})
  WHERE invoice_no NOT LIKE 'C%'),
counts AS (SELECT code, count(*) AS invoices FROM held GROUP BY code),
pairs AS (
  SELECT a.code AS stock_code, b.code AS other_code, count(*) AS together
  FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.code != b.code
  GROUP BY 1, 2),
rated AS (
  SELECT p.*, CAST(together AS DOUBLE) / (x.invoices + y.invoices - together) AS similarity
  FROM pairs p JOIN counts x ON p.stock_code = x.code JOIN counts y ON p.other_code = y.code)
SELECT stock_code,
       CAST(row_number() OVER (PARTITION BY stock_code
                               ORDER BY similarity DESC, together DESC, other_code) AS INTEGER) AS rank,
       other_code, together, similarity
FROM rated
QUALIFY rank <= 5
"""

STOCK_CODE_VARIANTS_SQL = r"""
SELECT upper(regexp_replace(stock_code, '^\s+|\s+$', '', 'g')) AS normalized,
       count(DISTINCT stock_code) AS variants, count(*) AS rows,
       list_sort(list(DISTINCT stock_code)) AS spellings
FROM invoice_lines
GROUP BY 1
HAVING count(DISTINCT stock_code) > 1
"""

MONTHLY_COUNTRY_SALES_SQL = f"""
SELECT country,
       CAST(date_trunc('month', CAST(coalesce(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'),
                                              try_strptime(invoice_date, '%m/%d/%Y %H:%M')) AS DATE)) AS DATE) AS month,
       count(*) AS lines, count(DISTINCT invoice_no) AS invoices, sum(quantity * unit_price) AS revenue
FROM ({SALES_KEYED_TABLE_SQL})
GROUP BY 1, 2
"""

_WS = r"[ \t\n\x0B\f\r]"
DESCRIPTION_FIRST_TOKENS_SQL = rf"""
SELECT description,
       CASE WHEN description IS NULL THEN NULL
            WHEN description = '' THEN ['']
            WHEN regexp_replace(description, '{_WS}+$', '') = '' THEN CAST([] AS VARCHAR[])
            ELSE regexp_split_to_array(regexp_replace(description, '{_WS}+$', ''), '{_WS}')[1:3]
       END AS tokens
FROM invoice_lines
"""

DESCRIPTION_TOKEN_COUNTS_SQL = rf"""
WITH c AS (SELECT row_number() OVER () AS rid, description FROM ({SALES_CLEAN_WITH_SOURCE_SQL})),
t AS (SELECT rid, unnest(regexp_split_to_array(description, '{_WS}')) AS token FROM c)
SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS row_count
FROM t WHERE token <> ''
GROUP BY token
"""


# ---------------------------------------------------------------- building blocks


def clean_sales(raw: DataFrame, keep_source: bool = True) -> DataFrame:
    """Rows with a description and a customer, bound by position to the table's columns.

    Values are unchanged (no trimming or case change); exact repeats stay.
    With ``keep_source`` the ``source_file`` column follows the eight.
    """
    extra = [F.col("source_file")] if keep_source else []
    return require_present(raw.select(*conform_columns(raw, SALES_COLUMNS), *extra), SALES_REQUIRED)


def sales_table(spark: SparkSession, table_root: str) -> KeyedTable:
    """The keyed sales table stored under ``table_root``."""
    return KeyedTable(spark, table_root)


def load_sales(spark: SparkSession, raw: DataFrame, table_root: str) -> DataFrame:
    """Clean ``raw`` sales rows (with ``source_file``) and load them as the keyed table."""
    table = sales_table(spark, table_root)
    table.load(clean_sales(raw))
    return table.rows()


def load_sales_files(spark: SparkSession, files_path: str, table_root: str) -> DataFrame:
    """Read all daily CSV files under ``files_path`` and load the keyed table from them."""
    return load_sales(spark, read_daily_csv(spark, files_path), table_root)


def merge_sales_file(spark: SparkSession, file_path: str, table_root: str) -> DataFrame:
    """Upsert one new daily file into the keyed table; keys outside it stay as they were."""
    table = sales_table(spark, table_root)
    table.merge(clean_sales(read_daily_csv(spark, file_path)))
    return table.rows()


# The line-total statement as a reusable SQL stage over the input table.
LINE_TOTAL_STATEMENT = "SELECT CAST(quantity AS DOUBLE) * CAST(unit_price AS DOUBLE) AS line_total FROM __THIS__"


def line_totals(rows: DataFrame) -> DataFrame:
    """One ``line_total`` (quantity times unit price) per row; nothing is summed.

    Written as a ``SQLTransformer`` stage, so the same statement can sit in a
    saved pipeline; Spark plans it like any projection.
    """
    return SQLTransformer(statement=LINE_TOTAL_STATEMENT).transform(rows)


def write_line_totals(spark: SparkSession, totals: DataFrame, out_path: str) -> DataFrame:
    """Write totals as ``[total]`` text lines (failing if ``out_path`` exists); read them back."""
    write_bracketed_text(totals, out_path, ["line_total"])
    return read_bracketed_text(spark, out_path, "line_total double")


def line_totals_from_files(spark: SparkSession, files_path: str, out_path: str) -> DataFrame:
    """Totals of every clean line of the daily files, written as text."""
    rows = clean_sales(read_daily_csv(spark, files_path), keep_source=False)
    return write_line_totals(spark, line_totals(rows), out_path)


def line_totals_from_table(spark: SparkSession, table_root: str, out_path: str) -> DataFrame:
    """Totals of every row of the keyed table, scanning only quantity and unit price."""
    rows = sales_table(spark, table_root).read(columns=["quantity", "unit_price"])
    return write_line_totals(spark, line_totals(rows), out_path)


def line_totals_from_catalog(spark: SparkSession, table_name: str, out_path: str) -> DataFrame:
    """Totals of every row of the sales table addressed as ``catalog.namespace.table``."""
    rows = spark.read.table(table_name).select("quantity", "unit_price")
    return write_line_totals(spark, line_totals(rows), out_path)


def keyed_sales(spark: SparkSession, tables_dir: str) -> KeyedTable:
    """The keyed table of these tables.

    It is loaded once per tables folder and run, so every report over it reads
    the same version.
    """
    table = sales_table(spark, f"{job_path(spark, 'sales_keyed')}/{tables_run_id(tables_dir)}")
    if table.latest() is None:
        table.load(clean_sales(read_table(spark, tables_dir, INVOICE_LINES)))
    return table


def _keyed_from_lines(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, KeyedTable]:
    """A fresh output folder for ``job`` and the keyed table of these tables."""
    return run_path(spark, job), keyed_sales(spark, tables_dir)


# ---------------------------------------------------------------- jobs over a tables folder


def sales_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete raw sales rows bound to the table's eight named, typed columns."""
    return clean_sales(read_table(spark, tables_dir, INVOICE_LINES), keep_source=False)


def sales_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the load drops: missing description, missing customer, either."""
    raw = read_table(spark, tables_dir, INVOICE_LINES)
    no_desc, no_cust = F.col("description").isNull(), F.col("customer_id").isNull()
    counts = raw.agg(
        F.count(F.when(no_desc, 1)).alias("missing_description"),
        F.count(F.when(no_cust, 1)).alias("missing_customer"),
        F.count(F.when(no_desc | no_cust, 1)).alias("dropped"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rows")) for r in
                  ("missing_description", "missing_customer", "dropped")]
            )
        )
    )


def sales_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with more than one clean row: rows, distinct files, distinct row versions.

    Rows are first counted per key (a partial aggregation) and only the rows
    of repeated keys, a small share, go on to the distinct counts; a semi
    join keeps them, which adaptive execution splits if one key is hot.
    """
    clean = clean_sales(read_table(spark, tables_dir, INVOICE_LINES))
    keys = ["invoice_no", "stock_code"]
    repeated = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)
    rows = clean.join(repeated, keys, "left_semi")
    full_row = F.struct(*[F.col(name) for name, _ in SALES_COLUMNS])
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct(full_row).alias("versions"),
    )


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and money total per invoice of the keyed sales table."""
    _, table = _keyed_from_lines(spark, tables_dir, "invoice_totals")
    rows = table.read(columns=["invoice_no", "quantity", "unit_price"])
    return rows.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(line_total()).alias("total"),
    )


def sales_line_totals_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line totals of the keyed table (one per key), written as text and read back."""
    folder, table = _keyed_from_lines(spark, tables_dir, "sales_line_totals_keyed")
    return line_totals_from_table(spark, table.root, f"{folder}/totals")


def sales_line_totals_catalog(
    spark: SparkSession, tables_dir: str, catalog: str = "spark_catalog", namespace: str = "sales"
) -> DataFrame:
    """Line totals of the keyed table read through a catalog name."""
    folder, table = _keyed_from_lines(spark, tables_dir, "sales_line_totals_catalog")
    name = table.register(catalog=catalog, namespace=namespace, table="sales_keyed")
    return line_totals_from_catalog(spark, name, f"{folder}/totals")


def country_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows, invoices, customers and invoice-date texts per country."""
    clean = clean_sales(read_table(spark, tables_dir, INVOICE_LINES), keep_source=False)
    return clean.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_date").alias("dates"),
    )


def group_profile(spark: SparkSession, tables_dir: str, invoice_no: str | None = None) -> DataFrame:
    """Largest country group and its largest date spread, after an optional invoice filter."""
    raw = read_table(spark, tables_dir, INVOICE_LINES)
    if invoice_no is not None:
        raw = raw.where(F.col("invoice_no") == F.lit(invoice_no))
    return profiling.group_profile(raw, "country", "invoice_date")


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition count, largest partition and its date spread for the raw sales scan."""
    return profiling.partition_profile(read_table(spark, tables_dir, INVOICE_LINES), "invoice_date")


def frequent_stock_codes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The stock codes on the most raw rows, with their share: where the skew is."""
    raw = read_table(spark, tables_dir, INVOICE_LINES).select("stock_code")
    return profiling.top_values(raw, "stock_code", k)


def approx_distinct_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per country (HyperLogLog++, about 1% error)."""
    raw = read_table(spark, tables_dir, INVOICE_LINES)
    return raw.groupBy("country").agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))


def description_first_tokens(spark: SparkSession, tables_dir: str, max_words: int = 3) -> DataFrame:
    """The first words of every raw description, case intact."""
    raw = read_table(spark, tables_dir, INVOICE_LINES)
    return raw.select("description", first_tokens("description", max_words).alias("tokens"))


def first_tokens_stage(spark: SparkSession, tables_dir: str, max_words: int = 3) -> DataFrame:
    """The first-words split run as a saved, reloaded stage inside a fitted pipeline."""
    raw = read_table(spark, tables_dir, INVOICE_LINES).select("description")
    stage_path = f"{run_path(spark, 'first_tokens_stage')}/stage"
    FirstTokens(inputCol="description", outputCol="tokens", maxWords=max_words).write().overwrite().save(stage_path)
    model = Pipeline(stages=[FirstTokens.load(stage_path)]).fit(raw)
    return model.transform(raw).select("description", "tokens")


def description_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and containing-row counts of every word in clean descriptions."""
    clean = clean_sales(read_table(spark, tables_dir, INVOICE_LINES), keep_source=False)
    return token_counts(clean, "description")


def invoice_day(text: str = "invoice_date"):
    """The calendar day of an invoice time written ``YYYY-MM-DD HH:MM:SS`` or ``M/D/YYYY H:MM``.

    The separator picks the one format to try, so each text is parsed once;
    text matching neither gives null.
    """
    c = F.col(text)
    slashed = F.try_to_timestamp(c, F.lit("M/d/yyyy H:mm"))
    dashed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.to_date(F.when(F.instr(c, "/") > 0, slashed).otherwise(dashed))


def file_day(source: str = "source_file"):
    """The day a daily file stands for, read from its ``YYYY-MM-DD.csv`` name.

    Spark writes such a file as a folder of parts, which count as the file.
    """
    return F.try_to_date(F.regexp_extract(F.col(source), r"(\d{4}-\d{2}-\d{2})\.csv(?:/[^/]*)?$", 1), "yyyy-MM-dd")


def sales_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows by days between the invoice day and the day of the file that brought them.

    Shows how late lines arrive, which bounds how far back a merge of a new
    daily file reaches.  Rows whose invoice time cannot be read form the null
    group.  ``share`` is the group's part of all rows.
    """
    raw = read_table(spark, tables_dir, INVOICE_LINES)
    lag = F.datediff(file_day(), invoice_day()).cast("int")
    per_lag = raw.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return per_lag.select("lag_days", "rows", (F.col("rows") / total).alias("share"))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer over the keyed sales table.

    One row per customer: the last invoice day (null when no invoice time of
    theirs can be read), distinct invoices, table rows and the sum of line
    totals (cancellations count negative).  The group-by combines on the map
    side, so a customer with most of the rows costs one partial row per task.
    """
    _, table = _keyed_from_lines(spark, tables_dir, "customer_rfm")
    rows = table.read(columns=["invoice_no", "quantity", "invoice_date", "unit_price", "customer_id"])
    return rows.groupBy("customer_id").agg(
        F.max(invoice_day()).alias("last_invoice_day"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_total()).alias("spend"),
    )


def stock_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes written in more than one way (case, surrounding white space).

    The keyed load compares codes exactly, so each spelling is its own key;
    this lists, per normalised code, how many spellings occur, on how many
    raw rows, and which.  Spellings of one code are few, so collecting them
    per group stays small.
    """
    raw = read_table(spark, tables_dir, INVOICE_LINES).select("stock_code")
    normalized = F.upper(F.regexp_replace("stock_code", r"^\s+|\s+$", ""))
    per = raw.groupBy(normalized.alias("normalized")).agg(
        F.count_distinct("stock_code").alias("variants"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("stock_code")).alias("spellings"),
    )
    return per.where(F.col("variants") > 1)


def monthly_country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, invoices and revenue per country and invoice month of the keyed table.

    Rows whose invoice time cannot be read form a null month.
    """
    _, table = _keyed_from_lines(spark, tables_dir, "monthly_country_sales")
    rows = table.read(columns=["invoice_no", "quantity", "invoice_date", "unit_price", "country"])
    return rows.groupBy("country", F.trunc(invoice_day(), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum(line_total()).alias("revenue"),
    )


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months.

    Counts purchases of the keyed table (no cancellations) whose invoice time
    can be read.  ``month_no`` counts calendar months from the first purchase,
    where ``share`` is 1.  A customer costs one row with their months, so one
    with most of the rows is no burden.
    """
    _, table = _keyed_from_lines(spark, tables_dir, "customer_retention")
    rows = table.read(columns=["invoice_no", "invoice_date", "customer_id"])
    bought = rows.where(~F.col("invoice_no").startswith("C")).select("customer_id", F.trunc(invoice_day(), "month").alias("month"))
    months = bought.where("month IS NOT NULL").groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    first = F.array_min("months")
    active = months.select(first.alias("cohort_month"), F.explode("months").alias("month"))
    month_no = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", month_no.alias("month_no")).agg(F.count(F.lit(1)).alias("customers"))
    cohort = F.max(F.when(F.col("month_no") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "month_no", "customers", (F.col("customers") / cohort).alias("share"))


def similar_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products most often bought on the same invoices.

    Codes are one product if they agree but for case and spaces around them.
    ``similarity`` is the share of invoices with both among those with either.
    Pairs are formed within an invoice, each once, and counted on the map side
    before they are shuffled; a product in most invoices adds one pair to each
    other product of an invoice.
    """
    _, table = _keyed_from_lines(spark, tables_dir, "similar_products")
    rows = table.read(columns=["invoice_no", "stock_code"]).where(~F.col("invoice_no").startswith("C"))
    held = rows.select("invoice_no", F.upper(F.trim("stock_code")).alias("code")).distinct()
    counts = held.groupBy("code").agg(F.count(F.lit(1)).alias("invoices"))
    one, other = (held.select("invoice_no", F.col("code").alias(name)) for name in ("one", "other"))
    pairs = one.join(other, "invoice_no").where("one < other").groupBy("one", "other").agg(F.count(F.lit(1)).alias("together"))
    invoices = lambda name: counts.select(F.col("code").alias(name), F.col("invoices").alias(f"{name}_invoices"))
    either = F.col("one_invoices") + F.col("other_invoices") - F.col("together")
    rated = pairs.join(invoices("one"), "one").join(invoices("other"), "other").withColumn("similarity", F.col("together") / either)
    both_ways = F.array(
        F.struct(F.col("one").alias("stock_code"), F.col("other").alias("other_code")),
        F.struct(F.col("other").alias("stock_code"), F.col("one").alias("other_code")),
    )
    best_first = Window.partitionBy("stock_code").orderBy(F.desc("similarity"), F.desc("together"), "other_code")
    return (
        rated.select(F.inline(both_ways), "together", "similarity")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("stock_code", "rank", "other_code", "together", "similarity")
    )


def merge_changes(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """What merging ``batch`` into ``table`` would do to each key of the batch.

    ``change`` is ``inserted`` (key not stored), ``unchanged`` (stored row
    equal in every table column, nulls equal) or ``replaced``, with the old
    and new quantity and unit price.  The batch's winners are joined to the
    stored version by key; the stored side is read bucket by bucket.
    """
    winners = table.winners(batch)
    stored = table.read().withColumn("_stored", F.lit(True))
    keys = list(table.keys)
    old = stored.select(*keys, "_stored", *[F.col(c).alias(f"_old_{c}") for c in table.columns if c not in keys])
    joined = winners.join(old, keys, "left")
    same = F.lit(True)
    for c in table.columns:
        if c not in keys:
            same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = F.when(F.col("_stored").isNull(), "inserted").when(same, "unchanged").otherwise("replaced")
    return joined.select(
        *keys,
        change.alias("change"),
        F.col("_old_quantity").alias("old_quantity"),
        F.col("quantity").alias("new_quantity"),
        F.col("_old_unit_price").alias("old_unit_price"),
        F.col("unit_price").alias("new_unit_price"),
    )


def sales_merge_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of merging the newest daily file into the table of all earlier files."""
    raw = read_table(spark, tables_dir, INVOICE_LINES)
    last = raw.agg(F.max("source_file")).first()[0]
    table = sales_table(spark, f"{run_path(spark, 'sales_merge_changes')}/table")
    table.load(clean_sales(raw.where(F.col("source_file") < F.lit(last)) if last is not None else raw))
    batch = clean_sales(raw.where(F.col("source_file") == F.lit(last)) if last is not None else raw.limit(0))
    return merge_changes(table, batch)
