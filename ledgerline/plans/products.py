"""Products of the order feed: a dimension with one agreed name and current price for each product id, and which
products the same customers buy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.feed import customer_key
from ledgerline.plans import feed
from ledgerline.plans.daily import Warehouse
from ledgerline.sources import warehouse

PRODUCT_DIMENSION_SQL = f"""
WITH v AS MATERIALIZED (
  SELECT product_id, date, nullif(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g'), '') AS name,
         CASE WHEN NOT isnan(unit_price) AND NOT isinf(unit_price) THEN unit_price END AS price
  FROM ({feed.VALID_ORDERS_SQL}) AS valid WHERE product_id IS NOT NULL
), names AS (
  SELECT product_id, name, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, name) AS place
  FROM v WHERE name IS NOT NULL GROUP BY product_id, name
), prices AS (
  SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY date DESC, count(*) DESC, price DESC) AS place
  FROM v WHERE price IS NOT NULL GROUP BY product_id, date, price
)
SELECT product_id, any_value(n.name) AS product_name, count(DISTINCT lower(v.name)) AS names, any_value(p.price) AS unit_price,
       min(date) AS first_date, max(date) AS last_date
FROM v LEFT JOIN (SELECT * FROM names WHERE place = 1) AS n USING (product_id)
LEFT JOIN (SELECT * FROM prices WHERE place = 1) AS p USING (product_id) GROUP BY product_id
"""


def product_dimension(valid: DataFrame) -> DataFrame:
    """Per product id: the spelling on most rows, the price on most rows of the latest priced date, and its dates.

    Rows are first counted per spelling and per price of a date, so a best-selling product moves as a few counts.
    """
    name = F.nullif(F.regexp_replace("product_name", r"^\s+|\s+$", ""), F.lit(""))
    price = F.when(~F.isnan("unit_price") & (F.abs("unit_price") < float("inf")), F.col("unit_price"))
    rows = valid.where("product_id IS NOT NULL").select("product_id", "date", name.alias("name"), price.alias("price"))
    spellings = rows.groupBy("product_id", "name").agg(F.count("*").alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
    best = F.min_by("name", F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name")))
    named = spellings.groupBy("product_id").agg(
        best.alias("product_name"), F.count_distinct(F.lower("name")).alias("names"), F.min("first").alias("first_date"), F.max("last").alias("last_date")
    )
    prices = rows.where("price IS NOT NULL").groupBy("product_id", "date", "price").agg(F.count("*").alias("n"))
    current = prices.groupBy("product_id").agg(F.max_by("price", F.struct("date", "n", "price")).alias("unit_price"))
    return named.join(current, "product_id", "left").select("product_id", "product_name", "names", "unit_price", "first_date", "last_date")


def load_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the dimension table in full with the products of the order feed; the table as stored."""
    table = f"{Warehouse.fresh(spark).database}.dim_product"
    warehouse.replace_table(spark, product_dimension(feed.valid_order_rows(spark, data_dir)), table)
    return spark.table(table)


PRODUCTS_BOUGHT_BY_SAME_CUSTOMERS_SQL = f"""
WITH bought AS MATERIALIZED (
  SELECT DISTINCT lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS customer, product_id
  FROM ({feed.VALID_ORDERS_SQL}) AS valid WHERE customer_email IS NOT NULL AND product_id IS NOT NULL
), sizes AS (SELECT product_id, count(*) AS customers FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both
  FROM bought a JOIN bought b ON a.customer = b.customer AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, customers_both, a.customers AS customers_a, b.customers AS customers_b,
       customers_both::DOUBLE * (SELECT count(DISTINCT customer) FROM bought) / (a.customers::DOUBLE * b.customers) AS lift
FROM pairs JOIN sizes a ON a.product_id = product_a JOIN sizes b ON b.product_id = product_b
"""


def bought_by_same_customers(valid: DataFrame) -> DataFrame:
    """Per two products with a common customer: how many bought both and each, and the lift over chance.

    A customer's orders shrink to one sorted set of product ids, which is never longer than the catalogue, and
    customers with equal sets are counted together. Pairs are added up before they are shuffled, so a customer with
    very many orders adds at most one to each pair.
    """
    known = valid.where("customer_email IS NOT NULL AND product_id IS NOT NULL")
    bought = known.select(customer_key(F.col("customer_email")).alias("customer"), "product_id").distinct()
    baskets = bought.groupBy("customer").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    baskets = baskets.groupBy("products").agg(F.count("*").alias("customers"))
    each = baskets.select("customers", "products", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = each.select("customers", "product_a", F.explode(later).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.sum("customers").alias("customers_both"))
    sizes = each.groupBy("product_a").agg(F.sum("customers").alias("customers_a"))
    everyone = baskets.agg(F.sum("customers")).scalar()
    lift = F.col("customers_both").cast("double") * everyone / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return (
        pairs.join(sizes, "product_a").join(sizes.toDF("product_b", "customers_b"), "product_b")
        .select("product_a", "product_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))
    )


def products_bought_by_same_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products the customers of the order feed buy together more often than chance, for recommendations."""
    return bought_by_same_customers(feed.valid_order_rows(spark, data_dir))
