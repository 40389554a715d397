"""Jobs that set contracted stores beside prospects: sales potential by city, menu features.

Each job takes ``(spark, table_dir)`` and returns a DataFrame; ``*_SQL``
constants state the same result in DuckDB SQL as reference answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcast.operators import scores as SC
from tailcast.plans.common import stores
from tailcast.plans.scores import LOG_CTE
from tailcast.sources import schema as S
from tailcast.sources.tables import clean_score_log, read_prospects, table_path


def city_sales_potential(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sales of contracted stores beside the predicted sales of prospects, per city.

    A prospect counts by its current scores: the final amount and the gate's
    class. Both kinds of store are summed in one grouping by city.
    """
    log = spark.read.parquet(table_path(table_dir, "score_log")).filter(F.col("model").isin("final", "gate"))
    latest = SC.current_scores(clean_score_log(log)).groupBy(S.KEY).agg(
        F.max(F.when(F.col("model") == "final", F.col("pred_amount"))).alias("predicted"),
        F.max(F.when(F.col("model") == "gate", F.col("pred_class"))).alias("tier"),
    )
    leads = read_prospects(spark, table_dir).select(S.KEY, S.CITY).join(latest, [S.KEY], "left")
    none = F.lit(None)
    rows = stores(spark, table_dir, S.CITY, S.AMOUNT).select(
        S.CITY, F.lit(1).alias("contracted"), F.col(S.AMOUNT).alias("amount"), none.cast("double").alias("predicted"),
        none.cast("string").alias("tier"),
    ).unionAll(leads.select(S.CITY, F.lit(0), none.cast("double"), "predicted", "tier"))
    return rows.filter(F.col(S.CITY).isNotNull()).groupBy(S.CITY).agg(
        F.count_if(F.col("contracted") == 1).alias("n_contracted"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("contracted_amount"),
        F.count_if(F.col("contracted") == 0).alias("n_prospects"),
        F.count("predicted").alias("n_scored"),
        F.coalesce(F.sum("predicted"), F.lit(0.0)).alias("predicted_amount"),
        F.count_if(F.col("tier") == "high").alias("n_high"),
    )


CITY_SALES_POTENTIAL_SQL = LOG_CTE + """,
leads AS (
  SELECT p.CITY, f.pred_amount, g.pred_class
  FROM (SELECT DISTINCT KEY, CITY FROM prospects) p
  LEFT JOIN cur f ON f.KEY = p.KEY AND f.model = 'final'
  LEFT JOIN cur g ON g.KEY = p.KEY AND g.model = 'gate'
),
a AS (SELECT CITY, count(*) AS n, sum(target_amount_tableau) AS amount FROM stores WHERE CITY IS NOT NULL GROUP BY CITY),
b AS (SELECT CITY, count(*) AS n, count(pred_amount) AS scored, sum(pred_amount) AS amount,
             count(*) FILTER (pred_class = 'high') AS high
      FROM leads WHERE CITY IS NOT NULL GROUP BY CITY)
SELECT CITY, coalesce(a.n, 0) AS n_contracted, coalesce(a.amount, 0)::DOUBLE AS contracted_amount,
       coalesce(b.n, 0) AS n_prospects, coalesce(b.scored, 0) AS n_scored,
       coalesce(b.amount, 0)::DOUBLE AS predicted_amount, coalesce(b.high, 0) AS n_high
FROM a FULL JOIN b USING (CITY)
"""


def menu_feature_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sizes and prices of the menus of contracted stores and prospects, one row per store.

    A menu is a text of items joined by `` / ``; digits after an item's last
    space are its price. Everything is taken from the row's own text, so
    nothing but the removal of repeated stores is shuffled.
    """
    menus = stores(spark, table_dir, S.KEY, "menu").withColumn("is_prospect", F.lit(False)).unionByName(
        read_prospects(spark, table_dir).select(S.KEY, "menu", F.lit(True).alias("is_prospect")))
    trimmed = F.transform(F.split(F.coalesce("menu", F.lit("")), " / "), lambda item: F.trim(item))
    priced = r"(?s)^(.*) ([0-9]+)\z"
    menus = menus.withColumn("items", F.filter(trimmed, lambda item: item != ""))
    menus = menus.withColumn("dishes", F.transform("items", lambda item: F.lower(F.when(
        item.rlike(priced), F.trim(F.regexp_extract(item, priced, 1))).otherwise(item))))
    menus = menus.withColumn("prices", F.array_sort(F.transform(
        F.filter("items", lambda item: item.rlike(priced)), lambda item: F.regexp_extract(item, priced, 2).cast("double"))))
    n = F.size("prices")
    # places count from 0; get() of a place outside the array is null
    middle = (F.get("prices", F.floor((n - 1) / 2).cast("int")) + F.get("prices", F.floor(n / 2).cast("int"))) / 2
    return menus.select(
        S.KEY, "is_prospect", F.size("items").cast("bigint").alias("n_items"),
        F.size(F.array_distinct("dishes")).cast("bigint").alias("n_dishes"),
        F.get("prices", F.lit(0)).alias("min_price"), middle.alias("median_price"), F.array_max("prices").alias("max_price"),
    )


MENU_FEATURE_TABLE_SQL = r"""
WITH menus AS (
  SELECT DISTINCT KEY, menu, false AS is_prospect FROM restaurants
  UNION ALL SELECT DISTINCT KEY, menu, true FROM prospects
),
items AS (SELECT KEY, is_prospect, trim(unnest(string_split(menu, ' / ')), ' ') AS item FROM menus),
parts AS (
  SELECT KEY, is_prospect, regexp_matches(item, '(?s)^.* [0-9]+$') AS priced, item,
         regexp_extract(item, '(?s)^(.*) ([0-9]+)$', 1) AS dish, regexp_extract(item, '(?s)^(.*) ([0-9]+)$', 2) AS price
  FROM items WHERE item <> ''
),
f AS (
  SELECT KEY, is_prospect, count(*) AS n_items,
         count(DISTINCT lower(CASE WHEN priced THEN trim(dish, ' ') ELSE item END)) AS n_dishes,
         min(CASE WHEN priced THEN price::DOUBLE END) AS min_price,
         median(CASE WHEN priced THEN price::DOUBLE END) AS median_price,
         max(CASE WHEN priced THEN price::DOUBLE END) AS max_price
  FROM parts GROUP BY KEY, is_prospect
)
SELECT KEY, is_prospect, coalesce(n_items, 0) AS n_items, coalesce(n_dishes, 0) AS n_dishes, min_price, median_price, max_price
FROM menus LEFT JOIN f USING (KEY, is_prospect)
"""
