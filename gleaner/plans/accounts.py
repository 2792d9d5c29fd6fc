"""Account balances of the customer star schema, as the dashboard's mean-per-category chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators.charts import group_avg
from gleaner.sources.tables import read_table


def region_balance_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean account balance per region (customer -> nation -> region).

    The nation and region lookups are dimension tables; the planner broadcasts
    them by their measured size, so customers are scanned once with no shuffle
    before the partial aggregate.
    """
    customer = read_table(spark, data_dir, "customer").select("c_nationkey", "c_acctbal")
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_regionkey")
    region = read_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    joined = (customer.join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
              .join(region, F.col("n_regionkey") == F.col("r_regionkey")))
    return group_avg(joined, "r_name", "c_acctbal", out="mean_balance", count_out="n_customers")


REGION_BALANCE_SQL = """
SELECT r_name, avg(c_acctbal) AS mean_balance, count(c_acctbal) AS n_customers
FROM customer JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY r_name
"""
