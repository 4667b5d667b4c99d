"""Run ad hoc SQL against a published dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grainwise.plans.load import get_or_load_release
from grainwise.sources.tables import open_release

REVENUE_BY_COUNTRY = """
    SELECT country, count(*) AS customer_count, count(revenue) AS buyer_count, sum(revenue) AS revenue
    FROM customers LEFT JOIN customer_revenue USING (customer_id)
    GROUP BY country"""


def run_sql(
    spark: SparkSession,
    root: str,
    dataset: str = "retail",
    statement: str = REVENUE_BY_COUNTRY,
) -> DataFrame:
    """Run a SQL statement, resolving unqualified names to the dataset's published tables and views.

    `root` is either a warehouse or a directory of extracts, which are first loaded into scratch space. The
    statement runs in the namespace of a single release, so it is isolated from concurrent loads.
    As usual in Spark, a session's temporary view shadows a table of the same name.
    """
    return open_release(get_or_load_release(spark, root, dataset)).sql(statement)
