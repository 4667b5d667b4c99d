"""Filter, group and sort patients. Strings are never trimmed or normalised, and nulls are never imputed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from grainwise.datasets import CLINIC
from grainwise.functions.text import fold_case, like
from grainwise.operators.joins import lookup
from grainwise.operators.numbering import with_row_number
from grainwise.operators.ordering import build_sort_order
from grainwise.sources.tables import open_dataset

EXAMPLE_CITY_PATTERN = "%zévor_n%"


def patients_by_city(
    spark: SparkSession,
    root: str,
    pattern: str = EXAMPLE_CITY_PATTERN,
    ignore_case: bool = False,
) -> DataFrame:
    """Return patients whose city matches a LIKE pattern. Matching is accent-sensitive and, by default, case-sensitive."""
    matched_df = open_dataset(spark, root, CLINIC).rows(
        "patients", where=like(col("city"), pattern, ignore_case)
    )
    return matched_df.select("patient_id", "patient_name", "city")


def patients_by_city_any_case(
    spark: SparkSession, root: str, pattern: str = EXAMPLE_CITY_PATTERN
) -> DataFrame:
    """Return patients whose city matches a LIKE pattern, ignoring case for ASCII letters only."""
    return patients_by_city(spark, root, pattern, ignore_case=True)


def city_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Count patients and distinct spellings per city, grouping cities by their ASCII case-folded name."""
    spelling_counts_df = (
        open_dataset(spark, root, CLINIC).rows("patients").groupBy("city").count()
    )
    return spelling_counts_df.groupBy(fold_case(col("city")).alias("folded_city")).agg(
        F.sum("count").alias("patient_count"), count("city").alias("spelling_count")
    )


def patient_places_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Return each patient's row number when sorted by city, ascending and descending, with nulls first and last.

    All four orderings break ties by patient ID, so the order within a city never changes. Only one sort is
    needed; the other row numbers are derived from each city's first and last row number.
    """
    patients_df = (
        open_dataset(spark, root, CLINIC).rows("patients").select("patient_id", "city")
    )
    numbered_df = with_row_number(
        patients_df, build_sort_order(patients_df, ["city", "patient_id"]), "place"
    )
    city_bounds_df = numbered_df.groupBy("city").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )

    asc_row_num = col("place")
    is_null_city = col("city").isNull()
    total_count = patients_df.agg(count("*")).scalar()
    null_city_count = patients_df.agg(count_if(is_null_city)).scalar()
    row_num_in_city = asc_row_num - col("first") + 1
    desc_row_num = total_count - col("last") + row_num_in_city
    return lookup(
        numbered_df, city_bounds_df, "city", probe=patients_df, nulls_match=True
    ).select(
        "patient_id",
        "city",
        asc_row_num.alias("asc_nulls_last"),
        desc_row_num.alias("desc_nulls_first"),
        when(is_null_city, row_num_in_city)
        .otherwise(asc_row_num + null_city_count)
        .alias("asc_nulls_first"),
        when(is_null_city, asc_row_num)
        .otherwise(desc_row_num - null_city_count)
        .alias("desc_nulls_last"),
    )
