"""Appointment analytics, computed at appointment grain so that join fan-out does not inflate counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
    zeroifnull,
)

from grainwise.datasets.clinic import APPOINTMENTS, CLINIC
from grainwise.datasets.views import build_typed_view
from grainwise.functions.temporal import calendar_fields, parse_time
from grainwise.operators.constraints import find_key_violations
from grainwise.operators.gates import require_no_violations
from grainwise.sources.tables import open_dataset


def _count_status(status: str) -> Column:
    return count_if(col("status") == status).alias(f"{status}_count")


def appointments_typed(
    spark: SparkSession, root: str, strict: bool = False
) -> DataFrame:
    """Return appointments with `scheduled_at` parsed as a timezone-naive timestamp.

    Invalid values become null, or raise an error if `strict` is set.
    """
    return open_dataset(spark, root, CLINIC).view(
        build_typed_view(APPOINTMENTS, strict)
    )


def appointment_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Return the `fanout` view, which shows how joining to events inflates the appointment count."""
    return open_dataset(spark, root, CLINIC).view("fanout")


def appointment_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Extract calendar fields from each appointment's scheduled time. All are null if the timestamp is invalid."""
    appointments_df = open_dataset(spark, root, CLINIC).rows("appointments")
    parsed_df = appointments_df.select(
        "appointment_id", parse_time("scheduled_at").alias("time")
    )
    return parsed_df.select("appointment_id", *calendar_fields(col("time")))


def double_booked_slots(
    spark: SparkSession, root: str, enforce: bool = False
) -> DataFrame:
    """Find slots where a practitioner has multiple non-cancelled appointments, ignoring invalid timestamps.

    Practitioner and time should be a unique key for these appointments. If `enforce` is set, violations raise an error.
    """
    slot_key = ["practitioner_id", "scheduled_at"]
    active_df = open_dataset(spark, root, CLINIC).rows(
        "appointments", where=~col("status").eqNullSafe("cancelled")
    )
    valid_df = active_df.withColumn("scheduled_at", parse_time("scheduled_at")).dropna(
        subset=slot_key
    )
    violations_df = find_key_violations(
        valid_df, slot_key, F.min("appointment_id").alias("first_appointment_id")
    )
    if enforce:
        require_no_violations(violations_df, "slots are booked twice")
    return violations_df.withColumnRenamed("row_count", "appointment_count")


def no_show_by_risk(spark: SparkSession, root: str) -> DataFrame:
    """Compute patient counts, appointment counts and the no-show rate per risk level.

    Unassessed patients form their own group. The rate's denominator is completed plus no-show appointments.
    """
    clinic = open_dataset(spark, root, CLINIC)
    per_patient_df = (
        clinic.rows("appointments")
        .groupBy("patient_id")
        .agg(
            count("*").alias("appointment_count"),
            _count_status("completed"),
            _count_status("no_show"),
        )
    )
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name) for name in per_patient_df.columns[1:]
    ]
    return (
        clinic.rows("patients")
        .join(per_patient_df, "patient_id", "left")
        .groupBy("risk_level")
        .agg(count("*").alias("patient_count"), *sum_exprs)
        .withColumn(
            "no_show_rate",
            try_divide("no_show_count", col("no_show_count") + col("completed_count")),
        )
    )


def practitioner_activity(spark: SparkSession, root: str) -> DataFrame:
    """Count appointments, patients and events per practitioner, pre-aggregating events to avoid join fan-out."""
    clinic = open_dataset(spark, root, CLINIC)
    event_counts_df = (
        clinic.rows("appointment_events")
        .groupBy("appointment_id")
        .agg(count("*").alias("events"))
    )
    activity_df = (
        clinic.rows("appointments")
        .join(event_counts_df, "appointment_id", "left")
        .groupBy("practitioner_id")
        .agg(
            count("*").alias("appointment_count"),
            _count_status("completed"),
            count_distinct("patient_id").alias("patient_count"),
            F.sum("events").alias("event_count"),
        )
    )
    practitioners_df = clinic.rows("practitioners").select(
        "practitioner_id", "specialty"
    )
    return practitioners_df.join(activity_df, "practitioner_id", "left").fillna(
        0, activity_df.columns[1:]
    )
