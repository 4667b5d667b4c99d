"""Appointment event log jobs. Events may have null or duplicate IDs, have tied timestamps or arrive late."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from grainwise.datasets.clinic import APPOINTMENT_EVENTS, CLINIC
from grainwise.datasets.views import build_typed_view
from grainwise.functions.temporal import time_diff, parse_time, shift_time
from grainwise.operators.joins import lookup
from grainwise.operators.reshape import union_by_position
from grainwise.sources.tables import Tables, open_dataset

LIFECYCLE_STEPS = ("created", "confirmed", "checked_in", "cancelled", "no_show")

# Maps each terminal event to the status it implies. For events in the same minute, the first one listed takes precedence.
TERMINAL_EVENT_STATUSES = {
    "checked_in": "completed",
    "cancelled": "cancelled",
    "no_show": "no_show",
}


def _join_events(clinic: Tables, appointments_df: DataFrame) -> DataFrame:
    events_df = clinic.rows("appointment_events").drop("actor")
    return lookup(
        events_df,
        appointments_df,
        "appointment_id",
        probe=clinic.delivered("appointment_events"),
    )


def events_typed(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Return events with `event_time` parsed as a timezone-naive timestamp.

    Invalid values become null, or raise an error if `strict` is set.
    """
    return open_dataset(spark, root, CLINIC).view(
        build_typed_view(APPOINTMENT_EVENTS, strict)
    )


def events_with_appointment(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per event with its appointment's patient and practitioner IDs, dropping unmatched events."""
    clinic = open_dataset(spark, root, CLINIC)
    return _join_events(
        clinic,
        clinic.rows("appointments").select(
            "appointment_id", "patient_id", "practitioner_id"
        ),
    )


def schedule_as_events(spark: SparkSession, root: str) -> DataFrame:
    """Represent each appointment's scheduled start as an event, so it can be unioned with the event log."""
    appointments_df = open_dataset(spark, root, CLINIC).rows("appointments")
    return appointments_df.select(
        "appointment_id",
        lit("scheduled_start").alias("event_type"),
        col("scheduled_at").alias("event_time"),
    )


def appointment_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Union scheduled starts with logged events, keeping distinct events that produce identical output rows."""
    events_df = open_dataset(spark, root, CLINIC).rows("appointment_events")
    return union_by_position(
        [
            schedule_as_events(spark, root),
            events_df.select("appointment_id", "event_type", "event_time"),
        ]
    )


def event_notice(spark: SparkSession, root: str, notice_hours: int = 24) -> DataFrame:
    """Compute the minutes from each event to its appointment, and whether the event met the notice deadline."""
    clinic = open_dataset(spark, root, CLINIC)
    start_times_df = clinic.rows("appointments").select(
        "appointment_id", parse_time("scheduled_at").alias("start")
    )
    start_time = col("start")
    event_time = col("time")
    deadline = shift_time(start_time, timedelta(hours=-notice_hours))
    return (
        _join_events(clinic, start_times_df)
        .withColumn("time", parse_time("event_time"))
        .select(
            "event_id",
            "appointment_id",
            "event_type",
            time_diff(event_time, start_time, "minute").alias("minutes_before"),
            deadline.alias("notice_deadline"),
            (event_time <= deadline).alias("in_time"),
        )
    )


def appointment_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per appointment with the earliest valid timestamp of each step and the booking lead time."""
    clinic = open_dataset(spark, root, CLINIC)
    min_time_exprs = [
        F.min(when(col("event_type") == step, col("time"))).alias(f"{step}_at")
        for step in LIFECYCLE_STEPS
    ]
    step_times_df = (
        clinic.rows("appointment_events")
        .withColumn("time", parse_time("event_time"))
        .groupBy("appointment_id")
        .agg(count("*").alias("event_count"), *min_time_exprs)
    )
    lead_minutes = time_diff(col("created_at"), parse_time("scheduled_at"), "minute")
    return (
        clinic.rows("appointments")
        .join(step_times_df, "appointment_id", "left")
        .select(
            "appointment_id",
            "status",
            *step_times_df.columns[1:],
            lead_minutes.alias("lead_minutes"),
        )
        .fillna(0, "event_count")
    )


def status_event_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Find appointments whose status differs from the one implied by their latest terminal event.

    An appointment with no terminal event is expected to be 'scheduled'.
    """
    clinic = open_dataset(spark, root, CLINIC)
    event_type = col("event_type")
    # Duplicates do not affect max(), so the events do not need to be deduplicated.
    latest_times_df = (
        clinic.delivered("appointment_events")
        .filter(event_type.isin(*TERMINAL_EVENT_STATUSES))
        .withColumn("time", parse_time("event_time"))
        .groupBy("appointment_id")
        .agg(
            *(
                F.max(when(event_type == event, col("time"))).alias(event)
                for event in TERMINAL_EVENT_STATUSES
            )
        )
    )
    closed_at = greatest(*TERMINAL_EVENT_STATUSES)
    implied_status = coalesce(
        *(
            when(col(event) == closed_at, status)
            for event, status in TERMINAL_EVENT_STATUSES.items()
        ),
        lit("scheduled"),
    )
    return (
        clinic.rows("appointments")
        .join(latest_times_df, "appointment_id", "left")
        .filter(~col("status").eqNullSafe(implied_status))
        .select(
            "appointment_id",
            "status",
            implied_status.alias("implied_status"),
            closed_at.alias("closed_at"),
        )
    )
