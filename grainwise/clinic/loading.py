"""Load the full clinic dataset or individual tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from grainwise.datasets.clinic import APPOINTMENT_EVENTS, APPOINTMENTS, CLINIC, PATIENTS
from grainwise.plans.append import append_validated, append_with_generated_keys
from grainwise.plans.archive import publish_tables
from grainwise.plans.load import control_line, load_dataset
from grainwise.plans.typed_load import load_typed
from grainwise.sources.extracts import Delivery
from grainwise.sources.store import Store
from grainwise.sources.tables import open_dataset, open_release

NEW_EVENT_ORDER = ("event_time", "appointment_id", "event_type", "actor")


def load_clinic(
    spark: SparkSession, root: str, warehouse: str | None = None
) -> DataFrame:
    """Load and publish the clinic tables and views, quarantine invalid rows and return the control totals."""
    return control_line(load_dataset(spark, root, CLINIC, warehouse), "bigint")


def load_typed_patients(
    spark: SparkSession, root: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load patients with `birth_year` cast to an integer.

    Invalid rows are quarantined, or fail the load if `strict` is set.
    """
    raw_df = Delivery(spark, root, CLINIC).rows(PATIENTS)
    return load_typed(Store(spark, target), PATIENTS, raw_df, strict).read(
        PATIENTS.name
    )


def number_new_events(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Publish the event log, assigning the next sequential IDs to events with a null ID in event-time order."""
    clinic = open_dataset(spark, root, CLINIC)
    store = Store(spark, target)
    table = APPOINTMENT_EVENTS
    key_col = col(table.key)
    base_release = publish_tables(
        store, {table: clinic.rows(table.name, where=key_col.isNotNull())}
    )
    new_release = append_with_generated_keys(
        store, table, clinic.rows(table.name, where=key_col.isNull()), NEW_EVENT_ORDER
    )
    return new_release.read(table.name).withColumn(
        "is_new", key_col > (base_release.table(table.name).max_key or 0)
    )


def insert_new_events(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Publish appointments and events that have IDs, then validate and insert the other events with generated IDs.

    Returns each candidate event with its `outcome` and, if inserted, its new ID. `stored_rows` and `next_key` are
    computed from the published table after the insert.
    """
    clinic = open_dataset(spark, root, CLINIC)
    store = Store(spark, target)
    events_table = APPOINTMENT_EVENTS
    key_col = col(events_table.key)
    tables = {
        APPOINTMENTS: clinic.rows(APPOINTMENTS.name),
        events_table: clinic.rows(events_table.name, where=key_col.isNotNull()),
    }
    publish_tables(
        store, tables, dataset=CLINIC.only(APPOINTMENTS.name, events_table.name)
    )
    outcomes_df = append_validated(
        store,
        events_table,
        clinic.delivered(events_table.name).filter(key_col.isNull()),
        order=NEW_EVENT_ORDER,
    )

    published_df = spark.table(
        f"{open_release(store.current()).namespace}.{events_table.name}"
    )
    stats = published_df.agg(
        count("*").alias("stored_rows"),
        (zeroifnull(F.max(key_col)) + 1).alias("next_key"),
    ).first()
    stats_cols = (
        lit(value).cast("bigint").alias(name) for name, value in stats.asDict().items()
    )
    return outcomes_df.select(*events_table.columns, "outcome", *stats_cols)
