"""Clinic dataset: patients, practitioners, appointments and the appointment event log."""

from grainwise.datasets.views import build_fanout_view, build_typed_view
from grainwise.model import Control, Dataset, Field, Measure, Repeats, Table

PATIENTS = Table(
    "patients",
    grain="One patient.",
    repeats=Repeats.NEVER,
    fields=(
        Field("patient_id", "bigint"),
        Field("patient_name", "string"),
        Field("birth_year", "int", required=False, arrives_as="string"),
        Field("city", "string", required=False),
        Field(
            "risk_level",
            "string",
            required=False,
            comment="Null until assessed. Do not read null as low.",
        ),
    ),
)

PRACTITIONERS = Table(
    "practitioners",
    grain="One practitioner.",
    repeats=Repeats.NEVER,
    fields=(
        Field("practitioner_id", "bigint"),
        Field("practitioner_name", "string"),
        Field("specialty", "string"),
    ),
)

APPOINTMENTS = Table(
    "appointments",
    grain="One booked visit. A join to appointment_events repeats it for each of its events.",
    repeats=Repeats.COPIES,
    fields=(
        Field("appointment_id", "bigint"),
        Field("patient_id", "bigint", parent="patients"),
        Field("practitioner_id", "bigint", parent="practitioners"),
        Field(
            "scheduled_at",
            "string",
            holds="time",
            comment="Local time, without a zone.",
        ),
        Field("status", "string"),
        Field("appointment_type", "string"),
    ),
)

APPOINTMENT_EVENTS = Table(
    "appointment_events",
    grain="One step in the life of an appointment.",
    repeats=Repeats.ANYTHING,
    fields=(
        Field("event_id", "bigint"),
        Field("appointment_id", "bigint", parent="appointments"),
        Field("event_type", "string"),
        Field("event_time", "string", holds="time"),
        Field(
            "actor",
            "string",
            required=False,
            comment="Null for an automatic event; not the same as 'system'.",
        ),
    ),
)

CLINIC = Dataset(
    "clinic",
    tables=(PATIENTS, PRACTITIONERS, APPOINTMENTS, APPOINTMENT_EVENTS),
    views=(
        build_typed_view(APPOINTMENTS),
        build_fanout_view(APPOINTMENTS, APPOINTMENT_EVENTS),
    ),
    controls=tuple(
        Control(f"null_{column}", Measure.COUNT, table.name, f"{column} IS NULL")
        for table in (PATIENTS, APPOINTMENT_EVENTS)
        for column in table.optional
    ),
)
