"""Jobs for the clinic dataset: patients, appointments and the appointment event log."""

from grainwise.clinic.appointments import (
    appointment_calendar,
    appointment_fanout,
    appointments_typed,
    double_booked_slots,
    no_show_by_risk,
    practitioner_activity,
)
from grainwise.clinic.events import (
    appointment_lifecycle,
    appointment_timeline,
    event_notice,
    events_typed,
    events_with_appointment,
    schedule_as_events,
    status_event_mismatches,
)
from grainwise.clinic.loading import (
    insert_new_events,
    load_clinic,
    load_typed_patients,
    number_new_events,
)
from grainwise.clinic.patients import (
    city_spellings,
    patient_places_by_city,
    patients_by_city,
    patients_by_city_any_case,
)

__all__ = [
    "appointment_calendar",
    "appointment_fanout",
    "appointment_lifecycle",
    "appointment_timeline",
    "appointments_typed",
    "city_spellings",
    "double_booked_slots",
    "event_notice",
    "events_typed",
    "events_with_appointment",
    "insert_new_events",
    "load_clinic",
    "load_typed_patients",
    "no_show_by_risk",
    "number_new_events",
    "patient_places_by_city",
    "patients_by_city",
    "patients_by_city_any_case",
    "practitioner_activity",
    "schedule_as_events",
    "status_event_mismatches",
]
