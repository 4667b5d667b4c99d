"""Sample data: 90 valid rows whose totals can be verified by hand. All names are fictional."""

_CATALOGUE = [
    (2, "1299.00", 1),
    (2, "999.00", 1),
    (3, "89.90", 1),
    (3, "49.90", 1),
    (3, "279.00", 0),
    (5, "199.00", 1),
    (5, "39.90", 1),
    (5, "59.90", 0),
]

# Customer ID, day in June, status, channel, and line items as (product ID, quantity, billed price).
_ORDERS = [
    (1, 1, "paid", "web", [(1, 1, "1299.00"), (3, 2, "89.90"), (4, 1, "49.90")]),
    (1, 3, "shipped", "mobile", [(2, 1, "999.00")]),
    (2, 5, "paid", "web", [(6, 1, "199.00"), (7, 3, "39.90")]),
    (3, 7, "cancelled", "store", [(3, 1, "79.90")]),
    (4, 9, "paid", "web", [(1, 2, "1249.00"), (4, 2, "49.90")]),
    (5, 10, "pending", "mobile", [(7, 1, "39.90")]),
    (1, 12, "paid", "store", [(3, 1, "89.90"), (4, 3, "44.90")]),
    (6, 15, "shipped", "web", [(6, 1, "199.00"), (7, 2, "39.90"), (5, 1, "259.00")]),
]

# Account ID, merchant ID, amount, type, day in June and status.
_TRANSACTIONS = [
    (1, None, "2500.00", "credit", 1, "completed"),
    (1, 1, "-82.40", "debit", 3, "completed"),
    (1, 4, "-12.50", "debit", 4, "completed"),
    (1, 3, "-499.00", "debit", 6, "completed"),
    (2, None, "1800.00", "credit", 1, "completed"),
    (2, 2, "-55.00", "debit", 5, "completed"),
    (2, 1, "-120.30", "debit", 7, "pending"),
    (3, None, "-300.00", "transfer", 2, "completed"),
    (3, None, "300.00", "transfer", 2, "completed"),
    (3, 3, "-89.90", "debit", 8, "failed"),
]

_PATIENTS = [
    ("1992", "Lille", "low"),
    ("1975", "Lyon", "high"),
    ("1988", "Lille", None),
    (None, "Nantes", "medium"),
    ("1969", None, "high"),
    ("2001", "Lyon", "low"),
]

# Patient ID, practitioner ID, day and time in January, status, and events.
_APPOINTMENTS = [
    (1, 1, "05 09:00", "completed", ["created", "confirmed", "checked_in"]),
    (2, 2, "05 10:30", "completed", ["created", "confirmed"]),
    (3, 1, "06 14:00", "scheduled", ["created"]),
    (4, 3, "06 15:00", "cancelled", ["created", "cancelled"]),
    (5, 2, "07 08:30", "no_show", ["created", "no_show"]),
    (6, 1, "07 11:00", "scheduled", ["created"]),
    (1, 3, "08 16:00", "completed", ["created", "confirmed", "checked_in"]),
]


def _with_sequential_keys(rows):
    return [(key, *row) for key, row in enumerate(rows, start=1)]


def _named(prefix, rows):
    return [(key, f"{prefix} {key}", *row) for key, row in enumerate(rows, start=1)]


SAMPLE_ROWS = {
    "retail_categories": _named("Category", [(None,), (1,), (1,), (None,), (4,)]),
    "retail_customers": _named(
        "Customer",
        [
            (None if key in (2, 5) else f"c{key}@example.org", "FR", "2025-03-01")
            for key in range(1, 8)
        ],
    ),
    "retail_products": _named("Product", _CATALOGUE),
    "retail_orders": _with_sequential_keys(
        (customer_id, f"2025-06-{day:02}", *fields)
        for customer_id, day, *fields, _ in _ORDERS
    ),
    "retail_order_items": _with_sequential_keys(
        (order[0], *item)
        for order in _with_sequential_keys(_ORDERS)
        for item in order[-1]
    ),
    "ledger_accounts": _named("Holder", [("current", "2025-01-01")] * 3),
    "ledger_merchants": _named(
        "Merchant", [("food",), ("travel",), ("devices",), ("cafes",)]
    ),
    "ledger_transactions": _with_sequential_keys(
        (*row, f"2025-06-{day:02}", status) for *row, day, status in _TRANSACTIONS
    ),
    "clinic_patients": _named("Patient", _PATIENTS),
    "clinic_practitioners": _named(
        "Practitioner", [("general",), ("heart",), ("skin",)]
    ),
    "clinic_appointments": _with_sequential_keys(
        (patient_id, practitioner_id, f"2026-01-{time}", status, "consultation")
        for patient_id, practitioner_id, time, status, _ in _APPOINTMENTS
    ),
    "clinic_appointment_events": _with_sequential_keys(
        (
            appointment[0],
            event,
            f"2026-01-0{index + 1} 08:00",
            None if appointment[0] == 3 else "front_desk",
        )
        for appointment in _with_sequential_keys(_APPOINTMENTS)
        for index, event in enumerate(appointment[-1])
    ),
}
