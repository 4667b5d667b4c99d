"""A small dataset covering every kind of data quality issue. All of it, including the corrupted text, is synthetic."""

LARGE_INT = 2**40

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "Zed",
    "Zed",
    "zed",
    "Éa",
    "E\u0301a",
    "Ａ",
    "\U0001f600",
    "O'Neil, (jr); -- 100%_\\",
    'say "hi"',
    "two;\nlines\r\nor three",
    "'",
    "\\N",
    "x" * 5000,
    None,
]

EDGE_CASE_DATES = [
    "2024-02-29",
    "2024-12-30",
    "2025-11-15",
    "2025-12-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "0000-01-01",
    "2025-02-29",
    "2025-3-7",
    "2025",
    " 2025-03-07",
    "2025-03-07\n",
    "2025-12-07 tbc",
    "07/03/2025",
    "",
    None,
]

EDGE_CASE_TIMESTAMPS = [
    "2025-03-30 02:30",
    "2025-10-26 02:30",
    "2025-03-31 02:30",
    "2021-01-03 00:00",
    "1969-12-31 23:59",
    "0001-01-03 00:00",
    "2025-08-01 24:00",
    "2025-08-01 10:60",
    "2025-02-30 10:00",
    "2025-08-01T10:00",
    "2025-08-01 10:00:00",
    "2025-08-01 9:00",
    "2025-08-01",
    "",
    None,
]

_YEARS = [" 1984 ", "+1984", "-5", "84", "2147483647", "000000000001984"]
_YEARS += ["2147483648", "1984.0", "19O4", "", "\t84", None]
_CITIES = ["zévoran", "port-zévorän", "Zévoran", "ZéVORAN", "ZÉVORAN"]
_CITIES += ["ze\u0301voran", "zévor\U0001f600n", "zévor\nn", ""]

EDGE_CASE_ROWS = {
    "retail_categories": [
        (1, "Root", None),
        *((key, "Other", key - 1) for key in range(2, 12)),
        (20, "Under a missing parent", 999),
        *((key, "Below that", key - 1) for key in range(21, 26)),
        (30, "Loop", 32),
        (31, "Loop", 30),
        (32, "Loop", 31),
        (33, "Below the loop", 32),
        (40, "Own parent", 40),
        (50, None, 51),
        (51, "In a loop with a nameless one", 50),
    ],
    "retail_customers": [
        (key, name, None if key % 3 else "", "FR" if key != 7 else None, date)
        for key, (name, date) in enumerate(
            zip(EDGE_CASE_TEXTS, EDGE_CASE_DATES, strict=True), start=1
        )
    ],
    "retail_products": [
        (1, "Deep", 11, "10.00", 1),
        (2, "Deep", 11, "0.00", 0),
        (3, "In the loop", 33, "2.35", 2),
        (4, "On a broken branch", 25, "5.00", 1),
        (5, "No category", None, "5.00", -1),
        (6, "Unknown category", 777, "5.00", 1),
        (7, None, 1, None, None),
        (8, "Never ordered", 40, "99999999.99", 1),
        (9, "Tied", 11, "1.00", 1),
        (10, "Tied", 11, "1.00", 1),
    ],
    "retail_orders": [
        *(
            (key, 1 if key % 3 else key, date, "paid", "web")
            for key, date in enumerate(EDGE_CASE_DATES, start=1)
        ),
        *[(20, 2, "2025-12-20", "Cancelled ", "")] * 3,
        (21, None, "2025-12-21", "pending", None),
        (22, 888, "2025-12-22", "paid", "store"),
        (23, 17, "2024-01-01", None, "web"),
        (24, 7, "2024-01-01", "paid", "web"),
        (LARGE_INT, 4, "2023-01-01", "paid", "web"),
    ],
    "retail_order_items": [
        *((key, key % 12 + 1, 1, key % 4, "9.99") for key in range(1, 25)),
        *(
            (key, 1, key % 10 + 1, 1, "1.00")
            for key in (31, 32, 33, 34, 35, 36, 38, 39)
        ),
        *[(40, 20, 3, 1, "2.34")] * 9,
        (41, 20, 3, 1, "2.35"),
        (42, 2, 3, -3, "2.35"),
        (43, 21, 2, 2147483647, "99999999.99"),
        (44, 22, 4, -2, "3.00"),
        (45, 999, 1, 1, "1.00"),
        (46, None, 1, 1, "1.00"),
        (47, 1, None, 1, "1.00"),
        (48, None, None, None, None),
        (49, 2, 555, 1, "1.00"),
        (50, LARGE_INT, 1, 1, None),
        (51, 24, 4, 1, "4.00"),
        (52, 24, 4, -1, "4.00"),
        (LARGE_INT, 2, 2, 1, "0.01"),
    ],
    "ledger_accounts": [
        *[(1, "Copied", "current", "2020-01-01")] * 3,
        (2, "Version", "current", "2020-01-01"),
        (2, "version", "current", "2020-01-01"),
        (2, None, "current", "2020-01-01"),
        (3, "Dormant", "savings", "2020-02-30"),
        (4, "No type", None, "2020-01-01"),
        (5, "Two opening dates", "joint", "2020-01-01"),
        (5, "Two opening dates", "joint", "2020-01-02"),
    ],
    "ledger_merchants": [
        (1, "Shop", "food"),
        (2, None, "Food"),
        (3, "No trade", None),
        (4, "Idle", ""),
    ],
    "ledger_transactions": [
        *(
            (key, 1, 1, f"{key - 8}.25", "debit", date, "completed")
            for key, date in enumerate(EDGE_CASE_DATES, start=1)
        ),
        *(
            (key, 1, None, "1.00", text, "2025-01-01", text)
            for key, text in enumerate(EDGE_CASE_TEXTS, start=100)
        ),
        *(
            (key, 1, None, "-50.00", "transfer", "2025-05-05", "completed")
            for key in (20, 23, 24, 29)
        ),
        *(
            (key, key % 5 + 1, None, "50.00", "transfer", "2025-05-05", "completed")
            for key in (21, 22, 28)
        ),
        (30, 1, None, "50.00", "transfer", "2025-05-05", "pending"),
        (31, 1, None, "-7.00", "transfer", None, "completed"),
        (32, 1, None, "7.00", "transfer", None, "completed"),
        (33, 1, None, "0.00", "transfer", "2025-05-05", "completed"),
        *[(40, 1, 2, "9999999999.99", "credit", "2025-01-01", "completed")] * 6,
        (41, 5, 3, "9999999999.99", "credit", "2025-01-01", "completed"),
        (42, 1, 1, "-9999999999.99", "credit", "2025-01-01", "pending"),
        (43, 1, 1, "0.00", "credit", "2025-01-01", "pending"),
        (44, 1, 1, "-3.10", "debit", "2025-01-01", "failed"),
        (45, 1, 1, None, "debit", "2025-01-01", "failed"),
        (46, 4, 1, None, "debit", "2025-06-06", "completed"),
        (47, None, 1, "1.00", "credit", "2025-01-01", "completed"),
        (48, 99, 99, "1.00", "credit", "2025-01-01", "completed"),
        (LARGE_INT, 1, 99, "1.00", "credit", "2025-01-01", "Completed"),
    ],
    "clinic_patients": [
        (
            key,
            None if key == 5 else "Pat",
            year,
            city,
            [None, "low", "Low ", "high"][key % 4],
        )
        for key, (year, city) in enumerate(
            zip(_YEARS * 2, [*_CITIES, None, None, None] * 2, strict=True), start=1
        )
    ],
    "clinic_practitioners": [
        (1, "Busy", "general"),
        (2, "Idle", ""),
        (3, "No specialty", None),
    ],
    "clinic_appointments": [
        *(
            (
                key,
                key % 9 + 1,
                1,
                timestamp,
                ["completed", "no_show", "scheduled"][key % 3],
                "remote",
            )
            for key, timestamp in enumerate(EDGE_CASE_TIMESTAMPS, start=1)
        ),
        *[(20, 1, 1, "2025-09-01 10:00", "cancelled", "first_visit")] * 3,
        (21, None, 3, "2025-07-01 00:00", None, None),
        (22, 99, None, "2025-06-30 23:59", "Completed", "follow_up"),
        (23, 99, 99, "2025-09-01 10:00", "no_show", "follow_up"),
    ],
    "clinic_appointment_events": [
        *(
            (key, 1, "created", timestamp, None)
            for key, timestamp in enumerate(EDGE_CASE_TIMESTAMPS, start=1)
        ),
        *[(20, 2, "no_show", "2025-10-25 02:30", "system")] * 4,
        (20, 2, "cancelled", "2025-10-25 02:30", "system"),
        (None, 2, "reminded", "2025-10-25 02:30", None),
        (21, 3, "cancelled", "2025-03-30 02:31", "patient"),
        (22, 3, "checked_in", "2025-03-30 02:31", "kiosk"),
        (23, 20, "checked_in", "2025-08-01 10:00", "kiosk"),
        (24, 20, "cancelled", "2025-08-02 10:00", "kiosk"),
        (25, 8, "confirmed", "2025-08-02 10:00", ""),
        *[(None, 20, "confirmed", "2025-07-02 10:00", None)] * 2,
        (None, 20, "confirmed", "2025-07-02 10:00", "system"),
        (None, None, None, None, None),
        (26, 999, "created", "2025-01-01 10:00", None),
        (27, None, "created", "2025-01-01 10:00", None),
        (LARGE_INT, 21, None, "2025-01-01 10:00", None),
    ],
}

# A later ledger snapshot with deleted, inserted and updated keys, plus new and resolved key conflicts.
EDGE_CASE_ROWS |= {
    "later_ledger_accounts": [
        (1, "Copied ", "current", "2020-01-02"),
        (2, "Version", "current", "2020-01-01"),
        (3, "Dormant", "savings", "2020-02-30"),
        (3, "dormant", "savings", "2020-02-30"),
        (4, "Still no type", None, "2020-01-01"),
    ],
    "later_ledger_merchants": [(1, "Shop", "food"), (2, "Named now", "Food")],
    "later_ledger_transactions": [
        *EDGE_CASE_ROWS["ledger_transactions"][6:],
        (1, 2, 1, "-7.25", "debit", EDGE_CASE_DATES[0], "completed"),
        (2, 1, None, "-6.26", "debit", EDGE_CASE_DATES[1], "completed"),
        (3, 1, 1, "-5.25", "debit", EDGE_CASE_DATES[2], "failed"),
        (7, 1, 1, "0.00", "debit", EDGE_CASE_DATES[6], "completed"),
        *[(60, 1, None, "4.00", "credit", "2026-01-01", "completed")] * 2,
    ],
}
