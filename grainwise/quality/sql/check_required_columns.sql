WITH counted (table_name, column_name, null_count) AS (
    SELECT 'retail_categories', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (parent_category_id))) FROM retail_categories)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'retail_customers', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (email))) FROM retail_customers)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'retail_products', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM retail_products)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'retail_orders', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM retail_orders)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'retail_order_items', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM retail_order_items)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'ledger_accounts', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ledger_accounts)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'ledger_merchants', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ledger_merchants)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'ledger_transactions', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (merchant_id))) FROM ledger_transactions)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'clinic_patients', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (birth_year, city, risk_level))) FROM clinic_patients)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'clinic_practitioners', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clinic_practitioners)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'clinic_appointments', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clinic_appointments)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'clinic_appointment_events', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (actor))) FROM clinic_appointment_events)
          ON COLUMNS(*))
)
SELECT * FROM counted
