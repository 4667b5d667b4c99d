WITH counted (table_name, key_value, column_name, value_count) AS (
    SELECT 'retail_categories', *
    FROM (SELECT category_id AS k, count(DISTINCT [COLUMNS(* EXCLUDE (category_id))]) AS '\0'
          FROM retail_categories GROUP BY k) UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (k))))
    UNION ALL
    SELECT 'retail_customers', *
    FROM (SELECT customer_id AS k, count(DISTINCT [COLUMNS(* EXCLUDE (customer_id))]) AS '\0'
          FROM retail_customers GROUP BY k) UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (k))))
    UNION ALL
    SELECT 'retail_products', *
    FROM (SELECT product_id AS k, count(DISTINCT [COLUMNS(* EXCLUDE (product_id))]) AS '\0'
          FROM retail_products GROUP BY k) UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (k))))
    UNION ALL
    SELECT 'retail_orders', *
    FROM (SELECT order_id AS k, count(DISTINCT [COLUMNS(* EXCLUDE (order_id))]) AS '\0'
          FROM retail_orders GROUP BY k) UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (k))))
    UNION ALL
    SELECT 'retail_order_items', *
    FROM (SELECT order_item_id AS k, count(DISTINCT [COLUMNS(* EXCLUDE (order_item_id))]) AS '\0'
          FROM retail_order_items GROUP BY k) UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (k))))
    UNION ALL
    SELECT 'ledger_accounts', *
    FROM (SELECT account_id AS k, count(DISTINCT [COLUMNS(* EXCLUDE (account_id))]) AS '\0'
          FROM ledger_accounts GROUP BY k) UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (k))))
    UNION ALL
    SELECT 'ledger_merchants', *
    FROM (SELECT merchant_id AS k, count(DISTINCT [COLUMNS(* EXCLUDE (merchant_id))]) AS '\0'
          FROM ledger_merchants GROUP BY k) UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (k))))
    UNION ALL
    SELECT 'ledger_transactions', *
    FROM (SELECT transaction_id AS k, count(DISTINCT [COLUMNS(* EXCLUDE (transaction_id))]) AS '\0'
          FROM ledger_transactions GROUP BY k) UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (k))))
    UNION ALL
    SELECT 'clinic_patients', *
    FROM (SELECT patient_id AS k, count(DISTINCT [COLUMNS(* EXCLUDE (patient_id))]) AS '\0'
          FROM clinic_patients GROUP BY k) UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (k))))
    UNION ALL
    SELECT 'clinic_practitioners', *
    FROM (SELECT practitioner_id AS k, count(DISTINCT [COLUMNS(* EXCLUDE (practitioner_id))]) AS '\0'
          FROM clinic_practitioners GROUP BY k) UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (k))))
    UNION ALL
    SELECT 'clinic_appointments', *
    FROM (SELECT appointment_id AS k, count(DISTINCT [COLUMNS(* EXCLUDE (appointment_id))]) AS '\0'
          FROM clinic_appointments GROUP BY k) UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (k))))
    UNION ALL
    SELECT 'clinic_appointment_events', *
    FROM (SELECT event_id AS k, count(DISTINCT [COLUMNS(* EXCLUDE (event_id))]) AS '\0'
          FROM clinic_appointment_events GROUP BY k) UNPIVOT (n FOR name IN (COLUMNS(* EXCLUDE (k))))
)
SELECT * FROM counted WHERE key_value IS NOT NULL AND value_count > 1
