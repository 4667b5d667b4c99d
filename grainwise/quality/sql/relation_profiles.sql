-- The extra (NULL, 0) parent keeps a relation between empty tables in the result.
WITH per_key (table_name, column_name, parent_key, parents, children) AS (
    SELECT 'retail_categories', 'parent_category_id', p.id, p.n, c.n
    FROM (SELECT category_id AS id, count(*) AS n FROM retail_categories GROUP BY id UNION ALL SELECT NULL, 0) p
    FULL JOIN (SELECT parent_category_id AS id, count(*) AS n FROM retail_categories GROUP BY id) c ON p.id = c.id
    UNION ALL
    SELECT 'retail_products', 'category_id', p.id, p.n, c.n
    FROM (SELECT category_id AS id, count(*) AS n FROM retail_categories GROUP BY id UNION ALL SELECT NULL, 0) p
    FULL JOIN (SELECT category_id AS id, count(*) AS n FROM retail_products GROUP BY id) c ON p.id = c.id
    UNION ALL
    SELECT 'retail_orders', 'customer_id', p.id, p.n, c.n
    FROM (SELECT customer_id AS id, count(*) AS n FROM retail_customers GROUP BY id UNION ALL SELECT NULL, 0) p
    FULL JOIN (SELECT customer_id AS id, count(*) AS n FROM retail_orders GROUP BY id) c ON p.id = c.id
    UNION ALL
    SELECT 'retail_order_items', 'order_id', p.id, p.n, c.n
    FROM (SELECT order_id AS id, count(*) AS n FROM retail_orders GROUP BY id UNION ALL SELECT NULL, 0) p
    FULL JOIN (SELECT order_id AS id, count(*) AS n FROM retail_order_items GROUP BY id) c ON p.id = c.id
    UNION ALL
    SELECT 'retail_order_items', 'product_id', p.id, p.n, c.n
    FROM (SELECT product_id AS id, count(*) AS n FROM retail_products GROUP BY id UNION ALL SELECT NULL, 0) p
    FULL JOIN (SELECT product_id AS id, count(*) AS n FROM retail_order_items GROUP BY id) c ON p.id = c.id
    UNION ALL
    SELECT 'ledger_transactions', 'account_id', p.id, p.n, c.n
    FROM (SELECT account_id AS id, count(*) AS n FROM ledger_accounts GROUP BY id UNION ALL SELECT NULL, 0) p
    FULL JOIN (SELECT account_id AS id, count(*) AS n FROM ledger_transactions GROUP BY id) c ON p.id = c.id
    UNION ALL
    SELECT 'ledger_transactions', 'merchant_id', p.id, p.n, c.n
    FROM (SELECT merchant_id AS id, count(*) AS n FROM ledger_merchants GROUP BY id UNION ALL SELECT NULL, 0) p
    FULL JOIN (SELECT merchant_id AS id, count(*) AS n FROM ledger_transactions GROUP BY id) c ON p.id = c.id
    UNION ALL
    SELECT 'clinic_appointments', 'patient_id', p.id, p.n, c.n
    FROM (SELECT patient_id AS id, count(*) AS n FROM clinic_patients GROUP BY id UNION ALL SELECT NULL, 0) p
    FULL JOIN (SELECT patient_id AS id, count(*) AS n FROM clinic_appointments GROUP BY id) c ON p.id = c.id
    UNION ALL
    SELECT 'clinic_appointments', 'practitioner_id', p.id, p.n, c.n
    FROM (SELECT practitioner_id AS id, count(*) AS n FROM clinic_practitioners GROUP BY id UNION ALL SELECT NULL, 0) p
    FULL JOIN (SELECT practitioner_id AS id, count(*) AS n FROM clinic_appointments GROUP BY id) c ON p.id = c.id
    UNION ALL
    SELECT 'clinic_appointment_events', 'appointment_id', p.id, p.n, c.n
    FROM (SELECT appointment_id AS id, count(*) AS n FROM clinic_appointments GROUP BY id UNION ALL SELECT NULL, 0) p
    FULL JOIN (SELECT appointment_id AS id, count(*) AS n FROM clinic_appointment_events GROUP BY id) c ON p.id = c.id
)
SELECT table_name, column_name, sum(parents)::BIGINT AS parent_rows, coalesce(sum(children), 0)::BIGINT AS child_rows,
       coalesce(sum(parents * children), 0)::BIGINT AS joined_rows,
       coalesce(sum(children) FILTER (WHERE parents IS NULL), 0)::BIGINT AS unmatched_children,
       count(parent_key) FILTER (WHERE children IS NULL) AS childless_parents,
       coalesce(max(children) FILTER (WHERE parents IS NOT NULL), 0) AS max_children
FROM per_key
GROUP BY table_name, column_name
