WITH sales AS (
    SELECT product_id, sum(quantity)::BIGINT AS units, sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
    FROM (SELECT DISTINCT * FROM retail_order_items)
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY product_id
)
SELECT *, (sign(revenue) * sign(units)
           * (((200 * abs(revenue))::HUGEINT + abs(units)) // nullif(2 * abs(units), 0)))::DECIMAL(35, 0)
          * 0.01 AS average_price
FROM sales
