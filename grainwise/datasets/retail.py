"""Retail dataset: customers, orders, order items, products and a category hierarchy."""

from grainwise.datasets.views import build_fanout_view, build_typed_view
from grainwise.model import Control, Dataset, Field, Measure, Repeats, Table, View

CATEGORIES = Table(
    "categories",
    grain="One product category, at any level of the hierarchy.",
    repeats=Repeats.NEVER,
    fields=(
        Field("category_id", "bigint"),
        Field("category_name", "string"),
        Field(
            "parent_category_id",
            "bigint",
            required=False,
            parent="categories",
            comment="Null for a root.",
        ),
    ),
)

CUSTOMERS = Table(
    "customers",
    grain="One customer, who may never have ordered.",
    repeats=Repeats.NEVER,
    fields=(
        Field("customer_id", "bigint"),
        Field("customer_name", "string"),
        Field("email", "string", required=False),
        Field("country", "string", comment="Two-letter code."),
        Field("signup_date", "string", holds="date"),
    ),
)

PRODUCTS = Table(
    "products",
    grain="One product of the catalogue, on sale or not.",
    repeats=Repeats.NEVER,
    fields=(
        Field("product_id", "bigint"),
        Field("product_name", "string"),
        Field("category_id", "bigint", parent="categories"),
        Field(
            "unit_price",
            "decimal(10,2)",
            comment="Today's catalogue price. Never use it for revenue.",
        ),
        Field(
            "is_active",
            "int",
            codes=("0", "1"),
            comment="1 while the product is on sale.",
        ),
    ),
)

ORDERS = Table(
    "orders",
    grain="One order. A join to order_items repeats it for each of its lines.",
    repeats=Repeats.COPIES,
    fields=(
        Field("order_id", "bigint"),
        Field("customer_id", "bigint", parent="customers"),
        Field("order_date", "string", holds="date"),
        Field("status", "string", codes=("paid", "shipped", "cancelled", "pending")),
        Field("channel", "string", codes=("web", "mobile", "store")),
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    grain="One line of an order. An order may name a product on several lines.",
    repeats=Repeats.COPIES,
    fields=(
        Field("order_item_id", "bigint"),
        Field("order_id", "bigint", parent="orders"),
        Field("product_id", "bigint", parent="products"),
        Field("quantity", "int"),
        Field(
            "unit_price",
            "decimal(10,2)",
            comment="The price that was billed. Revenue comes from this one.",
        ),
    ),
)

# Aggregate line items to one row per order before joining to the order header to avoid fan-out.
ORDER_TOTALS = View(
    "order_totals",
    comment="Line count and billed total of each order that has lines, whatever its status.",
    sql="""
        SELECT order_id, customer_id, line_count, order_total
        FROM (
            SELECT order_id, count(*) AS line_count, CAST(sum(quantity * unit_price) AS DECIMAL(38, 2)) AS order_total
            FROM {distinct_order_items}
            GROUP BY order_id
        )
        JOIN {distinct_orders} USING (order_id)""",
)

CUSTOMER_REVENUE = View(
    "customer_revenue",
    comment="Billed revenue of each buying customer. A customer without order lines is absent, not zero.",
    sql="SELECT customer_id, sum(order_total) AS revenue FROM {order_totals} GROUP BY customer_id",
)

RETAIL = Dataset(
    "retail",
    tables=(CATEGORIES, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS),
    views=(
        ORDER_TOTALS,
        CUSTOMER_REVENUE,
        build_typed_view(ORDERS),
        build_fanout_view(ORDERS, ORDER_ITEMS),
    ),
    controls=(
        Control("joined_rows", Measure.JOINED, "order_items", "order_id"),
        Control("revenue", Measure.SUM, "order_items", "quantity * unit_price"),
        Control("customers_without_orders", Measure.CHILDLESS, "orders", "customer_id"),
        Control(
            "products_never_ordered", Measure.CHILDLESS, "order_items", "product_id"
        ),
    ),
)
