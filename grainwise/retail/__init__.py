"""Jobs for the retail dataset: revenue, products, customers and the category hierarchy."""

from grainwise.retail.categories import (
    categories_with_parent,
    category_paths,
    category_rollup_revenue,
)
from grainwise.retail.customers import (
    customer_directory,
    customers_typed,
    customers_without_orders,
)
from grainwise.retail.extracts import extract_orders, look_up_children
from grainwise.retail.loading import (
    archive_retail,
    check_retail_totals,
    load_retail,
    rejected_retail_rows,
)
from grainwise.retail.markets import (
    order_total_quantiles,
    orders_by_status_and_channel,
    revenue_by_market,
    revenue_by_period,
    signup_cohort_revenue,
)
from grainwise.retail.orders import (
    check_natural_key,
    merge_order_lines,
    order_fanout,
    orders_typed,
    wide_order_lines,
)
from grainwise.retail.products import (
    active_products,
    average_billed_price,
    catalogue_revenue_error,
    price_variance,
    product_sales,
    products_bought_together,
    products_never_ordered,
    top_products_per_category,
)
from grainwise.retail.revenue import (
    above_average_customers,
    customer_revenue,
    line_amounts,
    order_shares,
    order_totals,
    revenue_of_every_customer,
    revenue_ranking_page,
    revenue_reconciliation,
    total_revenue,
)

__all__ = [
    "above_average_customers",
    "active_products",
    "archive_retail",
    "average_billed_price",
    "catalogue_revenue_error",
    "categories_with_parent",
    "category_paths",
    "category_rollup_revenue",
    "check_natural_key",
    "check_retail_totals",
    "customer_directory",
    "customer_revenue",
    "customers_typed",
    "customers_without_orders",
    "extract_orders",
    "line_amounts",
    "load_retail",
    "look_up_children",
    "merge_order_lines",
    "order_fanout",
    "order_shares",
    "order_total_quantiles",
    "order_totals",
    "orders_by_status_and_channel",
    "orders_typed",
    "price_variance",
    "product_sales",
    "products_bought_together",
    "products_never_ordered",
    "rejected_retail_rows",
    "revenue_by_market",
    "revenue_by_period",
    "revenue_of_every_customer",
    "revenue_ranking_page",
    "revenue_reconciliation",
    "signup_cohort_revenue",
    "top_products_per_category",
    "total_revenue",
    "wide_order_lines",
]
