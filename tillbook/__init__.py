"""Sales analytics for invoice ledgers of any size, on Spark.

The top-level API covers the standard ledger-to-dashboard pipeline. Audits, models, incremental jobs
and streaming jobs are in the subpackages.
"""

from tillbook.operators.cleaning import (
    add_line_profit,
    add_line_total,
    clean_sales,
    fix_negatives,
    normalize_product,
    parse_invoice_date,
)
from tillbook.operators.dashboard import Dashboard, chart_series, dashboard_feed
from tillbook.operators.reports import (
    average_invoice_value,
    average_sale,
    margin_by_product,
    net_sales_by_product,
    product_catalog,
    product_price_stats,
    profit_by_product,
    sales_by_weekday,
    units_ranking,
    weekly_growth,
    weekly_sales,
)
from tillbook.operators.totals import spelling_totals
from tillbook.session import build_session
from tillbook.sources.binding import bind_sales

__all__ = [
    "Dashboard",
    "add_line_profit",
    "add_line_total",
    "average_invoice_value",
    "average_sale",
    "bind_sales",
    "build_session",
    "chart_series",
    "clean_sales",
    "dashboard_feed",
    "fix_negatives",
    "margin_by_product",
    "net_sales_by_product",
    "normalize_product",
    "parse_invoice_date",
    "product_catalog",
    "product_price_stats",
    "profit_by_product",
    "sales_by_weekday",
    "spelling_totals",
    "units_ranking",
    "weekly_growth",
    "weekly_sales",
]
