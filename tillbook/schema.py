"""Standard sales ledger schemas and source column aliases."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

LEDGER_COLUMNS = (
    "invoice_id",
    "product",
    "invoice_date",
    "unit_price",
    "unit_cost",
    "units",
)

# Column names used by Spanish-language tills and the legacy ledger system.
SPANISH_NAMES = {
    "invoice_id": "num_factura",
    "product": "producto",
    "invoice_date": "fecha_factura",
    "unit_price": "precio_venta",
    "unit_cost": "precio_coste",
    "units": "unidades_vendidas",
}

# Monetary columns use decimals so that sums are exact regardless of partitioning.
RAW_LINE_SCHEMA = (
    "invoice_id string, product string, invoice_date string, "
    "unit_price decimal(18,2), unit_cost decimal(18,2), units bigint"
)

CLEAN_LINE_SCHEMA = (
    "invoice_id string, product string, invoice_date timestamp_ntz, "
    "unit_price decimal(18,2), unit_cost decimal(18,2), units bigint, "
    "line_total decimal(38,2), unit_profit decimal(19,2), line_profit decimal(38,2)"
)

DELIVERY_COLUMNS = ("delivery_id", "shop_id", "file_name", "delivered_at")
DELIVERY_SCHEMA = (
    "delivery_id bigint, shop_id bigint, file_name string, delivered_at timestamp_ntz"
)
REJECT_SCHEMA = f"{DELIVERY_SCHEMA}, line_no bigint, reason string, raw_line string"


def sql_name(column: str) -> str:
    """Quote a column name as a Spark SQL identifier so that dots, spaces and backticks are treated literally."""
    return f"`{column.replace('`', '``')}`"


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema``, in order, and cast each to its declared type."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *(
            f"cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        )
    )
