"""DuckDB building blocks for the SQL statements that stand beside the queries."""

from tillbook.functions.text import ascii_forms

_ISO_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-ddTHH:mm:ss")
_STRPTIME_FIELDS = {
    "yyyy": "%Y",
    "mm": "%M",
    "MM": "%m",
    "dd": "%d",
    "HH": "%H",
    "ss": "%S",
}


def quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def normalize_name(name: str) -> str:
    """The folded form of a name, looked up character by character."""
    characters = quoted("".join(ascii_forms()))
    forms = quoted("·".join(ascii_forms().values()))
    to_ascii = f"lambda c: if(unicode(c) < 128, c, string_split({forms}, '·')[instr({characters}, c)])"
    plain = f"coalesce(array_to_string(list_transform(string_split({name}, ''), {to_ascii}), ''), {name}[:0])"
    return rf"regexp_replace(lower({plain}), '^[\x09-\x0d\x1c-\x20]+|[\x09-\x0d\x1c-\x20]+$', '', 'g')"


def parse_date(text: str, date_format: str) -> str:
    """The text as a timestamp, if printing that in the same format gives the text back."""
    for field, code in _STRPTIME_FIELDS.items():
        date_format = date_format.replace(field, code)
    parsed = f"try_strptime({text}, '{date_format}')"
    fits = f"strftime({parsed}, '{date_format}') = {text} AND year({parsed}) BETWEEN 1 AND 9999"
    return f"CASE WHEN {fits} THEN {parsed} END"


def parse_any_date(text: str, formats: tuple[str, ...]) -> str:
    return f"coalesce({', '.join(parse_date(text, date_format) for date_format in formats)})"


def round_to_cents(number: str) -> str:
    """A double rounded to cents from its shortest decimal form."""
    return f"try_cast(round(try_cast({number}::VARCHAR AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2))"


def cleaned_lines_subquery(
    source: str, date_formats: tuple[str, ...] = _ISO_FORMATS
) -> str:
    """A subquery with the cleaned lines of ``source``, their raw values and their calendar keys."""
    return f"""(
        SELECT *, unit_price * units AS line_total, (unit_price - unit_cost) * units AS line_profit,
               invoice_date::DATE AS sale_day,
               date_trunc('week', invoice_date)::DATE AS week_start,
               date_trunc('month', invoice_date)::DATE AS month_start
        FROM (
            SELECT raw.* REPLACE (
                       names.product AS product, {parse_any_date("raw.invoice_date", date_formats)} AS invoice_date,
                       abs(raw.unit_price)::DECIMAL(19, 2) AS unit_price, abs(raw.units) AS units),
                   raw.product AS raw_product, raw.invoice_date AS raw_date,
                   raw.unit_price AS raw_price, raw.units AS raw_units,
                   coalesce(raw.unit_price < 0 OR raw.units < 0, false) AS negative
            FROM {source} AS raw
            LEFT JOIN (
                SELECT typed, {normalize_name("typed")} AS product FROM (SELECT DISTINCT product AS typed FROM {source})
            ) AS names ON raw.product = names.typed))"""


def rounded_growth(sales: str, previous: str) -> str:
    return f"""CASE WHEN {previous} IS NULL OR {sales} = {previous} THEN 0
                    WHEN {previous} = 0 THEN 'infinity'::DOUBLE
                    ELSE round_even(100 * ({sales} - {previous}) / {previous} * 100, 0) / 100 END"""


UNITS = "coalesce(sum(units), 0)::BIGINT"
SALES = "coalesce(sum(line_total), 0)"
PROFIT = "coalesce(sum(line_profit), 0)"

LINES_CTE = f"lines AS {cleaned_lines_subquery('invoice_lines')}"

PRODUCTS_CTE = f"""products AS (
    SELECT product, count(*) AS line_count, min(line_id) AS first_line_id,
           {UNITS} AS units, {SALES} AS net_sales, {PROFIT} AS profit,
           coalesce(sum(unit_cost), 0)::DOUBLE / count(*) AS avg_cost,
           coalesce(sum(unit_price), 0)::DOUBLE / count(*) AS avg_price,
           trunc((avg_price - avg_cost) / nullif(avg_price, 0) * 100)::BIGINT AS margin_pct
    FROM lines GROUP BY product)"""

CLOTHING_LINES_CTE = """clothing_lines AS (
    SELECT 'upper' AS segment, * FROM lines WHERE product NOT IN ('pantalon', 'falda')
    UNION ALL
    SELECT 'lower', * FROM lines WHERE product IN ('pantalon', 'falda', 'vestido'))"""
