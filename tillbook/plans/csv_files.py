"""Queries over the CSV ledgers delivered by offline tills."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.csv_fields import MISSING_MARKS
from tillbook.functions.numbers import cast_decimals_to_double
from tillbook.jobs.ledgers import store_quarantine
from tillbook.operators import redeliveries
from tillbook.plans import sql_fragments as sql
from tillbook.schema import LEDGER_COLUMNS, SPANISH_NAMES
from tillbook.sources import csv_folder
from tillbook.sources.tables import read_table
from tillbook.storage.scratch import new_scratch_path, materialize_to_parquet

_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|),'

# Shared CTEs that define ``files``, ``records``, ``accepted``, ``current_files`` and ``current_lines``.
CSV_RELATIONS = rf"""
texts AS (SELECT *, regexp_replace(coalesce(csv_text, ''), '^\x{{feff}}', '') AS content FROM ledger_files),
text_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:{_FIELD})+') THEN list_transform(
                  regexp_extract_all(line || ',', '{_FIELD}', 1),
                  lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM (SELECT delivery_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
          FROM (SELECT delivery_id, regexp_split_to_array(content, '\r?\n') AS lines FROM texts))),
files AS (
    SELECT delivery_id, shop_id, file_name, delivered_at, len(fields) AS width, places,
           CASE WHEN content = '' THEN 'empty_file'
                WHEN [len(found) FOR found IN places] IS DISTINCT FROM [1, 1, 1, 1, 1, 1] THEN 'bad_header'
           END AS reason
    FROM (SELECT *, [[place FOR place IN range(1, len(fields) + 1) IF fields[place] IN names]
                     FOR names IN {[list(names) for names in SPANISH_NAMES.items()]}] AS places
          FROM texts JOIN text_lines USING (delivery_id) WHERE line_no = 1)),
cells AS (
    SELECT delivery_id, shop_id, line_no, line, fields, width,
           [if(fields[found[1]] IN ({", ".join(map(sql.quoted, MISSING_MARKS))}), NULL, fields[found[1]])
            FOR found IN places] AS cell
    FROM files JOIN text_lines USING (delivery_id) WHERE reason IS NULL AND line_no > 1 AND line <> ''),
records AS (
    SELECT delivery_id, shop_id, line_no, line, cell[1] AS invoice_id, cell[2] AS product, cell[3] AS invoice_date,
           try_cast(regexp_extract(cell[4], '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS unit_price,
           try_cast(regexp_extract(cell[5], '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(18, 2)) AS unit_cost,
           try_cast(regexp_extract(cell[6], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS units,
           CASE WHEN fields IS NULL THEN 'bad_quote'
                WHEN len(fields) > width THEN 'too_many_fields'
                WHEN list_count([unit_price, unit_cost, units]) < list_count(cell[4:6]) THEN 'bad_number' END AS reason
    FROM cells),
accepted AS (SELECT * FROM records WHERE reason IS NULL),
current_files AS (
    SELECT shop_id, file_name, delivery_id FROM files WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY shop_id, file_name ORDER BY delivered_at DESC, delivery_id DESC) = 1),
current_lines AS (SELECT *, line_no AS line_id FROM accepted SEMI JOIN current_files USING (delivery_id))"""


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed invoice lines from every delivery, mapping columns by each file's header."""
    lines = csv_folder.read_sales_csv(
        spark, read_table(spark, data_dir, "ledger_files")
    )
    return cast_decimals_to_double(
        lines.select("delivery_id", "line_no", *LEDGER_COLUMNS)
    )


READ_SALES_CSV_SQL = f"""
WITH {CSV_RELATIONS}
SELECT delivery_id, line_no, invoice_id, product, invoice_date,
       unit_price::DOUBLE AS unit_price, unit_cost::DOUBLE AS unit_cost, units
FROM accepted"""


def quarantine_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed files and lines with their rejection reasons, and read them back."""
    records = csv_folder.read_csv_records(
        spark, read_table(spark, data_dir, "ledger_files")
    )
    quarantine = store_quarantine(records, new_scratch_path(spark, "quarantine"))
    return quarantine.select("delivery_id", "line_no", "reason", "raw_line")


QUARANTINE_CSV_REJECTS_SQL = f"""
WITH {CSV_RELATIONS}
SELECT delivery_id, line_no, reason, line AS raw_line FROM records WHERE reason IS NOT NULL
UNION ALL
SELECT delivery_id, 0, reason, NULL FROM files WHERE reason IS NOT NULL"""


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lines added or removed between consecutive deliveries of a shop's file."""
    deliveries = redeliveries.filter_redelivered_files(
        read_table(spark, data_dir, "ledger_files")
    )
    return cast_decimals_to_double(
        redeliveries.redelivery_changes(
            materialize_to_parquet(csv_folder.read_csv_records(spark, deliveries))
        )
    )


REDELIVERY_CHANGES_SQL = f"""
WITH {CSV_RELATIONS}, successions AS (
    SELECT delivery_id,
           lag(delivery_id) OVER (PARTITION BY shop_id, file_name ORDER BY delivered_at, delivery_id) AS previous_id
    FROM files WHERE reason IS NULL QUALIFY previous_id IS NOT NULL)
SELECT successions.*, invoice_id, product, invoice_date,
       unit_price::DOUBLE AS unit_price, unit_cost::DOUBLE AS unit_cost, units,
       count(*) FILTER (accepted.delivery_id = previous_id) AS count_before,
       count(*) FILTER (accepted.delivery_id <> previous_id) AS count_after
FROM successions JOIN accepted ON accepted.delivery_id IN (successions.delivery_id, previous_id)
GROUP BY successions.delivery_id, previous_id, invoice_id, product, invoice_date,
         accepted.unit_price, accepted.unit_cost, units
HAVING count_before <> count_after"""
