"""Batch and streaming readers for Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillbook.schema import DELIVERY_SCHEMA, RAW_LINE_SCHEMA
from tillbook.session import clone_session

TABLE_SCHEMAS = {
    "invoice_lines": f"line_id bigint, {RAW_LINE_SCHEMA}, shop_id bigint, received_at timestamp_ntz",
    "ledger_files": f"{DELIVERY_SCHEMA}, csv_text string",
    "legacy_ledger": (
        "num_factura string, producto string, fecha_factura string, "
        "precio_venta double, precio_coste double, unidades_vendidas int, nota string"
    ),
    "line_corrections": (
        "correction_id bigint, line_id bigint, change_kind string, changed_at timestamp_ntz, "
        f"{RAW_LINE_SCHEMA}, shop_id bigint"
    ),
    "product_renames": "rename_id bigint, old_name string, new_name string, decided_on date",
    "product_labels": "label_id bigint, product string, garment_class string, labelled_on date",
    "shops": "shop_id bigint, shop_name string, district string, dashboard_name string",
    "product_segments": (
        "segment_id bigint, segment_name string, parent_id bigint, inverted boolean, products array<string>"
    ),
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_shipdate timestamp_ntz",
    "part": "p_partkey bigint, p_name string, p_retailprice double",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main ledger of raw invoice lines received from the tills."""
    return read_table(spark, data_dir, "invoice_lines")


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream new Parquet files from ``input_dir`` and its subdirectories using the schema for ``table_name``."""
    return (
        create_inbox_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(input_dir)
    )


def create_inbox_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader for new files of any age. By default, Spark skips files modified over a week ago."""
    reader = create_folder_scan_session(spark).readStream.options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def create_folder_scan_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session tuned for scanning directories with many files."""
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        # By default, listing a set of file paths launches one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        # Keep file splits consistent across scans, even if executors are added or removed between them.
        "spark.sql.files.minPartitionNum": spark.conf.get(
            "spark.sql.files.minPartitionNum", None
        )
        or parallelism,
        # Spark's 4 MB default produces one task and one output file per 32 input files, however small they are.
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.openCostInBytes", None
        )
        or "512k",
        # File listings are never reused, and caching them makes Spark estimate the size of every entry.
        "spark.sql.hive.filesourcePartitionFileCacheSize": 0,
    }
    return clone_session(spark, settings)
