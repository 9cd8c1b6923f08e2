"""Typed readers for the tables a folder holds.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Every reader declares its schema, so scans never infer types and Catalyst
prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.schemas import ORDER_LINES, TABLE_SCHEMAS
from cartwheel.sources.csv_records import read_csv_records

#: Type through which whole numbers are read from text; it holds any 64-bit one.
WHOLE = "decimal(38,10)"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files as they arrive in ``path``: all new ones at once, or at most ``max_files``."""
    reader = spark.readStream.schema(schema)
    return (reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)).parquet(path)


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a table folder with its declared schema."""
    return read_table(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "order_lines")


def order_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "order_export")


def segment_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Saved segmentation; copies of a (store, user_id) row are collapsed."""
    return read_named(spark, folder, "segment_assignments").dropDuplicates(["store", "user_id"])


def segment_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Saved scalers and centres; copies of a (store, run_date, feature) row are collapsed."""
    return read_named(spark, folder, "segment_runs").dropDuplicates(["store", "run_date", "feature"])


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription ledger; copies of a (store, user_id) row are collapsed."""
    return read_named(spark, folder, "ledger").dropDuplicates(["store", "user_id"])


def proposals(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "proposals")


def plan_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "plan_responses")


def send_slots(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "send_slots")


#: Columns of a shop's raw export, by the names its CSV header gives them.
EXPORT_NAMES = {
    "OrderId": "order_id",
    "Date": "order_date",
    "Name": "name",
    "Surname": "surname",
    "Phone Number": "phone_number",
    "Adress": "adress",
    "Promo": "promo",
    "Taste": "taste",
    "Amount": "amount",
    "Price": "price",
}


def read_raw_csv(spark: SparkSession, path: str, store: str, sep: str = ";") -> DataFrame:
    """Read a shop's raw ``;``-separated CSV export as text.

    The export has a header row with the shop's own column names. Every field
    is read as text (decimal commas and unpadded dates are parsed later), and
    ``line_no`` is the record's place in the file. Nothing is written, so the
    personal fields stay in memory.
    """
    records = read_csv_records(spark, path, sep)
    fields = [F.col(f"`{name}`").alias(column) for name, column in EXPORT_NAMES.items()]
    return records.select(F.col("record_no").alias("line_no"), F.lit(store).alias("store"), *fields)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV table with a header (``"``-escaped fields) as the declared schema.

    Columns are matched by name; numbers written as floats (``80.0``) still
    land in integer columns. They are read as decimals, which keep every digit."""
    text = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            c = c.cast(WHOLE).cast(f.dataType)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return text.select(*cols)


def read_order_lines_csv(spark: SparkSession, path: str, store: str, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Read processed order lines written by a shop as CSV.

    Prices use a decimal comma and times are day-first (``d/M/yyyy H:m:s``),
    so both are read as text and parsed with the same rules as the raw
    export. ``line_seq`` is the record's place in the file.

    Returns the lines, and those that do not parse: (line_no, store, reason, and
    the raw text of each field), where the reason is the first field that fails."""
    from cartwheel.operators.ingest import check_export, type_fields

    columns = {"OrderId": "order_id", "Date": "order_date", "UserId": "user_id", "ProductId": "product_id"}
    columns |= {"Taste": "taste", "Amount": "amount", "Price": "price"}
    texts = read_csv_records(spark, path, sep).select(
        F.col("record_no").alias("line_no"), F.lit(store).alias("store"), *[F.col(f"`{n}`").alias(c) for n, c in columns.items()]
    )

    def whole(name: str) -> Column:
        return F.col(name).try_cast(WHOLE).try_cast("bigint")

    reason = F.col("reason")
    for name in ("user_id", "product_id"):
        reason = F.coalesce(reason, F.when(whole(name).isNull(), F.lit(name)))
    checked = check_export(texts).withColumn("reason", reason)
    good = type_fields(checked.filter("reason IS NULL")).withColumns({c: whole(c) for c in ("user_id", "product_id")})
    raw = [F.col(c).alias(f"raw_{c}") for c in columns.values()]
    rejected = checked.filter("reason IS NOT NULL").select("line_no", "store", "reason", *raw)
    return good.withColumnRenamed("line_no", "line_seq").select(*ORDER_LINES.fieldNames()), rejected
