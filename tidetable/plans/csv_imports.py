"""Jobs that parse cached and downloaded CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, month, year
from pyspark.sql.types import StructType

from tidetable.functions.dates import day_name, parse_common_formats
from tidetable.scratch import materialize
from tidetable.sources.catalog import NUMBER, SCHEMAS, TEXT, load_table, schema_of
from tidetable.sources.csv_text import parse_csv_records, infer_schemas
from tidetable.sources.output import JobOutput

RETAIL_CSV_SCHEMA = StructType(
    [*SCHEMAS["store_sales"], *SCHEMAS["store_items"], *SCHEMAS["stores"]]
)
ENERGY_CSV_SCHEMA = schema_of(Date=TEXT, consumption=NUMBER, wind=NUMBER, solar=NUMBER)
COFFEE_CSV_SCHEMA = schema_of(date=TEXT, amount=NUMBER)


def _load_csv_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    files = load_table(spark, data_dir, "csv_files").filter(
        col("file_name").endswith(".csv")
    )
    return files.filter(col("folder") == folder) if folder else files


def load_cached_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the cached sales files into one typed table, dropping their index columns.

    Saves records with a wrong field count or an unparseable number to ``malformed_records``.
    """
    files = _load_csv_files(spark, data_dir, "retail").filter(
        col("file_name").startswith("sales_")
    )
    sales = materialize(parse_csv_records(files, SCHEMAS["store_sales"], audit=True))
    malformed = sales.filter("defect IS NOT NULL").select("file_name", "defect.*")
    JobOutput(spark, output_dir).save(malformed_records=malformed)
    return sales.drop("defect")


def stack_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the retail files by column name into one table with their combined schema.

    Saves the CSV table ``stacked`` outside the input location, so a rerun never ingests it.
    """
    combined = materialize(
        parse_csv_records(_load_csv_files(spark, data_dir, "retail"), RETAIL_CSV_SCHEMA)
    )
    JobOutput(spark, output_dir).export("stacked", combined)
    return combined


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column names, types and non-empty field counts from all records."""
    return infer_schemas(_load_csv_files(spark, data_dir))


def acquire_energy_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the downloaded energy files into one typed table and save the CSV table ``energy``."""
    records = parse_csv_records(
        _load_csv_files(spark, data_dir, "energy"), ENERGY_CSV_SCHEMA
    )
    energy = materialize(records.withColumnRenamed("Date", "date_text"))
    JobOutput(spark, output_dir).export("energy", energy)
    return energy


def coffee_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the coffee consumption files, parse their dates and add calendar columns.

    Saves the reports ``unreadable_dates`` and ``date_range``.
    """
    records = parse_csv_records(
        _load_csv_files(spark, data_dir, "coffee"), COFFEE_CSV_SCHEMA
    )
    parsed = materialize(
        records.withColumn("coffee_date", parse_common_formats("date").cast("date"))
    )
    JobOutput(spark, output_dir).save(
        unreadable_dates=parsed.filter("coffee_date IS NULL").drop("coffee_date"),
        date_range=parsed.selectExpr(
            "min(coffee_date) AS earliest", "max(coffee_date) AS latest"
        ),
    )
    return parsed.select(
        "file_name",
        "coffee_date",
        "amount",
        year("coffee_date").alias("year"),
        month("coffee_date").alias("month"),
        dayofmonth("coffee_date").alias("day"),
        day_name("coffee_date").alias("weekday"),
    )
