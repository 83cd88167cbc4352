"""The input tables and their declared schemas.

A data directory stores each table as ``<name>.parquet``, either one file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidetable.filesystem import find_missing_parquet_columns, exists, join_path
from tidetable.operators.columns import nan_to_null

ID = LongType()
INT = IntegerType()
NUMBER = DoubleType()
TEXT, TIME = StringType(), TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Product and postal codes are strings to preserve leading zeros.
SCHEMAS = {
    "store_sales": schema_of(
        sale_id=ID, item=ID, store=ID, sale_date=TEXT, sale_amount=NUMBER
    ),
    "store_items": schema_of(
        item_id=ID,
        item_upc14=TEXT,
        item_upc12=TEXT,
        item_brand=TEXT,
        item_name=TEXT,
        item_price=NUMBER,
    ),
    "stores": schema_of(
        store_id=ID,
        store_address=TEXT,
        store_zipcode=TEXT,
        store_city=TEXT,
        store_state=TEXT,
    ),
    "api_responses": schema_of(
        response_id=ID,
        feed_id=ID,
        resource_name=TEXT,
        page_no=INT,
        url_path=TEXT,
        fetched_at=TIME,
        http_status=INT,
        body=TEXT,
    ),
    "csv_files": schema_of(file_name=TEXT, folder=TEXT, file_text=TEXT),
    "temperatures": schema_of(station_id=ID, read_at=TIME, temperature=NUMBER),
    "daily_weather": schema_of(
        station_id=ID, obs_date=TIME, precipitation=NUMBER, wind=NUMBER, weather=TEXT
    ),
    "daily_energy": schema_of(
        area_id=ID, date_text=TEXT, consumption=NUMBER, wind=NUMBER, solar=NUMBER
    ),
    "properties_2017": schema_of(
        parcelid=ID,
        id=ID,
        latitude=NUMBER,
        longitude=NUMBER,
        fips=NUMBER,
        bedroomcnt=NUMBER,
        bathroomcnt=NUMBER,
        roomcnt=NUMBER,
        unitcnt=NUMBER,
        yearbuilt=NUMBER,
        calculatedfinishedsquarefeet=NUMBER,
        lotsizesquarefeet=NUMBER,
        taxvaluedollarcnt=NUMBER,
        structuretaxvaluedollarcnt=NUMBER,
        landtaxvaluedollarcnt=NUMBER,
        buildingqualitytypeid=NUMBER,
        regionidzip=NUMBER,
        regionidcity=NUMBER,
        regionidcounty=NUMBER,
        assessmentyear=NUMBER,
        calculatedbathnbr=NUMBER,
        finishedsquarefeet12=NUMBER,
        fullbathcnt=NUMBER,
        censustractandblock=NUMBER,
        propertycountylandusecode=TEXT,
        propertyzoningdesc=TEXT,
        airconditioningtypeid=NUMBER,
        architecturalstyletypeid=NUMBER,
        buildingclasstypeid=NUMBER,
        heatingorsystemtypeid=NUMBER,
        propertylandusetypeid=NUMBER,
        storytypeid=NUMBER,
        typeconstructiontypeid=NUMBER,
    ),
    "predictions_2017": schema_of(parcelid=ID, logerror=NUMBER, transactiondate=TEXT),
    "property_lookups": schema_of(lookup_name=TEXT, type_code=ID, type_desc=TEXT),
    "valuations": schema_of(
        valuation_id=ID, parcelid=ID, model_name=TEXT, actual=NUMBER, predicted=NUMBER
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return join_path(data_dir, f"{name}.parquet")


def measure_columns(name: str) -> list[str]:
    """Return the names of the table's floating-point columns."""
    return [field.name for field in SCHEMAS[name] if field.dataType == NUMBER]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, preserving NaN for operators that already handle it.

    Raise ``ValueError`` if a declared column is missing, since Spark would read it as null.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    files = df._jdf.inputFiles()
    # A directory with no files yet is treated as an empty table.
    if len(files) and (
        missing_cols := find_missing_parquet_columns(spark, files[0], df.columns)
    ):
        raise ValueError(f"{name} lacks the columns {missing_cols}.")
    return df


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, converting NaN to null."""
    return nan_to_null(read_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema, converting NaN to null."""
    if exists(spark, table_path(data_dir, name)):
        # Validate the columns of the existing data.
        read_table(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming source treats a plain path as a directory; a glob also matches a single file.
    return nan_to_null(reader.parquet(join_path(data_dir, f"{{{name}.parquet}}")))
