"""Credit tables as CSV exports: typed reads with explicit schemas, and headered writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.tables import CREDIT_CSV_FILES, CREDIT_TABLES, nan_as_null, schema_of


def read_csv(spark: SparkSession, path: str, schema=None, na_values=()) -> DataFrame:
    """Headered UTF-8 CSV; an empty field is NULL, doubled quotes escape a quote.

    With a schema the types are fixed (no inference); ``na_values`` lists extra
    tokens that mean "missing" (pandas-style exports write NaN as ``nan``).
    """
    reader = spark.read.option("header", True).option("escape", '"').option("encoding", "UTF-8")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = nan_as_null(reader.csv(path))
    if na_values:
        df = df.select(*[F.when(F.col(c).cast("string").isin(list(na_values)), F.lit(None)).otherwise(F.col(c))
                         .cast(df.schema[c].dataType).alias(c) for c in df.columns])
    return df


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Headered CSV without an index; NULL (and NaN, turned NULL first) as an empty field."""
    nan_as_null(df).write.mode(mode).option("header", True).option("escape", '"')\
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def read_credit_csvs(spark: SparkSession, folder: str, names=CREDIT_TABLES) -> dict[str, DataFrame]:
    """The credit tables from their export file names in one folder, each with its own schema."""
    return {n: read_csv(spark, f"{folder.rstrip('/')}/{CREDIT_CSV_FILES[n]}", schema_of(n)) for n in names}


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: the loaded type, the row count and the non-missing values."""
    out = None
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
        items = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                          F.lit(f.dataType.simpleString()).alias("data_type"),
                          F.col("_rows").cast("bigint").alias("rows"), F.col(f"_nn{i}").cast("bigint").alias("non_null"))
                 for i, f in enumerate(df.schema.fields)]
        part = agg.select(F.explode(F.array(*items)).alias("r")).select("r.*")
        out = part if out is None else out.unionByName(part)
    return out
