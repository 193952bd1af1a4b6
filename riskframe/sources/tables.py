"""The seven credit tables: names, schemas, and a NaN-safe Parquet reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from riskframe.functions.expressions import is_floating, nan_to_null

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# Fixed column types of the seven credit tables (Spark DDL, in file column order).
CREDIT_SCHEMAS = {
    "application": (
        "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, "
        "FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN int, AMT_INCOME_TOTAL double, "
        "AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, "
        "NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, "
        "NAME_HOUSING_TYPE string, DAYS_BIRTH double, DAYS_EMPLOYED double, DAYS_REGISTRATION double, "
        "DAYS_ID_PUBLISH double, OWN_CAR_AGE double, OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, "
        "REGION_RATING_CLIENT int, ORGANIZATION_TYPE string, EXT_SOURCE_1 double, EXT_SOURCE_2 double, "
        "EXT_SOURCE_3 double, DAYS_LAST_PHONE_CHANGE double, FLAG_DOCUMENT_3 int, FLAG_DOCUMENT_12 int, "
        "AMT_REQ_CREDIT_BUREAU_YEAR double"
    ),
    "bureau": (
        "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
        "DAYS_CREDIT double, CREDIT_DAY_OVERDUE int, DAYS_CREDIT_ENDDATE double, DAYS_ENDDATE_FACT double, "
        "AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG double, AMT_CREDIT_SUM double, "
        "AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, AMT_CREDIT_SUM_OVERDUE double, "
        "CREDIT_TYPE string, DAYS_CREDIT_UPDATE double, AMT_ANNUITY double"
    ),
    "bureau_balance": "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string",
    "previous_application": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, NAME_CONTRACT_STATUS string, "
        "DAYS_DECISION double, CHANNEL_TYPE string, NAME_CLIENT_TYPE string, NAME_CASH_LOAN_PURPOSE string, "
        "CNT_PAYMENT double, DAYS_FIRST_DRAWING double, DAYS_FIRST_DUE double, "
        "DAYS_LAST_DUE_1ST_VERSION double, DAYS_LAST_DUE double, DAYS_TERMINATION double, "
        "NFLAG_INSURED_ON_APPROVAL double"
    ),
    "credit_card_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL int, AMT_DRAWINGS_ATM_CURRENT double, AMT_DRAWINGS_CURRENT double, "
        "AMT_PAYMENT_CURRENT double, AMT_TOTAL_RECEIVABLE double, CNT_DRAWINGS_ATM_CURRENT double, "
        "CNT_DRAWINGS_CURRENT int, CNT_INSTALMENT_MATURE_CUM double, NAME_CONTRACT_STATUS string, "
        "SK_DPD int, SK_DPD_DEF int"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int"
    ),
    "installment_payments": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, "
        "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
}

CREDIT_TABLES = tuple(CREDIT_SCHEMAS)

# File names of the CSV exports of the credit tables.
CREDIT_CSV_FILES = {
    "application": "application_train.csv",
    "bureau": "bureau.csv",
    "bureau_balance": "bureau_balance.csv",
    "previous_application": "previous_application.csv",
    "credit_card_balance": "credit_card_balance.csv",
    "pos_cash_balance": "POS_CASH_balance.csv",
    "installment_payments": "installments_payments.csv",
}

HISTORY_TABLES = ("bureau", "previous_application", "credit_card_balance", "pos_cash_balance",
                  "installment_payments")


_TYPES = {"bigint": LongType, "int": IntegerType, "double": DoubleType, "string": StringType}


def schema_columns(name: str) -> list[tuple[str, str]]:
    """(column, type name) pairs of a credit table, in file order."""
    return [tuple(part.strip().split(" ", 1)) for part in CREDIT_SCHEMAS[name].split(",")]


def schema_of(name: str) -> StructType:
    return StructType([StructField(c, _TYPES[t](), True) for c, t in schema_columns(name)])


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating column, keeping column order and types."""
    floating = {f.name for f in df.schema.fields if is_floating(f.dataType)}
    if not floating:
        return df
    return df.select(*[nan_to_null(c).alias(c) if c in floating else F.col(c) for c in df.columns])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, with NaN read as NULL."""
    return nan_as_null(spark.read.parquet(table_path(data_dir, name)))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table exactly as stored (NaN kept), for jobs that count NaN themselves."""
    return spark.read.parquet(table_path(data_dir, name))


def load_credit_tables(spark: SparkSession, data_dir: str, names=CREDIT_TABLES) -> dict[str, DataFrame]:
    """Lazy scans of the named credit tables, keyed by table name."""
    return {n: read_table(spark, data_dir, n) for n in names}


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def text_columns(df: DataFrame, exclude=()) -> list[str]:
    from pyspark.sql.types import StringType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]
