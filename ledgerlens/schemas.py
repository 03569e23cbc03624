"""Column lists and Spark schemas of the raw exports and the warehouse tables.

Raw exports are read with every column as nullable text so that no value is
lost to type inference; the warehouse tables carry the typed schema the
reports rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw transaction export, in file order.
RAW_TXN_COLUMNS = (
    "transaction_id", "customer_id", "date", "amount", "currency", "amount_usd",
    "category", "sub_category", "spending_type", "transaction_type",
    "payment_method", "notes", "source_file",
)

RAW_CUSTOMER_COLUMNS = (
    "customer_id", "name", "age", "gender", "marital_status", "city",
    "income_level", "monthly_income_usd", "occupation", "account_type",
    "customer_since",
)

RAW_CATEGORY_COLUMNS = ("category", "sub_category", "spending_type")

# Warehouse fact columns, in warehouse order.
FACT_COLUMNS = (
    "transaction_id", "customer_id", "date", "amount", "currency", "amount_usd",
    "category", "sub_category", "spending_type", "transaction_type",
    "payment_method", "notes", "is_anomaly",
)

CUSTOMER_COLUMNS = RAW_CUSTOMER_COLUMNS
CATEGORY_COLUMNS = ("sub_category", "category", "spending_type")

MONEY = T.DecimalType(15, 2)
INCOME = T.DecimalType(10, 2)
TOTAL = T.DecimalType(38, 2)


def text_schema(columns) -> T.StructType:
    """All-text, nullable schema for a raw export with the given columns."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_TXN_SCHEMA = text_schema(RAW_TXN_COLUMNS)
RAW_CUSTOMER_SCHEMA = text_schema(RAW_CUSTOMER_COLUMNS)
RAW_CATEGORY_SCHEMA = text_schema(RAW_CATEGORY_COLUMNS)

FACT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("amount_usd", MONEY),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("spending_type", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("is_anomaly", T.BooleanType()),
])

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("income_level", T.StringType()),
    T.StructField("monthly_income_usd", INCOME),
    T.StructField("occupation", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("customer_since", T.DateType()),
])

CATEGORY_SCHEMA = T.StructType([
    T.StructField("sub_category", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("spending_type", T.StringType()),
])

# Analysis view: the fact without notes and customer_id, then customer
# attributes (customer_id taken from the customer row), then calendar parts.
VIEW_COLUMNS = (
    "transaction_id", "date", "amount", "currency", "amount_usd", "category",
    "sub_category", "spending_type", "transaction_type", "payment_method",
    "is_anomaly", "city", "occupation", "income_level", "age", "gender",
    "monthly_income_usd", "customer_id", "month", "year", "month_num",
)

# Warehouse DDL with the length limits and the one default of the stored tables.
WAREHOUSE_DDL = {
    "categories": (
        "sub_category VARCHAR(100), category VARCHAR(50), spending_type VARCHAR(20)"
    ),
    "customers": (
        "customer_id VARCHAR(10), name VARCHAR(100), age INT, gender VARCHAR(10), "
        "marital_status VARCHAR(10), city VARCHAR(50), income_level VARCHAR(20), "
        "monthly_income_usd DECIMAL(10,2), occupation VARCHAR(50), "
        "account_type VARCHAR(20), customer_since DATE"
    ),
    "transactions_cleaned": (
        "transaction_id VARCHAR(36), customer_id VARCHAR(10), date DATE, "
        "amount DECIMAL(15,2), currency VARCHAR(20), amount_usd DECIMAL(15,2), "
        "category VARCHAR(50), sub_category VARCHAR(100), spending_type VARCHAR(20), "
        "transaction_type VARCHAR(20), payment_method VARCHAR(50), notes STRING, "
        "is_anomaly BOOLEAN DEFAULT FALSE"
    ),
}

# Load order of the warehouse tables: dimensions before the fact.
LOAD_ORDER = ("categories", "customers", "transactions_cleaned")
