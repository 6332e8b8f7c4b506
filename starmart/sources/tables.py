"""Raw delivery tables and staging layouts.

Deliveries arrive with every business field as text plus ``loaded_at``, the
time of the load. They are read with explicit column lists so the scans read
only what a job needs.
"""

from pyspark.sql import DataFrame, SparkSession

ORDER_FIELDS = ("order_id", "customer_id", "first_name", "last_name", "email", "city", "country",
                "signup_date", "segment", "order_date", "status", "discount_pct")
ITEM_FIELDS = ("order_item_id", "order_id", "product_id", "product_name", "category", "quantity",
               "unit_price")
CONTACT_FIELDS = ("age", "job", "marital", "education", "default_credito", "housing", "loan",
                  "contact", "month", "day_of_week", "duration", "campaign", "pdays", "previous",
                  "poutcome", "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m",
                  "nr_employed", "y")
LOADED_AT = "loaded_at"

RAW_ORDERS = "raw_orders"
RAW_ORDER_ITEMS = "raw_order_items"
RAW_CONTACTS = "raw_contacts"
FEED_LINES = "feed_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_ORDERS).select(*ORDER_FIELDS, LOADED_AT)


def raw_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_ORDER_ITEMS).select(*ITEM_FIELDS, LOADED_AT)


def raw_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_CONTACTS).select(*CONTACT_FIELDS, LOADED_AT)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_LINES).select("file_name", "line_no", "line")
