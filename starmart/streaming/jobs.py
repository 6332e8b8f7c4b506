"""Streaming jobs: latest clean orders, monthly revenue, conversion per channel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ..functions.numeric import half_up_ratio
from ..plans import campaign, sales
from ..plans.live_revenue import MonthlyRevenueState
from ..plans.merge import LatestRowStore
from ..sources import tables
from ..sources.store import write_table

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _text_schema(fields) -> StructType:
    return StructType([StructField(f, StringType(), True) for f in fields]
                      + [StructField(tables.LOADED_AT, TimestampType(), True)])


def read_stream(spark: SparkSession, tables_dir: str, name: str, fields, files_per_batch: int | None = 1) -> DataFrame:
    """Rows of the table ``name`` in ``tables_dir`` as a stream: a folder of part files, or
    files named after the table. Without ``files_per_batch``, a batch takes all files that are new."""
    reader = spark.readStream.schema(_text_schema(fields))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def orders_latest(stream: DataFrame, base: str) -> DataFrame:
    """Keep the clean order table current from a stream of raw order rows.

    Per trimmed order_id the stored winner is the row with the latest
    loaded_at (ties by raw fields); an older row never replaces a newer one.
    Returns the clean table after the stream has been processed.
    """
    spark = stream.sparkSession
    store = LatestRowStore(spark, f"{base}/store", "order_id", tables.ORDER_FIELDS, sales.clean_orders)
    _run(stream, lambda batch, batch_id: store.apply(batch, version=batch_id + 1), f"{base}/_checkpoint")
    return store.current()


def monthly_revenue_live(orders: DataFrame, lines: DataFrame, base: str) -> DataFrame:
    """Keep valid monthly net revenue current as order and line rows stream in.

    Both streams are unioned into one, so a single writer applies each batch
    (see ``plans.live_revenue``): a later copy of an order that changes its
    status or discount moves revenue between months, late lines count when they
    come, and each batch only touches the orders it can affect.
    """
    spark = orders.sparkSession
    state = MonthlyRevenueState(spark, base)
    order_struct = StructType([StructField(f, StringType(), True) for f in tables.ORDER_FIELDS])
    item_struct = StructType([StructField(f, StringType(), True) for f in tables.ITEM_FIELDS])
    o = orders.select(F.lit("order").alias("kind"), F.struct(*tables.ORDER_FIELDS).alias("o"),
                      F.lit(None).cast(item_struct).alias("i"), tables.LOADED_AT)
    i = lines.select(F.lit("line").alias("kind"), F.lit(None).cast(order_struct).alias("o"),
                     F.struct(*tables.ITEM_FIELDS).alias("i"), tables.LOADED_AT)

    def apply(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch.where(F.col("kind") == "order").select("o.*", tables.LOADED_AT),
                    batch.where(F.col("kind") == "line").select("i.*", tables.LOADED_AT), batch_id + 1)

    _run(o.unionByName(i), apply, f"{base}/_checkpoint")
    return state.monthly_revenue()


def _digest(fields) -> Column:
    """SHA-256 of text fields, each with its length in front, so only equal rows share it."""
    parts = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), F.col(f)), F.lit("-")) for f in fields]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def conversion_by_channel_live(stream: DataFrame, base: str) -> DataFrame:
    """Conversion per channel kept current as contacts stream in.

    Exact repeats (all 21 raw fields equal) are dropped by streaming
    deduplication whenever they arrive; only contacts that reach the contact
    fact are counted. The streaming state holds the running aggregate and a
    digest of each contact seen, on disk rather than in memory.
    """
    spark = stream.sparkSession
    typed = campaign.type_contacts(stream.withColumn("_row", _digest(tables.CONTACT_FIELDS)), keep=("_row",))
    distinct = typed.where(campaign.finds_dimensions()).select("_row", "tipo_contacto", "es_conversion").dropDuplicates(["_row"])
    counts = distinct.groupBy("tipo_contacto").agg(
        F.count(F.lit(1)).alias("total_contactos"), F.sum("es_conversion").alias("total_conversiones"))
    path = f"{base}/conversion_by_channel"
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        _run(counts, lambda batch, batch_id: write_table(batch, path), f"{base}/_seen", mode="complete")
    finally:
        spark.conf.set(STATE_STORE, before)
    out = spark.read.parquet(path)
    return out.select("tipo_contacto", F.col("total_contactos").cast("long"),
                      F.col("total_conversiones").cast("long"),
                      half_up_ratio(F.col("total_conversiones"), F.col("total_contactos"), 2, times=100,
                                    precision=5).alias("tasa_conversion_pct"))

