"""Who the customers are: ids of one person, attributes over time, scores for marketing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import labels
from ..operators.components import connected_components
from ..operators.shares import score_cuts, score_of
from .sales import CUSTOMER_ATTRS, TOTAL, valid_sales


def identity_groups(orders: DataFrame, kpis: DataFrame) -> DataFrame:
    """Customer ids that belong to one person, with the person's lifetime value.

    Ids belong together if orders of theirs carry the same e-mail, directly or through
    further ids. Stand-ins for missing e-mails and orders with an empty customer id link
    nobody. Every id is linked to the smallest id with its e-mail, so an address that
    thousands of ids share gives thousands of links, not millions of pairs.
    """
    known = F.col("customer_id").isNotNull() & (F.col("customer_id") != "")
    uses = (orders.where(known & F.col("email").isNotNull() & ~F.col("email").endswith(labels.EMAIL_DOMAIN))
            .select("customer_id", "email").distinct())
    first = uses.groupBy("email").agg(F.min("customer_id").alias("first_id"))
    groups = connected_components(uses.join(first, "email"), "customer_id", "first_id")
    members = (kpis.where(known).select("customer_id", "lifetime_value")
               .join(groups.withColumnRenamed("id", "customer_id"), "customer_id", "left")
               .select("customer_id", "lifetime_value", F.coalesce("component", "customer_id").alias("group_id")))
    totals = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"),
                                             F.sum("lifetime_value").cast(TOTAL).alias("group_lifetime_value"))
    return members.join(totals, "group_id").select("customer_id", "group_id", "group_size", "group_lifetime_value")


def customer_history(orders: DataFrame) -> DataFrame:
    """One version per unbroken period in which a customer's attributes stayed the same.

    A day counts with the attributes of its order of greatest id. The orders of a day are
    reduced to one row before any sorting, so even a customer with a large share of all
    orders has no more rows to order than there are days.
    """
    days = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_date")
            .agg(F.max(F.struct("order_id", *CUSTOMER_ATTRS)).alias("_last"))
            .select("customer_id", "order_date", F.struct(*[f"_last.{a}" for a in CUSTOMER_ATTRS]).alias("attrs")))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    starts = (days.withColumn("_before", F.lag("attrs").over(by_date))
              .where(~F.col("attrs").eqNullSafe(F.col("_before"))))
    following = F.lead("order_date").over(by_date)
    return starts.select(
        "customer_id", F.row_number().over(by_date).cast("int").alias("version"), "attrs.*",
        F.col("order_date").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"))


def customer_rfm(fact: DataFrame) -> DataFrame:
    """Recency, frequency and value of each buying customer, scored 1 (worst) to 5 (best)
    by the share of customers who are strictly worse; equal values score the same."""
    sales = valid_sales(fact).where(F.col("customer_id").isNotNull())
    per_order = sales.groupBy("customer_id", "order_id", "order_date").agg(F.sum("net_revenue").alias("_net"))
    measures = per_order.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("_net"), F.lit(0)).cast(TOTAL).alias("monetary")).checkpoint()
    cuts = measures.agg(F.max("last_order").alias("latest"))
    for measure in ("last_order", "frequency", "monetary"):
        cuts = cuts.crossJoin(score_cuts(measures, measure).withColumnRenamed("cuts", f"{measure}_cuts"))
    scored = measures.crossJoin(F.broadcast(cuts))  # one row of cuts
    return scored.select(
        "customer_id", F.datediff("latest", "last_order").alias("recency_days"), "frequency", "monetary",
        *[score_of(F.col(measure), F.col(f"{measure}_cuts")).alias(name)
          for measure, name in (("last_order", "r_score"), ("frequency", "f_score"), ("monetary", "m_score"))])
