"""Runnable jobs: each takes a SparkSession and a folder of raw delivery tables
(raw_orders, raw_order_items, raw_contacts, feed_lines as Parquet) and returns
the result as a DataFrame. Intermediate layers are written once per run under
the shared root and reused by later jobs of the same run."""
