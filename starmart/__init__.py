"""starmart: a PySpark warehouse and KPI engine.

It turns raw, all-text retail-sales and telemarketing-campaign deliveries into
typed, deduplicated star schemas (dimensions and facts), publishes analysis
views over them, and computes business KPIs, report measures, dashboard
datasets and data-quality checks. Everything runs as Spark DataFrame jobs with
built-in expressions, so the same code scales from a laptop to a cluster.

Subpackages:
    functions  -- Column-level helpers: text cleaning, parsing, exact rounding, bands
    operators  -- reusable DataFrame operators: latest-wins dedup, dense numbering,
                  tiles, ranking, grouping sets, delimited-line splitting, checks
    sources    -- inputs and outputs: raw tables, staging, materialised tables, CSV
    plans      -- the sales and campaign jobs, reports and quality checks
    streaming  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
