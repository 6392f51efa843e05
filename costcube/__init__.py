"""Cloud cost and usage analytics on Spark.

The package loads daily usage exports, validates and repairs them, keeps a
month-partitioned store of usage records with their tags, restates recent
dates as late corrections land, derives a star schema (meters, calendar,
organisation, locations, tags) from the records, and answers cost, quantity
and resource-count questions with hierarchy subtotals, drill-through and tag
filters that never count a charge twice.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
