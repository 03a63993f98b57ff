"""dimweave: rule-driven dimension sync and skew-resistant counts on Spark.

A change-capture log of a shop database is decoded, validated, routed by a
rule table that itself changes over time, pruned to the columns each rule
lists and folded cell by cell into keyed dimension tables.  The same
DataFrame operators serve batch backfills and Structured Streaming.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
