"""marketlens: a Spark-native analytics lake for second-hand marketplace listings.

Raw category-tree snapshots and landed search pages are refined into bronze,
silver and gold tables, and dashboard KPIs are computed from the gold tables.
Every transform is a function from DataFrames (and plain parameters) to a
DataFrame; reading and writing happen at the edges in ``marketlens.sources``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
