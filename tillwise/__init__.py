"""tillwise: retail sales cleaning, customer recommendations, product embeddings and
product clustering as Spark DataFrame jobs.

Every public operator takes and returns DataFrames; nothing is collected that grows
with sales, customers or the catalogue. See README.md for the module map.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
