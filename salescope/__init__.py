"""Sales-transaction analytics on Spark.

Every analysis is a lazy function from DataFrames to a DataFrame, built from
Spark SQL built-ins so that Catalyst can prune columns, push filters into the
Parquet scan and plan partial aggregation.  Money stays exact (decimal) until
the final measure is produced, so results do not depend on partitioning.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
