"""tillroll: a Spark-native bronze/silver/gold pipeline and analytics marts for retail extracts.

Four raw extracts (products, stores, customers, transactions) arrive as numbered delivery
batches.  The package cleanses each delivery into an append-only bronze history, keeps the
current version of every dimension in silver with change-aware upserts, promotes each sale
once, and builds reporting marts over the star schema.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the work is spread across the cluster.
"""

__version__ = "0.1.0"
