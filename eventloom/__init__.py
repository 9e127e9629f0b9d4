"""eventloom: app and web clickstream processing on Spark.

The library ingests raw event records (saved pages of a paged REST source or
staged Parquet batches), conforms them to one 12-column event schema, checks
their quality, parses web metadata and campaign (UTM) tags, and maintains four
tables: the unified event table, per-user event sequences, daily app/web
metrics and first-touch attribution. Every transformation is a DataFrame
expression so that Catalyst plans it and it runs on a cluster.
"""

__all__ = ["schemas"]
