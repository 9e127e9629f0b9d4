"""DataFrame-level operators: each takes DataFrames and returns a DataFrame."""

from eventloom.operators.chain import link_chain
from eventloom.operators.first_row import first_row_per_key
from eventloom.operators.rows import distinct_row_counts, null_counts, repeated_keys

__all__ = ["link_chain", "first_row_per_key", "distinct_row_counts", "null_counts", "repeated_keys"]
