"""crease: a Spark-native warehouse for ball-by-ball cricket feeds.

The library cleans the raw match and ball feeds, builds a star schema with
deterministic surrogate keys, audits and refreshes a Parquet or JDBC
warehouse, and answers season-filterable analytical questions.  Every job is
a function from DataFrames to a DataFrame, so Catalyst plans the whole chain
and the work runs on the cluster.
"""

from crease.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
