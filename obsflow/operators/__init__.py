"""DataFrame-to-DataFrame operators: analytics views, filling, quality checks, merges
and trend profiles.  Each takes the series key columns as ``keys``."""
