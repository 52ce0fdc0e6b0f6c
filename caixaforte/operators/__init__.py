"""Set-based operators over DataFrames: quality rules, history, keys, lookups."""
