"""Warehouse namespaces."""

# Daily batch layers: exports loaded as strings, then typed and keyed, then merged by key.
RAW = "raw"
STAGING = "staging"
PROD = "prod"

# Streaming equivalents of the three batch layers.
LIVE_RAW = "live_raw"
LIVE_STAGING = "live_staging"
LIVE = "live"

# Rows that passed data quality checks, rows rejected by a job, and data marts for analysts.
CHECKED = "checked"
QUARANTINE = "quarantine"
MART = "mart"
