"""Constants and data types shared by all warehouse tables."""

from datetime import date

# The unknown member: the row that a missing or unresolved foreign key points to.
UNKNOWN_ID = -1
UNKNOWN_TEXT = "n. a."
UNKNOWN_SOURCE = "MANUAL"

# An SCD Type 2 version is valid from start_dt (inclusive) to end_dt (exclusive).
MIN_DATE = date(1900, 1, 1)
MAX_DATE = date(9999, 12, 31)

# The two columns that identify a row's source feed. They are part of every natural key.
FEED_KEY = ("source_system", "source_entity")

# The merge action applied to a row.
ACTION_COLUMN = "action"
INSERTED = "inserted"
UPDATED = "updated"
CLOSED = "closed"
OVERWRITTEN = "overwritten"
KEPT = "kept"

# Layers and statuses in the load log.
STAGING_LAYER = "STG_CLN"
CORE_LAYER = "BL_3NF"
STAR_LAYER = "BL_DM"
LOG_LAYERS = ("SA", STAGING_LAYER, CORE_LAYER, STAR_LAYER, "BL_CN")
RUNNING = "RUNNING"
STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

MONEY = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(18,2)"
PERCENT = "decimal(5,2)"
MARGIN_TYPE = "decimal(8,4)"
TIMESTAMP_TYPE = "timestamp_ntz"
