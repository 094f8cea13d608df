"""Standalone jobs that dry-run a load on a set of tables and return its output.

Each takes `(spark, location)`, where `location` is a warehouse or a folder of Parquet tables.
The load runs on a shallow clone in the shared folder and never modifies `location`, so these jobs
can preview the next load. To change a warehouse permanently, use `lakemart.plans`.
"""

from datetime import date

# Default effective date for the SCD Type 2 versions that these jobs create.
DEFAULT_LOAD_DATE = date(2024, 12, 31)
