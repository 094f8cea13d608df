"""Star schema context for SQL generation prompts: tables, join keys and categorical values."""

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.model.conventions import UNKNOWN_ID, UNKNOWN_TEXT
from lakemart.model.tables import (
    DM_EMPLOYEES,
    DM_JUNK,
    DM_SHIPPINGS,
    DM_STORE_BRANCHES,
    EMPLOYEES_PUBLIC,
    FACT_FOREIGN_KEYS,
    FCT_TRANSACTIONS,
    JUNK_ATTRIBUTES,
)
from lakemart.operators.rows import union_all
from lakemart.sources.catalog import PUBLIC_TABLES
from lakemart.sources.scratch import create_literal_df
from lakemart.sources.tables import Tables

MAX_NOTES = 100_000
# Common filter columns whose values the model could not guess.
CATEGORICAL_COLUMNS = {
    EMPLOYEES_PUBLIC: ("employee_title", "employee_store_branch_state"),
    DM_STORE_BRANCHES: ("store_branch_state",),
    DM_SHIPPINGS: ("shipping_method",),
    DM_JUNK: tuple(JUNK_ATTRIBUTES),
}
RULES = (
    f"{FCT_TRANSACTIONS.name} has one row per sale. Amounts are in the currency paid, never converted.",
    "A date key is the day as the integer yyyyMMdd. Join dim_dates once for each key you need.",
    "event_month is the month of sale as yyyyMM. Filter by it too, and less is read.",
    f"The id or date key {UNKNOWN_ID} means not known; its row's texts are '{UNKNOWN_TEXT}'.",
    "A customer has a row per version, and a sale refers to the version of its day. Add is_active"
    " to keep the current versions, which leaves out the sales booked on earlier ones.",
    f"{EMPLOYEES_PUBLIC.name} holds the active versions of employees only. Its employee_salary is"
    " masked and always null, so no question about pay can be answered.",
    "Texts are compared exactly. Use the spellings that are listed here.",
)
EXAMPLES = {
    "How many pieces did we sell in each quarter of 2022?": (
        "SELECT cal.quarter, sum(sale.transaction_quantity_sold) AS pieces\n"
        "FROM bl_dm.fct_transactions_dd sale\n"
        "JOIN bl_dm.dim_dates cal ON cal.date_key = sale.event_date_key\n"
        "WHERE cal.year = 2022 GROUP BY cal.quarter ORDER BY cal.quarter"
    ),
    "In which three cities do our current customers buy most often?": (
        "SELECT buyer.customer_city, count(*) AS sales\n"
        "FROM bl_dm.fct_transactions_dd sale\n"
        "JOIN bl_dm.dm_customers_scd buyer USING (customer_surr_id)\n"
        "WHERE buyer.is_active GROUP BY buyer.customer_city ORDER BY sales DESC LIMIT 3"
    ),
    "What discount does each job title give on average?": (
        "SELECT staff.employee_title, avg(sale.transaction_discount_pct) AS discount\n"
        "FROM bl_dm.fct_transactions_dd sale\n"
        "JOIN bl_dm.v_employees_public staff USING (employee_surr_id)\n"
        "GROUP BY staff.employee_title"
    ),
}


def list_joins_and_values(star: Tables) -> DataFrame:
    """Return a `join` row per fact foreign key and a `value` row per known categorical value."""
    joins = []
    for column, dimension in FACT_FOREIGN_KEYS.items():
        public_table = EMPLOYEES_PUBLIC if dimension is DM_EMPLOYEES else dimension
        target = f"{public_table.name}.{public_table.id_column}"
        joins.append(
            {
                "table_name": FCT_TRANSACTIONS.name,
                "column_name": column,
                "detail": target,
            }
        )

    joins_df = create_literal_df(
        star.spark, joins, "table_name string, column_name string, detail string"
    )
    values_df = union_all(
        star.read(table).unpivot(
            F.lit(table.name).alias("table_name"), columns, "column_name", "detail"
        )
        for table, columns in CATEGORICAL_COLUMNS.items()
    )
    dfs_by_kind = {
        "join": joins_df,
        "value": values_df.where(F.col("detail") != UNKNOWN_TEXT).distinct(),
    }
    return union_all(
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in dfs_by_kind.items()
    )


def render_schema_notes(star: Tables) -> str:
    """Render the schema notes as prompt text. Raises `ValueError` above `MAX_NOTES` entries."""
    notes = sorted(list_joins_and_values(star).take(MAX_NOTES + 1))
    if len(notes) > MAX_NOTES:
        raise ValueError(
            f"The star has over {MAX_NOTES} spellings; its dimensions need cleaning."
        )

    join_lines, value_lines = [], []
    for (kind, table, column), rows in groupby(notes, lambda note: note[:3]):
        if kind == "join":
            join_lines += (f"{table}.{column} = {row.detail}" for row in rows)
        else:
            literals = ("'" + row.detail.replace("'", "''") + "'" for row in rows)
            value_lines.append(f"{table}.{column}: {', '.join(literals)}")
    sections = {
        "Tables": [f"{table.qualified_name}({table.ddl})" for table in PUBLIC_TABLES],
        "Joins": join_lines,
        "Spellings": value_lines,
        "Rules": RULES,
        "Examples": [
            f"-- {question}\n{statement};" for question, statement in EXAMPLES.items()
        ],
    }
    return "\n\n".join(
        "\n".join([f"{title}:", *lines]) for title, lines in sections.items()
    )
