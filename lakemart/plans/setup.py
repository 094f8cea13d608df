"""Create the warehouse tables and seed the unknown member of each entity and dimension."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import functions as F

from lakemart.model.conventions import UNKNOWN_ID
from lakemart.model.entities import ENTITIES
from lakemart.model.feeds import FEEDS, RAW_TABLES
from lakemart.model.tables import (
    CORE_TABLES,
    DIMENSIONS,
    EMPLOYEES_PUBLIC,
    ETL_LOG,
    ETL_RUN,
    INGEST_LOG,
    REJECT_SALES,
    STAR_TABLES,
    Table,
)
from lakemart.model.unknown import build_unknown_member
from lakemart.session import run_concurrently
from lakemart.sources.scratch import create_literal_df
from lakemart.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class SetupStep:
    """Tables to create and, if `seeds` is set, to seed with an unknown member."""

    description: str
    tables: tuple[Table, ...]
    seeds: bool = False


SETUP_STEPS = (
    SetupStep("create the control tables", (ETL_RUN, ETL_LOG, INGEST_LOG)),
    SetupStep("create the raw tables", RAW_TABLES),
    SetupStep(
        "create the staging tables", (*(feed.staged for feed in FEEDS), REJECT_SALES)
    ),
    SetupStep("create the core tables", CORE_TABLES),
    SetupStep("create the star tables", (*STAR_TABLES, EMPLOYEES_PUBLIC)),
    SetupStep(
        "add the unknown members",
        (*(entity.core for entity in ENTITIES), *DIMENSIONS),
        seeds=True,
    ),
)


def _seed_unknown_member(txn: Transaction, table: Table) -> None:
    """Insert the unknown member unless a row with its id already exists."""
    is_unknown = F.col(table.id_column) == UNKNOWN_ID
    if txn.is_empty(table) or txn.read(table).where(is_unknown).isEmpty():
        txn.append(
            table,
            create_literal_df(txn.spark, [build_unknown_member(table)], table.ddl),
        )


def set_up_warehouse(
    warehouse: Warehouse, from_step: int = 1, dry_run: bool = False
) -> list[str]:
    """Run the setup steps starting at `from_step` and return their descriptions.

    A dry run only returns the descriptions. Each step commits separately and preserves existing
    tables and rows, so the setup is idempotent and can be resumed at any time.
    """
    if not 1 <= from_step <= len(SETUP_STEPS):
        raise ValueError(
            f"The setup has steps 1 to {len(SETUP_STEPS)}, not {from_step}."
        )
    steps = SETUP_STEPS[from_step - 1 :]
    for step in () if dry_run else steps:
        with warehouse.transaction() as txn:
            for table in step.tables:
                txn.create(table)
            if step.seeds:
                run_concurrently(
                    warehouse.spark,
                    [partial(_seed_unknown_member, txn, t) for t in step.tables],
                )
    return [
        f"{number}. {step.description}" for number, step in enumerate(steps, from_step)
    ]
