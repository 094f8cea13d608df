"""The six entities referenced by a sale and their slowly changing dimension (SCD) strategies."""

from dataclasses import dataclass
from enum import Enum, auto

from lakemart.model import tables
from lakemart.model.conventions import FEED_KEY
from lakemart.model.tables import Table


class ChangeStrategy(Enum):
    """How attribute changes to an existing member are handled (SCD Type 0, 1 or 2)."""

    IGNORE = auto()
    OVERWRITE = auto()
    VERSION = auto()


@dataclass(frozen=True, eq=False)
class Entity:
    """A business entity with its core table and dimension table.

    Nulls in the `filled` attributes default to "n. a.". Core rows have a foreign key to
    `parent`, so the parent entity must be loaded first.
    """

    name: str
    core: Table
    dimension: Table
    attributes: tuple[str, ...]
    filled: tuple[str, ...]
    on_change: ChangeStrategy
    parent: "Entity | None" = None

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def src_id(self) -> str:
        return f"{self.name}_src_id"

    @property
    def surr_id(self) -> str:
        return f"{self.name}_surr_id"

    @property
    def row_hash(self) -> str:
        return f"{self.name}_row_hash"

    @property
    def natural_key(self) -> tuple[str, ...]:
        return (self.src_id, *FEED_KEY)

    @property
    def row_key(self) -> tuple[str, ...]:
        return (*self.natural_key, "start_dt") if self.versioned else self.natural_key

    @property
    def core_attributes(self) -> tuple[str, ...]:
        return (self.parent.id, *self.attributes) if self.parent else self.attributes

    @property
    def versioned(self) -> bool:
        return self.on_change is ChangeStrategy.VERSION


SUPPLIER = Entity(
    "supplier",
    tables.CE_SUPPLIERS,
    tables.DM_SUPPLIERS,
    tuple(tables.SUPPLIER_ATTRIBUTES),
    filled=("supplier_name",),
    on_change=ChangeStrategy.OVERWRITE,
)
SHIPPING = Entity(
    "shipping",
    tables.CE_SHIPPINGS,
    tables.DM_SHIPPINGS,
    tuple(tables.SHIPPING_ATTRIBUTES),
    filled=("shipping_method", "shipping_carrier"),
    on_change=ChangeStrategy.IGNORE,
)
BRANCH = Entity(
    "store_branch",
    tables.CE_STORE_BRANCHES,
    tables.DM_STORE_BRANCHES,
    tuple(tables.BRANCH_ATTRIBUTES),
    filled=("store_branch_state", "store_branch_city"),
    on_change=ChangeStrategy.OVERWRITE,
)
PRODUCT = Entity(
    "product",
    tables.CE_PRODUCTS,
    tables.DM_PRODUCTS,
    tuple(tables.PRODUCT_ATTRIBUTES),
    filled=("product_category", "product_name"),
    on_change=ChangeStrategy.OVERWRITE,
    parent=SUPPLIER,
)
CUSTOMER = Entity(
    "customer",
    tables.CE_CUSTOMERS,
    tables.DM_CUSTOMERS,
    tuple(tables.CUSTOMER_ATTRIBUTES),
    filled=(
        "customer_firstname",
        "customer_lastname",
        "customer_country",
        "customer_city",
    ),
    on_change=ChangeStrategy.VERSION,
)
EMPLOYEE = Entity(
    "employee",
    tables.CE_EMPLOYEES,
    tables.DM_EMPLOYEES,
    tuple(tables.EMPLOYEE_ATTRIBUTES),
    filled=("employee_firstname", "employee_lastname"),
    on_change=ChangeStrategy.VERSION,
    parent=BRANCH,
)

ENTITIES = (SUPPLIER, SHIPPING, BRANCH, PRODUCT, CUSTOMER, EMPLOYEE)
VERSIONED_ENTITIES = (CUSTOMER, EMPLOYEE)
# A sale references these directly; its supplier is resolved through the product.
SALE_ENTITIES = (PRODUCT, SHIPPING, BRANCH, CUSTOMER, EMPLOYEE)
SALE_KEY = ("transaction_src_id", *FEED_KEY)
