"""End-to-end loads: run the layers in order and resume after a failure."""

import uuid
from collections.abc import Iterable
from datetime import date

from lakemart.functions.dates import utc_now
from lakemart.model.conventions import CORE_LAYER, STAGING_LAYER, STAR_LAYER, SUCCESS
from lakemart.plans.core import load_core
from lakemart.plans.layer_run import LayerRun, layer_run
from lakemart.plans.setup import set_up_warehouse
from lakemart.plans.staging import load_staging
from lakemart.plans.star import load_star
from lakemart.sources.warehouse import Warehouse

LAYERS = {STAGING_LAYER: load_staging, CORE_LAYER: load_core, STAR_LAYER: load_star}


class LoadFailed(RuntimeError):
    """Raised when a layer fails. Its tables are unchanged and no downstream layer was started."""

    def __init__(self, layer: str):
        super().__init__(
            f"The load failed in layer {layer}; see the load log, then resume it."
        )
        self.layer = layer


def run_load(
    warehouse: Warehouse,
    layers: Iterable[str] = tuple(LAYERS),
    load_date: date | None = None,
    rebuild: bool = False,
    attempt: int = 1,
    load_id: str | None = None,
) -> dict[str, LayerRun]:
    """Run the given layers in dependency order, stopping at the first failure.

    Each layer processes only new upstream data, so loads are idempotent. With `rebuild`, all raw
    rows are restaged, for example after a rule change. All layer runs across all attempts of a
    load are logged under the same `load_id`.
    """
    requested_layers = {layer.upper() for layer in layers}
    if unknown_layers := sorted(requested_layers - LAYERS.keys()):
        raise ValueError(
            f"Unknown layers {unknown_layers}; choose from {list(LAYERS)}."
        )
    load_date = load_date or utc_now().date()
    load_id = load_id or uuid.uuid4().hex
    ordered_layers = [layer for layer in LAYERS if layer in requested_layers]
    runs = {}
    for position, layer in enumerate(ordered_layers, 1):
        metadata = {
            "load_id": load_id,
            "attempt": attempt,
            "later_layers": ordered_layers[position:],
        }
        try:
            with layer_run(warehouse, layer, load_date, rebuild, **metadata) as runs[
                layer
            ]:
                LAYERS[layer](runs[layer])
        except Exception as error:
            raise LoadFailed(layer) from error
    return runs


def build_warehouse(
    warehouse: Warehouse, load_date: date | None = None
) -> dict[str, LayerRun]:
    """Set up the warehouse and load its raw data through all layers."""
    set_up_warehouse(warehouse)
    return run_load(warehouse, load_date=load_date)


def resume_load(warehouse: Warehouse) -> dict[str, LayerRun]:
    """Resume the last load from the failed or interrupted layer, using its original load date.

    Progress is determined from the load log alone. This is a no-op if the last load completed.
    """
    last_run = warehouse.run_log.last_run()
    if "later_layers" not in last_run:
        return {}
    retry_layers = [] if last_run["run_status"] == SUCCESS else [last_run["job_name"]]
    return run_load(
        warehouse,
        retry_layers + last_run["later_layers"],
        date.fromisoformat(last_run["load_date"]),
        last_run.get("rebuild", False),
        last_run["attempt"] + 1,
        last_run.get("load_id"),
    )
