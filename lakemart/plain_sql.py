"""Reference implementations of the jobs in plain SQL (DuckDB dialect).

The `.sql` files live next to the code they describe. They read the input tables by name, serve as
a precise specification of each job's output, and provide the expected results for the tests.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_includes(sql: str) -> str:
    """Replace each `${name}` with the statement in `<name>.sql`, wrapped as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)


def load_sql(name: str) -> str:
    """Load the statement in `<name>.sql` with all includes expanded."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))
