"""DuckDB reference queries that define each report's expected output, to validate the Spark jobs.

Each query is stored in a ``.sql`` file next to its report's code. A ``${name}`` placeholder
expands to the contents of ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_placeholders(statement: str) -> str:
    """Recursively expand every ``${name}`` placeholder in ``statement``."""
    return re.sub(r"\$\{(\w+)\}", lambda match: load_plain_sql(match[1]), statement)


def has_plain_sql(name: str) -> bool:
    """Return whether ``name`` has a reference query. Estimates, samples and models have none."""
    return name in _files()


def load_plain_sql(name: str) -> str:
    """Load and expand ``name.sql``. The query expects views named after the dataset's tables."""
    return expand_placeholders(_files()[name].read_text(encoding="utf-8"))
