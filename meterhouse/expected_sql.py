"""Reference DuckDB queries that define the expected results for testing the Spark jobs.

Each is stored in the ``sql`` directory of its query's package. ``${name}`` inlines another one as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def has_expected_sql(name: str) -> bool:
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def load_expected_sql(name: str) -> str:
    """Load a reference query and inline its subqueries. Running it requires the snapshot tables registered as views."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_expected_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
