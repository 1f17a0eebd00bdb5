"""Reference SQL (DuckDB dialect) that defines the expected result of each query.

Each package keeps its statements in its own `sql` folder. They read the input tables by name and
are not designed to scale; the tests compare the Spark jobs' output against them. A `{{name}}`
placeholder expands to the statement of that name as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def find_statement_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def statement(name: str) -> str:
    """Return the named SQL statement with all placeholders expanded."""
    template = find_statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
