"""Load the reference ``.sql`` files stored alongside the analyses, which define their expected results.

These are plain DuckDB queries over the input tables, written for clarity rather than scale. Tests
compare each analysis with its definition. A ``${name}`` placeholder inlines another definition as a subquery.
"""

from collections.abc import Sequence
from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Read ``<name>.sql`` and recursively inline the definitions it references."""
    paths = [
        path
        for root in (*extra_dirs, _PACKAGE_DIR)
        for path in root.rglob(f"{name}.sql")
    ]
    if not paths:
        raise FileNotFoundError(f"there is no {name}.sql")
    template = Template(paths[0].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"({load_sql_definition(ref, extra_dirs)})"
        for ref in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
