"""Load the reference SQL for each named query, written in DuckDB's dialect over views named after the tables.

Each statement is stored in the `sql` folder next to its query's code. It can reference another statement or a
shared expression with a `${name}` placeholder.
"""

import re
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def find_statement_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load a statement as a self-contained query with all placeholders expanded."""
    return expand_placeholders(find_statement_files()[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each `${name}` with the referenced statement or expression in parentheses."""
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{load_statement(match[1])})", sql
    )
