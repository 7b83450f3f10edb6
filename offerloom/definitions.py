"""Reference DuckDB SQL definitions of the jobs' outputs.

Each job that can be expressed in SQL has a ``sql/<job>.sql`` file next to its code, written for clarity
rather than scale. Tests compare the job's output against it. ``{{name}}`` references another definition.
"""

import re
from pathlib import Path


def list_definition_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by definition name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def expand_sql_references(sql: str) -> str:
    """Replace each ``{{name}}`` with the referenced definition as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_definition(match[1])}\n)",
        sql.strip(),
    )


def load_definition(name: str) -> str:
    """Load a job's SQL with all references expanded. The query reads views named after the input tables."""
    return expand_sql_references(
        list_definition_files()[name].read_text(encoding="utf-8")
    )
