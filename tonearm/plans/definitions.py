"""Load the reference SQL (DuckDB dialect) stored alongside the jobs. Tests compare each job's output against it."""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def expand_sql_dependencies(sql: str) -> str:
    """Recursively resolve the query's `-- uses:` dependencies and prepend them as CTEs in a single statement."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in ", ".join(_USES_PATTERN.findall(query)).replace(",", " ").split():
            if name not in dependencies:
                collect_dependencies(_texts()[name])
                dependencies[name] = _texts()[name]

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if dependencies else sql


def load_sql_definition(name: str) -> str:
    """Load `<name>.sql` with its dependencies expanded. The query expects views named after the input tables."""
    return expand_sql_dependencies(_texts()[name])
