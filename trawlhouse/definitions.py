"""DuckDB SQL reference implementations of the built-in queries, used to validate the Spark code.

Each package has a ``sql`` folder with one ``SELECT`` per file. A statement reads landing tables by name
and can declare dependencies on other statements in ``-- uses:`` header lines. A ``{{name}}`` placeholder
inlines another statement as a subquery, which then reads any tables redefined by the enclosing statement.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY = re.compile(r"\{\{(\w+)\}\}")


def load_definitions(*folders: Path) -> dict[str, str]:
    """Load the SQL statements under ``folders`` (default: this package), with dependencies inlined as CTEs."""
    paths = [
        path
        for folder in folders or [PACKAGE_FOLDER]
        for path in sorted(folder.glob("*/sql/*.sql"))
    ]
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep.strip()
            for line in _USES.findall(sql_by_name[name])
            for dep in line.split(",")
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        cte_name
                        for dep in direct_deps
                        for cte_name in resolve_dependencies(dep)
                    ),
                    name,
                ]
            )
        )

    def render_sql(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in resolve_dependencies(name)
        )
        return _SUBQUERY.sub(
            lambda match: f"({render_sql(match[1])})",
            f"WITH {ctes}\nSELECT * FROM {name}",
        )

    return {name: render_sql(name) for name in sql_by_name}
