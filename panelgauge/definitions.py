"""Reference implementations of the queries in plain DuckDB SQL.

The statements are stored in `sql` directories next to the code they describe. They are written for
clarity on a single machine and are independent of the Spark code, which is tested against them. A
`-- uses: a, b` line lets a statement reference other definitions as tables.
"""

from __future__ import annotations

import re
from importlib import resources

PACKAGES = ("panelgauge.plans", "panelgauge.jobs")


def load_definitions() -> dict[str, str]:
    """Load the SQL text of every definition, keyed by name."""
    sql_dirs = [resources.files(package) / "sql" for package in PACKAGES]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def get_definition_sql(name: str) -> str:
    """Return a definition as a single SQL statement over the input tables."""
    return prepend_definitions(f"-- uses: {name}\nSELECT * FROM {name}")


def prepend_definitions(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    definitions = load_definitions()
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                add_dependencies(definitions[name])
                ctes.setdefault(name, f"{name} AS MATERIALIZED (\n{definitions[name]})")

    add_dependencies(statement)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement}\n)"
