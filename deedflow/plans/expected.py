"""Build the DuckDB statement that computes each query's expected result from the input tables.

A `.sql` file declares its dependencies in lines such as

    -- uses: stg_price_paid, incoming = cleaned_rows monthly_changes

Each entry becomes a CTE. The `alias = file args` form sets its name and substitutes $1, $2 and $3.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_expected_sql(name: str) -> str:
    """Return the statement in `<name>.sql` with its transitive dependencies included as CTEs."""
    sql_files, ctes = find_sql_files(), {}

    def add_cte(alias: str, source: str, *arguments: str) -> None:
        sql = sql_files[source].read_text(encoding="utf-8")
        for position, argument in enumerate(arguments, start=1):
            sql = sql.replace(f"${position}", argument)
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                dependency_alias, _, definition = dependency.partition(" = ")
                add_cte(dependency_alias, *(definition or dependency_alias).split())
        ctes.setdefault(alias, _USES_PATTERN.sub("", sql))

    add_cte("expected", name)
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM expected"
