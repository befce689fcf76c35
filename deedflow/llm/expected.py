"""DuckDB SQL over the `documents` view that defines the expected results of some queries."""

from pathlib import Path


def read_expected_sql(name: str) -> str:
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
