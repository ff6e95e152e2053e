"""Reference SQL for each job's result, used as an independent check of the Spark code.

The statements use the DuckDB dialect, live in the ``sql`` folders next to the jobs, and reference
one another by file name. No job runs them. If a job loads files before building its result, its
statement declares this with comment lines of the form ``-- <raw table> becomes <query>``.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path


@cache
def statements() -> Mapping[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    folders = (
        Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
    )
    files = sorted(file for folder in folders for file in folder.glob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_query(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a standalone query over the raw tables; ``overrides`` adds or replaces statements."""
    sql_by_name = {**statements(), **(overrides or {})}
    ctes: dict[str, str] = {}

    def add_cte(table: str, sql: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency, sql_by_name[dependency])
        ctes[table] = f"{table} AS (\n{sql.strip()}\n)"

    for raw_table, load_sql in re.findall(
        r"^-- (\w+) becomes (.+)$", sql_by_name[name], re.MULTILINE
    ):
        add_cte(f"new_{raw_table}", load_sql)
        sql_by_name = {
            key: sql.replace(f"FROM {raw_table}", f"FROM new_{raw_table}")
            for key, sql in sql_by_name.items()
        }
    add_cte(name, sql_by_name[name])
    definitions = ",\n".join(ctes.values())
    return f"WITH {definitions}\nSELECT * FROM {name}"
