"""Reference SQL (DuckDB dialect) that the tests use to verify the exact, non-approximate queries.

Each definition is stored in the ``sql`` directory next to its query and named after what it computes. It reads
raw tables by name and can depend on other definitions by listing them in a ``-- uses:`` comment.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained SQL statement for ``name``, with all of its dependencies included as CTEs."""
    sql_files = {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    ordered_ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in (
            ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split()
        ):
            add_cte(dependency)
        ordered_ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ordered_ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
