"""Reference SQL implementations of the jobs, in the DuckDB dialect.

Each package stores its statements in its `sql` folder. They are short, brute-force definitions of
the expected results, which the tests compare with the Spark output. A statement can reference
others as tables by declaring them in a directive such as `-- uses: first, second as other_name`.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load `<name>.sql` with its dependencies inlined."""
    return inline_sql_dependencies(statement_files()[name].read_text(encoding="utf-8"))


def inline_sql_dependencies(statement: str) -> str:
    """Prepend the dependencies declared in `statement` as CTEs."""
    dependencies = [
        entry.split(" as ")
        for line in _USES_DIRECTIVE.findall(statement)
        for entry in line.split(", ")
    ]
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{load_sql(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
