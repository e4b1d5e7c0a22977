"""Reference SQL, in the DuckDB dialect, that specifies the expected result of each query.

The statements live in each package's `sql` directory and favor clarity over speed. Tests compare the Spark jobs
against them. A `${name}` placeholder expands to the statement in `name.sql`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files(*more_roots: Path) -> dict[str, Path]:
    """Map statement names to SQL files in this library and in any additional packages with the same layout."""
    return {
        path.stem: path
        for root in (Path(__file__).parent, *more_roots)
        for path in root.glob("*/sql/*.sql")
    }


def read_sql(name: str, *more_roots: Path) -> str:
    """Return the statement `name` with its placeholders expanded recursively."""
    statement = sql_files(*more_roots)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: "\n" + read_sql(match[1], *more_roots), statement
    )
