"""DuckDB reference SQL used to independently validate query results.

Each statement is named after its query, lives in the `sql` directory of that query's package and
reads the raw feeds as views. `{{name}}` includes another file; `{{name(x)}}` also substitutes x
for `$1` in the included file.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\((.*?)\))?\}\}")


def names() -> list[str]:
    """Return the sorted names of all SQL statements and fragments."""
    return sorted(_files())


def load(name: str, argument: str | None = None) -> str:
    """Load a SQL statement and recursively expand its includes."""
    sql = _files()[name].read_text(encoding="utf-8")
    if argument:
        sql = sql.replace("$1", argument)
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load(*match.groups())})", sql)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
