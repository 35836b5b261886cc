"""Reference SQL that defines the expected query results.

Most queries have a `<query>.sql` file next to their module. It specifies the expected output in
DuckDB SQL, without regard for scalability, and the tests compare the two. A header such as
`-- uses: ticks` imports the named shared definitions from `quotelake/terms`. Within those files,
an `-- include: name` directive expands to the contents of another file.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "terms"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def load_sql_spec(query: Callable) -> str | None:
    """Load the reference SQL for `query`, or return None if it has no spec because SQL can't express it."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        prepend_shared_definitions(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def prepend_shared_definitions(statement: str) -> str:
    """Prepend the shared definitions that `statement` uses as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the definitions that `sql` transitively depends on, in topological order."""
    definitions = {}
    for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
        definition = _load_definition(name)
        definitions |= _resolve_dependencies(definition) | {name: definition}
    return definitions


def _load_definition(name: str) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _load_definition(match[1]),
        (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"),
    )
