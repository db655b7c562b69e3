"""Reference DuckDB statements that define each query's expected result in plain SQL.

The statements live in ``sql`` folders next to the queries and refer to the input tables by name. Within a
statement, ``{{name}}`` expands to the text of ``name.sql``, and ``{{name|argument}}`` expands to that text
with every ``ARG`` replaced by the argument.
"""

import re
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)(?:\|((?:(?!\{\{).)*?))?\}\}", re.DOTALL)


def _strip_comments(sql: str) -> str:
    return "\n".join(
        line for line in sql.splitlines() if not line.lstrip().startswith("--")
    ).strip()


def load_statements() -> dict[str, str]:
    """Load all SQL files keyed by name, expanding nested placeholders innermost first."""
    paths = sorted(Path(__file__).parent.rglob("sql/*.sql"))
    templates = {
        path.stem: _strip_comments(path.read_text(encoding="utf-8")) for path in paths
    }

    def substitute(placeholder: re.Match) -> str:
        name, argument = placeholder.groups("ARG")
        return templates[name].replace("ARG", argument)

    def expand(sql: str) -> str:
        expanded, count = _PLACEHOLDER_PATTERN.subn(substitute, sql)
        return expand(expanded) if count else expanded

    return {name: expand(sql) for name, sql in templates.items()}
