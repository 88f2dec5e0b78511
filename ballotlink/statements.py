"""Reference SQL for each job's expected output, used to validate the jobs with DuckDB.

The ``sql`` folders next to the code hold one file per query or expression. They use window
functions and pairwise joins freely, since they only run on small data. Within a file, ``{other}``
references another file's query or inlines its text, and ``{other: x}`` inlines its expression with
``x`` substituted for ``$1``.
"""

import re
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]{2,})(?:: ([^{}]+))?\}")


class SqlStatements:
    """A registry of the SQL files in this package and any additional folders, keyed by name."""

    def __init__(self, *folders: Path):
        roots = (Path(__file__).parent, *folders)
        self._files = {
            file.stem: file for root in roots for file in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def _text(self, name: str) -> str:
        return re.sub(
            r"(?m)^--.*\n", "", self._files[name].read_text(encoding="utf-8")
        ).strip()

    def render(self, name: str) -> str:
        """Render a self-contained query, with the queries it depends on as CTEs."""
        ctes: dict[str, str] = {}

        def expand(match: re.Match) -> str:
            ref_name, argument = match.groups()
            sql = self._text(ref_name)
            if not sql.startswith(("SELECT", "WITH")):
                return _PLACEHOLDER_PATTERN.sub(
                    expand, sql.replace("$1", argument or "")
                )
            if ref_name not in ctes:
                ctes[ref_name] = _PLACEHOLDER_PATTERN.sub(expand, sql)
            return ref_name

        _PLACEHOLDER_PATTERN.sub(expand, "{" + name + "}")
        cte_sql = ",\n".join(
            f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM {name}"
