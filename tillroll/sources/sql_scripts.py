"""Parser for SQL scripts with named statements."""

from __future__ import annotations

import re

QUERY_NAME_PATTERN = re.compile(r"--\s*Query:(.*)")
# Match comments and quoted text as single tokens so that semicolons inside them do not terminate a statement.
SQL_TOKEN_PATTERN = re.compile(
    r"""--[^\n]*|/\*.*?\*/|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|.""", re.DOTALL
)


def parse_named_statements(script: str) -> list[tuple[str, str]]:
    """Split a script into ``(name, statement)`` pairs. Unnamed statements default to ``query_<position>``."""
    statements = []
    name, text = None, ""
    for token in [*SQL_TOKEN_PATTERN.findall(script), ";"]:
        if name_match := QUERY_NAME_PATTERN.match(token):
            name = name_match[1].strip()
        elif token == ";":
            if text.strip():
                statements.append(
                    (name or f"query_{len(statements) + 1}", text.strip())
                )
            name, text = None, ""
        elif text.strip() or not token.startswith(("--", "/*")):
            text += token
    return statements
