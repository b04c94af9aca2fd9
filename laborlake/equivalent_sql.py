"""DuckDB statements that say in plain SQL what the queries compute; the tests compare the two.

A statement is a ``.sql`` file in the ``sql`` folder beside its query. ``{{name}}`` stands for
another statement, as a subquery.
"""

import re
from pathlib import Path

from laborlake.functions.geography import US_STATES

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Whether there is a statement with this name."""
    return name in _FILES


def load_statement(name: str) -> str:
    """The complete text of the statement with this name."""
    if name == "state_names":
        pairs = ", ".join(f"('{code}', '{full}')" for code, full in US_STATES.items())
        return f"SELECT * FROM (VALUES {pairs}) AS names(state, state_full)"
    text = _FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({load_statement(match[1])}\n)", text
    )
