"""SQL definitions kept beside each query's code: what the query returns, in plain SQL over the raw tables.

Each ``<query>.sql`` file states in plain SQL what the query of the same name returns, over
views named after the input tables. ``{name}`` placeholders splice in shared fragments
(such as ``valid_trades.sql``), so each rule is written once.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def load_sql(package: str, name: str) -> str:
    """The SQL for ``name`` in ``package``, with fragments spliced in."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")

    def splice(m: re.Match) -> str:
        return load_sql(package, m.group(1)).strip().rstrip(";")

    return _PLACEHOLDER.sub(splice, text)
