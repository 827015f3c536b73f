"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Each ``NAME.sql`` states the result of the job ``NAME`` over views named after the
tables.  ``{name}`` placeholders stand for the SQL of another statement of this
folder, pasted in as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def statement_names() -> list[str]:
    folder = resources.files(__name__)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL of ``name`` with every placeholder expanded."""
    return expand(resources.files(__name__).joinpath(f"{name}.sql").read_text())


def expand(text: str) -> str:
    """``text`` with every ``{name}`` replaced by the expanded statement ``name``."""
    return _PLACEHOLDER.sub(lambda m: statement(m.group(1)), text)
