"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes one job's result directly from the feed tables, registered
as views under their own names. The test suite runs them and compares with the
Spark jobs; they are never part of a Spark plan. A name in
double braces stands for the result of the file of that name.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"{{(\w+)}}", lambda m: f"(\n{load(m[1])}\n)", text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
