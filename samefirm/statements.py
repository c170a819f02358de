"""Reference SQL for each job's expected output, in the DuckDB dialect.

The statements favor clear correctness over scalability, and tests compare job output against them.
Each `<name>.sql` file sits next to its job and can include another as a subquery with `${other}`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Load a statement and expand its includes into a standalone query on the source tables."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
