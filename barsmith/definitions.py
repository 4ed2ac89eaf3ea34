"""Reference DuckDB SQL that defines each job's output independently of the Spark implementation.

Each definition is stored in the `sql` directory next to its job. It can query other definitions as
tables by declaring them as dependencies, e.g. `-- uses: daily_bars, merged_snapshots`.
"""

from __future__ import annotations

import re
from pathlib import Path


class Definitions:
    """Registry of the SQL definitions in this package and any additional directories."""

    def __init__(self, *extra_dirs: Path):
        roots = (Path(__file__).parent, *extra_dirs)
        self._files = {
            path.stem: path for root in roots for path in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def sql(self, name: str) -> str:
        """Return a single query over the input tables, with all dependencies included as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{query})"
            for cte_name, query in self._steps(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> dict[str, str]:
        query = self._files[name].read_text(encoding="utf-8")
        ctes = {}
        for dependencies in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
            for dependency in dependencies.split(", "):
                ctes |= self._steps(dependency)
        return ctes | {name: query}
