"""Reference implementations of the jobs in DuckDB SQL.

The statements favor obvious correctness over speed and share no logic with the jobs. Each runs
against views named after the fleet's tables. Shared CTEs, such as ``user_records``, are defined in
their own files and prepended to the statements that depend on them.
"""

import re
from collections.abc import Iterator, Mapping
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlStatementRegistry(Mapping[str, str]):
    """Maps names to self-contained SQL statements from this package and any extra ``folders``."""

    def __init__(self, *folders: Path):
        roots = [Path(__file__).parent, *folders]
        paths = (path for root in roots for path in root.rglob("*.sql"))
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __getitem__(self, name: str) -> str:
        dependencies, pending = {}, [name]
        while pending:
            cte = pending.pop()
            dependencies[cte] = sorted(
                self._texts.keys() & _TABLE_NAME_PATTERN.findall(self._texts[cte])
            )
            pending += [dep for dep in dependencies[cte] if dep not in dependencies]
        cte_order = TopologicalSorter(dependencies).static_order()
        cte_sql = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{self._texts[cte]})" for cte in cte_order
        )
        return f"WITH {cte_sql}\nSELECT * FROM {name}"

    def __iter__(self) -> Iterator[str]:
        return iter(self._texts)

    def __len__(self) -> int:
        return len(self._texts)
