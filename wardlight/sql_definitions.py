"""Reference SQL definitions that reports are tested against.

Each report has a `.sql` file of the same name next to its code, which defines the expected result
in DuckDB SQL and favors clarity over scalability. A file can declare dependencies with a directive
such as `-- uses: portal_events, months`; these are included as common table expressions (CTEs).
"""

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions(Mapping[str, str]):
    """Self-contained SQL statements by name, loaded from this package and any extra directories."""

    def __init__(self, *extra_folders: Path) -> None:
        folders = (Path(__file__).parent, *extra_folders)
        files = (path for folder in folders for path in sorted(folder.rglob("*.sql")))
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in files}

    def __getitem__(self, name: str) -> str:
        ctes = [
            f"{cte} AS (\n{self._texts[cte]})"
            for cte in dict.fromkeys(self._steps(name))
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def __iter__(self) -> Iterator[str]:
        return iter(self._texts)

    def __len__(self) -> int:
        return len(self._texts)

    def _steps(self, name: str) -> Iterator[str]:
        """Yield the names of a definition's transitive dependencies, followed by its own name."""
        for directive in _USES_DIRECTIVE.findall(self._texts[name]):
            for dependency in directive.split(","):
                yield from self._steps(dependency.strip())
        yield name
