"""Reference SQL for the jobs, used to test them against an independent engine.

Each ``<job>.sql`` file lies beside the code of its job and states, in plain
SQL over the landed tables (registered as views under their table names), what
the job returns. A file may start with ``-- uses: a, b``: the statements of
those files are then available to it as common table expressions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(_files())


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:") :].split(",") if n.strip()]
    return []


def _order(name: str, seen: list[str], path: tuple[str, ...] = ()) -> None:
    if name in path:
        raise ValueError(f"reference SQL uses itself: {' -> '.join(path + (name,))}")
    for dep in _uses(_files()[name].read_text()):
        _order(dep, seen, path + (name,))
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``, dependencies inlined as CTEs."""
    if name not in _files():
        raise KeyError(f"no reference SQL for {name!r}")
    order: list[str] = []
    _order(name, order)
    body = _files()[name].read_text().strip().rstrip(";")
    deps = order[:-1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_files()[d].read_text().strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
