"""Plain-SQL statements of what the queries compute, runnable in DuckDB over
the source tables registered as views under their names.

They are written independently of the DataFrame code (often in the naive
join-then-aggregate shape) and serve as its test.  A statement whose first
line is ``-- uses: a, b`` reads the results of other statements, which are
inlined as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _raw(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """The full statement for ``name`` with its inputs inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_raw(n)):
            visit(dep)
            if dep not in order:
                order.append(dep)

    visit(name)
    body = _raw(name).strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_raw(dep).strip().rstrip(';')}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
