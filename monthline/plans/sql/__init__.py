"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the
Spark jobs on small tables.

Each `<query>.sql` file is a SELECT over the input tables, registered as views under
their names. A first line `-- uses: clean, catalog` makes the shared inputs available
as common table expressions: `clean` (clean_rows.sql) and `catalog`
(catalog_panel.sql, built on clean).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent
SHARED = {"clean": "clean_rows", "catalog": "catalog_panel"}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith("-- uses:"):
        return []
    return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]


def statement(name: str) -> str:
    """The complete SQL statement for one query, shared inputs included."""
    body = _read(name)
    uses = _uses(body)
    if "catalog" in uses and "clean" not in uses:
        uses = ["clean"] + uses
    ctes = [f"{u} AS (\n{_read(SHARED[u])}\n)" for u in ("clean", "catalog") if u in uses]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n)"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED.values())
