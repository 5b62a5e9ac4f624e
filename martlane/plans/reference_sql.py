"""Plain SQL statements of what several queries return, for cross-checking.

Each ``sql/<query>.sql`` file states one query's result in portable SQL over
the raw tables (as named views), independently of the DataFrame code. The
statements are assembled with shared definitions of the mart rows, so a test
can run them in another SQL engine and compare results with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Shared row sets every statement may refer to, in dependency order.
SHARED = (("sales_feed_rows", "sales_feed_rows"),
          ("sales", "sales_mart_rows"),
          ("stock", "stock_mart_rows"))


def _strip_comments(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    shared = {f for _, f in SHARED}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in shared)


def reference_sql(name: str) -> str:
    """The self-contained statement for query ``name``."""
    body = _strip_comments((SQL_DIR / f"{name}.sql").read_text())
    ctes = ",\n".join(f"{alias} AS (\n{_strip_comments((SQL_DIR / f'{file}.sql').read_text())}\n)"
                      for alias, file in SHARED)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
