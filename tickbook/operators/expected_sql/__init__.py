"""DuckDB statements stating what some queries return, used as test oracles.

Each file computes one query over the input tables registered as views
under their own names. ``{name}`` placeholders splice in another file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The statement for query ``name``, with placeholders expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    for other in sorted(p.stem for p in _HERE.glob("*.sql")):
        token = "{" + other + "}"
        if token in body:
            body = body.replace(token, expected_sql(other))
    return body


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
