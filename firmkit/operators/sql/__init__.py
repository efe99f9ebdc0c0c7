"""DuckDB SQL stating what some queries return, over tables registered as views.

Each file is named for the query whose result it computes; the tests run it
next to the Spark job. SQL exists only where it can state the whole result.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
