"""Runnable jobs: each reads the raw tables of a folder and returns (and where asked, stores) a report."""

from pathlib import Path


def reference_sql(name: str) -> str:
    """DuckDB statement that states what the report ``name`` returns, over tables registered by name."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
