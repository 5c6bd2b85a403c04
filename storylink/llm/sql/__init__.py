"""DuckDB reference queries that compute the expected output of deterministic plans on a corpus."""

from pathlib import Path


def expected_sql(plan_name: str) -> str:
    return Path(__file__).with_name(f"{plan_name}.sql").read_text(encoding="utf-8")
