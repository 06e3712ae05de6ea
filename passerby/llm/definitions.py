"""Reference DuckDB SQL implementations of selected reports in ``queries``, intended for small tables."""

from importlib.resources import files


def definition(report_name: str) -> str:
    """Load the reference SQL for ``report_name``. The query reads views named after the input tables."""
    return (files("passerby.llm") / "sql" / f"{report_name}.sql").read_text(
        encoding="utf-8"
    )
