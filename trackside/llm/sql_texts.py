"""DuckDB reference queries for validating the exact corpus jobs on a small sample."""

from importlib.resources import files


def get_corpus_sql(name: str) -> str:
    """Load the named SQL query, which runs against views of the corpus tables."""
    return (
        files("trackside.llm").joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    )
