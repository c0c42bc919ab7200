"""Reference DuckDB SQL for the result of each corpus query, or for its model-independent part."""

from importlib.resources import files


def load_corpus_sql(name: str) -> str:
    """Load the statement in `sql/<name>.sql`, which references the corpus tables by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
