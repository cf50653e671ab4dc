"""Reference SQL for validating query results on data that fits on one machine.

Each query with an exact result has a ``.sql`` file of the same name next to its module. The SQL targets
DuckDB, expects the input tables to be registered as views, and favours readability over speed.
"""

from importlib import resources

from roadtally.catalog import Query


def get_reference_sql(query: Query) -> str | None:
    """Return the query's complete reference statement, or None if it has no deterministic SQL equivalent."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    views_file = resources.files(__package__) / "shared_views.sql"
    return f"{views_file.read_text('utf-8')}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
