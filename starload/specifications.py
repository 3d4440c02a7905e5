"""Reference DuckDB SQL queries that define each job's expected output for the tests.

A job's query is in the `sql` folder next to its module. `<job>.sql` returns the full result;
`<job>.fixed.sql` returns only the deterministic columns, omitting surrogate keys and estimates. All
queries can reference the source tables by name and the shared CTEs in `sql/common_terms.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_TERMS_PATH = Path(__file__).parent / "sql" / "common_terms.sql"


def with_common_terms(sql: str) -> str:
    """Prepend the shared CTEs to make a query self-contained."""
    return (
        f"{_COMMON_TERMS_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{sql}\n)"
    )


def load_result_sql(job: Callable) -> str | None:
    """Load the reference query for a job's full result, or return None if it has none."""
    return _load_job_sql(job, ".sql")


def load_fixed_columns_sql(job: Callable) -> str | None:
    """Load a job's full reference query, falling back to the query for its deterministic columns."""
    return load_result_sql(job) or _load_job_sql(job, ".fixed.sql")


def _load_job_sql(job: Callable, suffix: str) -> str | None:
    sql_path = (
        Path(inspect.getfile(inspect.unwrap(job))).parent
        / "sql"
        / f"{job.__name__}{suffix}"
    )
    return (
        with_common_terms(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )
