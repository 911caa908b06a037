"""Load the ``.sql`` files that specify job results in DuckDB SQL, independently of the Spark implementation."""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE_DIR / "plans" / "shared_terms.sql"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL specification."""
    return sorted(
        path.stem for path in _PACKAGE_DIR.rglob("*.sql") if path != _SHARED_CTES_PATH
    )


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` in a complete statement that defines the shared CTEs, such as ``history`` and ``cells``."""
    return (
        f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{query}\n)"
    )


def get_job_sql(job_name: str) -> str:
    """Return the SQL for a job with its default parameters. The query expects views named after the input tables."""
    (path,) = _PACKAGE_DIR.rglob(f"{job_name}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8"))
