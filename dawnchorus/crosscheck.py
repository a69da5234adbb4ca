"""Reference queries in plain DuckDB SQL for cross-checking job results on a sample.

Each query is stored next to its job as ``<job>.sql``. It reads the input tables by name and may
use the CTEs in ``plans/shared_relations.sql``. It omits columns with arbitrary values, such as
generated ids. The jobs themselves never run this SQL.
"""

from collections.abc import Callable
from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query so it can run standalone."""
    shared_ctes = (
        files("dawnchorus.plans").joinpath("shared_relations.sql").read_text("utf-8")
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{query}\n)"


def build_job_sql(job: Callable) -> str:
    """Build the complete reference query for a job with its default settings."""
    package = job.__module__.rpartition(".")[0]
    return with_shared_ctes(
        files(package).joinpath(f"{job.__name__}.sql").read_text("utf-8")
    )
