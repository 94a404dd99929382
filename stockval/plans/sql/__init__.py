"""Reference DuckDB SQL that defines each job's expected output with its default options.

The queries implement the definitions literally, for example by joining every count to all of its
earlier purchases. They are easy to verify but do not scale to large data. The tests compare job
output against them; the jobs themselves never use them.
"""

from __future__ import annotations

from importlib import resources
from string import Template

# DuckDB divides decimals as doubles. Use integer arithmetic to divide the ``dividend`` column by
# ``divisor`` instead, rounding half away from zero to six decimal places.
_DIVIDEND = "replace(dividend::DECIMAL(38,8)::VARCHAR, '.', '')::HUGEINT"
_DIVISOR = "nullif((divisor * 100)::HUGEINT, 0)"
EXACT_QUOTIENT = f"""((sign(dividend) * sign(divisor)
    * ((2 * abs({_DIVIDEND}) + abs({_DIVISOR})) // (2 * abs({_DIVISOR}))))::DECIMAL(31,0)
    * 0.000001)::DECIMAL(38,6)"""

# CTEs available to every query. Each group is defined in a ``shared_NAME.sql`` file.
_SHARED_FRAGMENTS = ("valuation", "returns", "feeds", "archive")


def _read_sql_file(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text()


def list_defined_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    filenames = (file.name for file in resources.files(__name__).iterdir())
    query_names = (
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )
    return sorted(name for name in query_names if not name.startswith("shared_"))


def render_job_sql(job_name: str) -> str:
    """Render a job's reference query, which reads from views named after the tables.

    In a SQL template, ``$quotient`` expands to ``EXACT_QUOTIENT``. ``$valuation`` and the other
    shared placeholders inline those CTEs again, so a query can apply them to its own ledger.
    ``$runs`` expands to the CTEs that load the feeds month by month.
    """

    def render_template(name: str, **substitutions: str) -> str:
        return Template(_read_sql_file(name)).substitute(
            quotient=EXACT_QUOTIENT, **substitutions
        )

    shared_ctes = {
        name: render_template(f"shared_{name}") for name in _SHARED_FRAGMENTS
    }
    return f"""WITH
purchase AS (FROM purchase_line JOIN purchase_header USING (purchase_header_id)),
stock_count AS (FROM inventory),
{", ".join(shared_ctes.values())}
FROM (
{render_template(job_name, runs=render_template("shared_runs", **shared_ctes), **shared_ctes)})"""
