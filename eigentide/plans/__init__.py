"""Ready-made jobs. Each takes a session and the folder of the input tables, and returns a DataFrame.

Jobs that write also take ``store_dir``, the folder that receives their changes; the input folder is never
touched. Giving the same ``store_dir`` again continues from those changes. The default is a new scratch folder.
"""

from importlib import resources


def get_equivalent_sql(job: str) -> str:
    """A DuckDB query over the input tables that states what a job returns, for the jobs that have one."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{job}.sql")
        .read_text(encoding="utf-8")
    )
