"""CLI entry point: ``python -m eigentide.llm JOB DATA_DIR``. Run with ``--help`` to list the jobs."""

from eigentide.cli import discover_jobs, run_job
from eigentide.llm import jobs

if __name__ == "__main__":
    run_job(
        "eigentide.llm",
        "Prepare a text corpus for training on Spark.",
        discover_jobs(jobs),
    )
