"""CLI entry point: ``python -m eigentide JOB DATA_DIR``. Run with ``--help`` to list the jobs."""

from collections.abc import Callable, Sequence

from eigentide.cli import discover_jobs, run_job
from eigentide.plans import (
    analysis,
    maintenance,
    preparation,
    reduction,
    streams,
    validation,
)


def get_jobs() -> dict[str, Callable]:
    """Return all built-in jobs, keyed by name."""
    return discover_jobs(
        reduction, validation, maintenance, preparation, analysis, streams
    )


def main(argv: Sequence[str] | None = None) -> None:
    run_job("eigentide", "Reduce aligned time series on Spark.", get_jobs(), argv)


if __name__ == "__main__":
    main()
