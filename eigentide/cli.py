"""Build a command-line interface from modules of job functions."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from eigentide.session import get_or_create_session


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_job(
    program: str,
    description: str,
    jobs: Mapping[str, Callable],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the job named in ``argv``. Job parameters after the session and data directory become CLI options."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, func in jobs.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__.splitlines()[0], description=func.__doc__
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--output",
            help="new folder for the result, as Parquet; by default a preview is shown",
        )
        for param in list(inspect.signature(func).parameters.values())[2:]:
            arg_type = str if param.default is None else type(param.default)
            flag = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(
                flag, type=arg_type, default=param.default, help="default: %(default)s"
            )

    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    result_df = job(get_or_create_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
