"""Command-line interface: `python -m halfstar JOB --data DIR`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from halfstar import plans, streaming
from halfstar.session import build_session

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}
_OPTION_HELP = {
    "output_dir": "folder for the job's tables; without it they go to scratch storage",
    "model_dir": "output folder of an earlier fit, whose model is used instead of a new one",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
}


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each optional job parameter, inferring its type from the default value."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        default = parameter.default
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            type=type(default) if isinstance(default, int | float) else str,
            nargs="+" if isinstance(default, tuple) else None,
            help=_OPTION_HELP.get(name, "default: %(default)s"),
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Analyse and predict ratings with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--save",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to show (default: %(default)s)"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, save_path, n_rows = (
        options.pop(name) for name in ("job", "data", "save", "show")
    )
    result = JOBS[job_name](build_session(), data_dir, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(n_rows, truncate=60)
