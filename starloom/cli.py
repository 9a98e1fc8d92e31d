"""Run any job from the command line. Options are derived from the job's function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from starloom.catalog import BATCH_JOBS, JOBS, STREAMS
from starloom.session import get_or_create_session


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if any("=" not in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _get_argument_kwargs(param: inspect.Parameter) -> dict:
    """Return the ``add_argument`` keyword arguments for a job parameter."""
    if param.name == "run_time":
        return {
            "type": datetime.fromisoformat,
            "help": "default: now; give the same time to resume a run",
        }
    if param.name == "options":
        return {
            "action": _KeyValueAction,
            "nargs": "+",
            "metavar": "NAME=VALUE",
            "required": True,
        }
    converter = {date: date.fromisoformat, int: int, int | None: int, str: str}[
        param.annotation
    ]
    if param.default is param.empty:
        return {"type": converter, "required": True}
    return {"type": converter, "default": param.default, "help": "default: %(default)s"}


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "--input",
        dest="input_dir",
        required=True,
        help="folder of the input tables; only read",
    )
    parser.add_argument(
        "--output",
        dest="output_dir",
        required=job in (*BATCH_JOBS, *STREAMS),
        help="folder of the tables that jobs have written",
    )
    for param in list(inspect.signature(job).parameters.values())[3:]:
        parser.add_argument(
            f"--{param.name.replace('_', '-')}", **_get_argument_kwargs(param)
        )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to a new folder",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print (default: %(default)s)",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Load a star schema and report on its customers."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.partition("\n")[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    save_dir = options.pop("save")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)

    spark = get_or_create_session(f"starloom {job_name}")
    result = JOBS[job_name](spark, **options)
    if save_dir:
        result.write.parquet(save_dir)
        result = spark.read.parquet(save_dir)
    if rows_to_show:
        result.show(rows_to_show)
