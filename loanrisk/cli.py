"""Command-line interface: ``python -m loanrisk JOB --input FOLDER [--output FOLDER]``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from loanrisk.plans import catalog
from loanrisk.schemas import MODELING_YEAR
from loanrisk.session import get_session
from loanrisk.sources.filesystem import join
from loanrisk.sources.inputs import Inputs
from loanrisk.sources.sinks import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or report and show the first rows of its result.

    A job writes its own files to ``--output``; a report is saved there as ``<name>.parquet``.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanrisk").setLevel(logging.INFO)
    spark = get_session(f"loanrisk {args.job}", dict(args.conf))

    plan = catalog()[args.job]
    plan_kwargs = {
        param.name: getattr(args, param.name) for param in _get_plan_parameters(plan)
    }
    input_kwargs = {
        field.name: getattr(args, field.name)
        for field in dataclasses.fields(Inputs)[1:]
    }
    result = plan(spark, Inputs(spark, **input_kwargs), **plan_kwargs)
    if args.output_dir and "output_dir" not in plan_kwargs:
        result = write_table(result, join(args.output_dir, f"{args.job}.parquet"))
    result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanrisk",
        description="Credit risk jobs and reports for mortgage portfolios.",
    )
    parser.set_defaults(files_per_batch=None)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, plan in catalog().items():
        description = inspect.getdoc(plan)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_common_options(job_parser)
        for param in _get_plan_parameters(plan):
            _add_plan_argument(job_parser, param)
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", dest="folder", required=True, help="the input tables or files"
    )
    parser.add_argument(
        "--output", dest="output_dir", help="folder for what is written"
    )
    parser.add_argument(
        "--model", dest="model_dir", help="folder of a trained model to score with"
    )
    parser.add_argument(
        "--panel", dest="panel_dir", help="read the panel that a monthly load keeps"
    )
    parser.add_argument("--panel-table", help="read the panel from this catalog table")
    parser.add_argument(
        "--year", type=int, default=MODELING_YEAR, help="the modelling year"
    )
    parser.add_argument(
        "--all-years",
        dest="year",
        action="store_const",
        help="use the macro months of every year",
    )
    parser.add_argument(
        "--conf",
        type=_parse_spark_conf,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be given several times",
    )


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _get_plan_parameters(plan: Callable) -> list[inspect.Parameter]:
    """Return a plan's parameters, excluding the leading session and source."""
    return list(inspect.signature(plan).parameters.values())[2:]


def _add_plan_argument(
    parser: argparse.ArgumentParser, param: inspect.Parameter
) -> None:
    flag = "--" + param.name.replace("_", "-")
    default = param.default
    if param.name == "checkpoint_dir":
        parser.add_argument(
            "--checkpoint", dest=param.name, help="folder for the stream's progress"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that have landed"
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        default_text = " ".join(map(str, default))
        parser.add_argument(
            flag,
            nargs="+",
            type=type(default[0]),
            default=default,
            help=f"default: {default_text}",
        )
    elif param.name != "output_dir":
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default!r}"
        )
