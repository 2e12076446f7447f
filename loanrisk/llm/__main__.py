"""Command-line interface: ``python -m loanrisk.llm REPORT --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from loanrisk.llm import plans
from loanrisk.session import get_session
from loanrisk.sources.filesystem import join
from loanrisk.sources.sinks import write_table

REPORTS = (
    plans.quality_scores,
    plans.jaccard_groups,
    plans.repeated_passages,
    plans.exact_repeats,
    plans.embedding_groups,
    plans.benchmark_contamination,
    plans.personal_data,
    plans.bpe_round_trip,
    plans.export_token_files,
    plans.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report and save it as ``<name>.parquet``, with any other output under ``<name>``."""
    parser = argparse.ArgumentParser(
        prog="loanrisk.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        report_parser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        report_parser.add_argument(
            "--input", required=True, help="the folder of corpus tables"
        )
        report_parser.add_argument(
            "--output", required=True, help="folder for what is written"
        )
        report_parser.set_defaults(report=report)
    args = parser.parse_args(argv)

    report = args.report
    output_path = join(args.output, args.report.__name__)
    report_kwargs = (
        {"output_dir": output_path}
        if "output_dir" in inspect.signature(report).parameters
        else {}
    )
    result = report(
        get_session(f"loanrisk {report.__name__}"), args.input, **report_kwargs
    )
    write_table(result, f"{output_path}.parquet").show(truncate=40)


if __name__ == "__main__":
    main()
