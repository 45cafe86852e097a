"""CLI for the corpus reports: `python -m wardlight.llm REPORT FOLDER OUTPUT`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from wardlight.llm import reports
from wardlight.session import build_session
from wardlight.sources.folders import store

COMMANDS = {
    report.__name__: report
    for report in (
        reports.benchmark_leak_report,
        reports.exact_duplicate_report,
        reports.formatted_chats,
        reports.near_duplicate_report,
        reports.personal_data_report,
        reports.quality_report,
        reports.repeated_passage_report,
        reports.secret_report,
        reports.source_mix_report,
        reports.token_totals,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "python -m wardlight.llm", description="Report on a text corpus."
    )
    parser.add_argument("report", choices=COMMANDS)
    parser.add_argument("folder", help="a folder of <table>.parquet")
    parser.add_argument(
        "output", help="the report is written to a subfolder of its name"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    store(COMMANDS[args.report](spark, args.folder), f"{args.output}/{args.report}")


if __name__ == "__main__":
    main()
