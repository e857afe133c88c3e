"""Command-line interface for listing plans, running a plan, and importing raw crawl files."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields

from playlens.jobs.importing import RawFiles, import_files
from playlens.plans.index import discover_plans
from playlens.scratch import temporary_tables
from playlens.session import get_session
from playlens.sources import formats
from playlens.sources.store import publish

FORMATS = {"parquet": formats.PARQUET, "csv": formats.CSV, "jsonl": formats.JSON_LINES}


def _get_plan_options(plan: Callable) -> list[inspect.Parameter]:
    """Return the plan's parameters, excluding the session and the data directory."""
    return list(inspect.signature(plan).parameters.values())[2:]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def build_parser(
    plans: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("data_dir", help="the folder of Parquet tables")
    common_parser.add_argument(
        "--cores",
        type=int,
        help="run locally on this many cores; leave out under spark-submit",
    )

    parser = argparse.ArgumentParser(
        prog="playlens", description="Game recommendation and usage analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    import_parser = subparsers.add_parser(
        "import",
        parents=[common_parser],
        help="Make a new data folder from raw crawl files.",
    )
    for source in fields(RawFiles):
        import_parser.add_argument(_to_cli_flag(source.name), metavar="PATH")

    for name, plan in (plans or discover_plans()).items():
        plan_parser = subparsers.add_parser(
            name, parents=[common_parser], help=plan.__doc__, description=plan.__doc__
        )
        plan_parser.add_argument(
            "--out", help="store the result here instead of showing its first rows"
        )
        plan_parser.add_argument("--format", choices=FORMATS, default="parquet")
        for option in _get_plan_options(plan):
            plan_parser.add_argument(
                _to_cli_flag(option.name),
                default=option.default,
                type=str if option.annotation.startswith("str") else json.loads,
                nargs="+" if isinstance(option.default, tuple) else None,
                help=None if option.default is None else "default: %(default)s",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, plans: Mapping[str, Callable] | None = None
) -> None:
    """Run the requested command. ``plans`` defaults to the game and playtime plans."""
    plans = plans or discover_plans()
    args = build_parser(plans).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("playlens").setLevel(logging.INFO)
    spark = get_session(args.cores)

    with temporary_tables(spark):
        if args.command == "import":
            raw_files = RawFiles(
                *(getattr(args, source.name) for source in fields(RawFiles))
            )
            import_files(spark, raw_files, args.data_dir)
            return
        plan = plans[args.command]
        result = plan(
            spark,
            args.data_dir,
            **{
                option.name: getattr(args, option.name)
                for option in _get_plan_options(plan)
            },
        )
        if args.out:
            publish(result, args.out, FORMATS[args.format])
        else:
            result.show(40, truncate=40)
