"""Command-line interface: ``python -m tracklake <job> --source <folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from tracklake.jobs import JOBS
from tracklake.plans.daily.run import TASKS
from tracklake.session import build_session, get_object_store_settings
from tracklake.sources.feeds import FEEDS

# Maps each supported job parameter to its CLI flag and argparse settings.
OPTIONS = {
    "source": ("--source", {"help": "folder of the delivered tables"}),
    "lake_root": (
        "--lake",
        {"help": "root of the lake; '{layer}' in it gives each layer its own bucket"},
    ),
    "mirror_root": ("--mirror", {"help": "second location for the usage tables"}),
    "days": (
        "--days",
        {
            "nargs": "+",
            "type": date.fromisoformat,
            "help": "run dates to replace; all if left out",
        },
    ),
    "run_date": ("--day", {"type": date.fromisoformat, "help": "the run date"}),
    "landed_since": (
        "--landed-since",
        {"type": date.fromisoformat, "help": "first UTC day of arrivals to look at"},
    ),
    "resume": (
        "--resume",
        {"action": "store_true", "help": "keep the tasks that an earlier run finished"},
    ),
    "feed": (
        "--feed",
        {"choices": [feed.name for feed in FEEDS], "help": "only this feed"},
    ),
    "task": ("--task", {"choices": list(TASKS), "help": "run only this task"}),
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(prog="tracklake", description="Run one Spark job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        flag, settings = OPTIONS[parameter.name]
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            dest=parameter.name,
            required=required,
            default=parameter.default,
            **settings,
        )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    parser.add_argument(
        "--s3-endpoint", help="URL of a self-hosted store behind s3a:// paths"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the selected job and either write its result to Parquet or display it."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tracklake").setLevel(logging.INFO)
    s3_conf = get_object_store_settings(args.s3_endpoint) if args.s3_endpoint else {}
    spark = build_session(
        f"tracklake {args.job}", args.master, s3_conf | dict(args.conf)
    )

    result_df = jobs[args.job](
        spark, **{name: value for name, value in vars(args).items() if name in OPTIONS}
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
