"""Command-line interface: ``python -m quayside``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from quayside import jobs
from quayside.defaults import MARKET_CITY, NEW_CUSTOMER_CUTOFF
from quayside.plans.direct import DirectTrack
from quayside.plans.warehouse import Warehouse
from quayside.session import build_session
from quayside.sources.csv_export import ReportExport, write_report
from quayside.storage import files
from quayside.streaming.order_files import OrderFileIngest

_CITY_OPTION = {"help": "the market to report on"}
_CUTOFF_OPTION = {
    "type": date.fromisoformat,
    "help": "the day that separates new from existing customers",
}
_INTERVAL_OPTION = {"help": "keep a stream running at an interval such as '1 minute'"}

# Job-specific options for the run command, keyed by job parameter name.
_JOB_OPTIONS = {
    "city": ("--city", _CITY_OPTION),
    "cutoff": ("--cutoff", _CUTOFF_OPTION),
    "order_ids": (
        "--orders",
        {"nargs": "+", "help": "the ids of the orders to look up"},
    ),
    "output_dir": (
        "--store",
        {"help": "folder in which the job keeps its tables between runs"},
    ),
    "every": ("--every", _INTERVAL_OPTION),
}


def _list_jobs(_: argparse.Namespace) -> None:
    for area in jobs.AREAS:
        print(f"{area}:")
        for name, job in jobs.get_area_jobs(area).items():
            print(f"  {name:36}{inspect.getdoc(job).splitlines()[0]}")


def _get_job_options(job: jobs.Job, arguments: argparse.Namespace) -> dict[str, object]:
    options = {
        name: value for name, value in vars(arguments).items() if name in _JOB_OPTIONS
    }
    job_params = inspect.signature(job).parameters
    if unsupported_flags := [
        _JOB_OPTIONS[name][0] for name in options if name not in job_params
    ]:
        raise SystemExit(
            f"{arguments.job} does not take {' or '.join(unsupported_flags)}."
        )
    return options


def _run_job(arguments: argparse.Namespace) -> None:
    job = jobs.get_all_jobs()[arguments.job]
    options = _get_job_options(job, arguments)
    spark = build_session(master=arguments.master)
    if arguments.output and files.exists(spark, arguments.output):
        raise SystemExit(f"{arguments.output} exists already; name a new folder.")
    result = job(spark, arguments.data, **options)
    if not arguments.output:
        result.show(truncate=False)
    elif arguments.csv:
        write_report(result, arguments.output)
    else:
        result.write.parquet(arguments.output)


def _refresh_warehouse(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(
        build_session(master=arguments.master), arguments.root, arguments.prefix
    )
    exports = warehouse.full_refresh(
        arguments.source,
        arguments.exports,
        arguments.city,
        arguments.cutoff,
        arguments.strict,
        arguments.max_loss,
    )
    for view in exports:
        print(ReportExport(warehouse.spark, arguments.exports, view).folder())


def _run_direct_track(arguments: argparse.Namespace) -> None:
    pipeline = DirectTrack(
        build_session(master=arguments.master), arguments.root, arguments.prefix
    )
    pipeline.full_run(
        arguments.source, arguments.city, arguments.cutoff, arguments.strict
    )
    pipeline.load_outcomes().orderBy("table_name", "outcome").show(50, truncate=False)


def _ingest_order_files(arguments: argparse.Namespace) -> None:
    spark = build_session(master=arguments.master)
    ingest = OrderFileIngest(spark, arguments.inbox, arguments.root)
    ingest.start(arguments.every).awaitTermination()


def _add_track_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="folder with the CSV feeds")
    parser.add_argument("--root", required=True, help="folder for the stored tables")
    parser.add_argument(
        "--prefix", default="", help="put before the catalog namespaces"
    )
    parser.add_argument("--city", default=MARKET_CITY, **_CITY_OPTION)
    parser.add_argument("--cutoff", default=NEW_CUSTOMER_CUTOFF, **_CUTOFF_OPTION)
    parser.add_argument(
        "--strict", action="store_true", help="fail if any line is refused"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quayside", description="Order-fulfilment analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="describe all jobs").set_defaults(
        action=_list_jobs
    )

    run = subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument("job", choices=list(jobs.get_all_jobs()), metavar="job")
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument(
        "--output", help="new folder for the result; without it, show the first rows"
    )
    run.add_argument("--csv", action="store_true", help="write CSV instead of Parquet")
    for name, (flag, kwargs) in _JOB_OPTIONS.items():
        run.add_argument(flag, dest=name, default=argparse.SUPPRESS, **kwargs)
    run.set_defaults(action=_run_job)

    warehouse = subparsers.add_parser(
        "warehouse", help="CSV feeds to bronze, silver, gold, exports"
    )
    _add_track_options(warehouse)
    warehouse.add_argument(
        "--exports", required=True, help="folder for the exported reports"
    )
    warehouse.add_argument(
        "--max-loss",
        type=float,
        help="fail if a greater percentage of a column is unreadable",
    )
    warehouse.set_defaults(action=_refresh_warehouse)

    direct = subparsers.add_parser(
        "direct", help="CSV feeds to constrained tables and reports"
    )
    _add_track_options(direct)
    direct.set_defaults(action=_run_direct_track)

    ingest = subparsers.add_parser(
        "ingest", help="arriving order files to a silver table"
    )
    ingest.add_argument(
        "--inbox", required=True, help="folder in which the CSV files arrive"
    )
    ingest.add_argument(
        "--root", required=True, help="folder for the table and its checkpoint"
    )
    ingest.add_argument("--every", **_INTERVAL_OPTION)
    ingest.set_defaults(action=_ingest_order_files)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    arguments.action(arguments)
