"""Command-line interface for the corpus jobs: ``python -m quayside.llm``."""

import argparse
import inspect
from collections.abc import Sequence

from quayside.jobs import get_area_jobs
from quayside.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a data directory, then preview the result or write it to Parquet."""
    jobs = get_area_jobs("llm")
    parser = argparse.ArgumentParser(
        "python -m quayside.llm",
        epilog="\n".join(
            f"{name:26}{inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=list(jobs), metavar="job")
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--output", help="new folder for the result")
    parser.add_argument(
        "--store", help="empty folder for the files that the job makes besides"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    arguments = parser.parse_args(argv)

    job = jobs[arguments.job]
    options = {"output_dir": arguments.store} if arguments.store else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        parser.error(f"{arguments.job} does not take --store")
    result = job(build_session(master=arguments.master), arguments.data, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
