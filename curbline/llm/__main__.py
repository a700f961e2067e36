"""Run a corpus job on a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from curbline.llm import queries
from curbline.session import build_session, local_settings


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, start a Spark session and run the selected job."""
    jobs = {
        name: job
        for name, job in inspect.getmembers(queries, inspect.isfunction)
        if job.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="curbline.llm",
        description=__doc__,
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--local-cores", type=int, metavar="N", help="run on this machine"
    )
    options = parser.parse_args(argv)
    settings = local_settings(options.local_cores) if options.local_cores else {}
    spark = build_session(f"curbline {options.job}", settings)
    jobs[options.job](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
