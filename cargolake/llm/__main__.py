"""Run one corpus job and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from cargolake.llm.jobs import JOBS
from cargolake.session import build_session
from cargolake.sources.scratch import temporary_steps


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m cargolake.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--corpus", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"cargolake {args.job}")
    with temporary_steps():
        JOBS[args.job](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
