"""Command-line entry point: ``python -m stormkin INPUT OUTPUT JOB [SIDE_FILE ...]``."""

import argparse
from collections.abc import Sequence

from stormkin.jobs.numbered import JOBS, check_arguments, run_job, get_side_file_names
from stormkin.operators.clustering.kmedoids import MAX_ROUNDS
from stormkin.schemas import DEFAULT_RADIUS
from stormkin.session import build_session, enable_progress_logging


def _format_job_help() -> str:
    lines = ["jobs and their side files:"]
    for job, job_fn in JOBS.items():
        lines.append("  " + " ".join([job, *map(str.upper, get_side_file_names(job))]))
        lines.append("      " + job_fn.__doc__.splitlines()[0].replace("``", ""))
    return "\n".join(lines)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, exiting with a non-zero status if it fails."""
    parser = argparse.ArgumentParser(
        prog="stormkin",
        description="Find airports with similar weather delays.",
        epilog=_format_job_help(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("input", help="folder to read")
    parser.add_argument("output", help="folder to write")
    parser.add_argument("job", help="job number or name")
    parser.add_argument(
        "side_files", nargs="*", help="further files or folders that the job reads"
    )
    parser.add_argument(
        "--radius",
        type=float,
        help=f"job 4: neighbour radius (default {DEFAULT_RADIUS:g})",
    )
    parser.add_argument(
        "--max-rounds", type=int, help=f"job 5: most iterations (default {MAX_ROUNDS})"
    )
    args = parser.parse_args(argv)
    options = {"radius": args.radius, "max_rounds": args.max_rounds}
    options = {name: value for name, value in options.items() if value is not None}
    try:
        check_arguments(args.job, args.side_files, options)
    except ValueError as error:
        parser.error(str(error))
    enable_progress_logging()
    spark = build_session(f"stormkin job {args.job}")
    run_job(spark, args.input, args.output, args.job, *args.side_files, **options)


if __name__ == "__main__":
    main()
