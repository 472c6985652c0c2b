"""Single entry point for all folder-to-folder jobs, dispatched by number or name."""

import inspect
import logging
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stormkin.incremental.series import load_delivery
from stormkin.jobs import clustering, inboxes, stages
from stormkin.sources.paths import SharedPath

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A completed pipeline stage, with its output folder and whether it was reused from an earlier run."""

    job_no: int
    name: str
    folder: str
    reused: bool


def run_stages(spark: SparkSession, flights: str, output: str) -> Iterator[Stage]:
    """Run jobs 0 to 3, writing to subfolders of ``output`` and yielding each stage as it completes.

    Completed output is reused, so restarting after an interruption reruns only the unfinished jobs.
    """
    root = SharedPath(spark, output)
    root.claim(flights)

    def run_or_reuse_stage(
        job_no: int, name: str, source: str, *side_files: str
    ) -> Stage:
        folder = (root / name).latest_attempt()
        reused = folder.is_finished()
        if reused:
            log.info("job %d is already finished in %s", job_no, folder.path)
        else:
            run_job(spark, source, folder.path, job_no, *side_files)
        return Stage(job_no, name, folder.path, reused)

    yield (airports := run_or_reuse_stage(0, "airports", flights))
    yield (series := run_or_reuse_stage(1, "series", flights))
    yield (terms := run_or_reuse_stage(2, "terms", series.folder, airports.folder))
    yield run_or_reuse_stage(3, "matrix", terms.folder)


def run_chain(spark: SparkSession, flights: str, output: str) -> list[Stage]:
    """Run jobs 0 to 3 in order, keeping every stage's output and resuming after an interruption."""
    return list(run_stages(spark, flights, output))


JOBS: dict[str, Callable[..., object]] = {
    "0": stages.write_airport_list,
    "1": stages.write_hourly_series,
    "2": stages.write_pair_terms,
    "3": stages.write_distance_matrix,
    "4": clustering.classify_airports,
    "5": clustering.cluster_airports,
    "7": run_chain,
    "matrix": stages.write_matrix_from_flights,
    "clusters": clustering.cluster_flights,
    "members": clustering.list_members,
    "load": load_delivery,
    "update-airports": inboxes.update_airports,
    "update-series": inboxes.update_series,
    "update-daily": inboxes.update_daily_delays,
    "update-episodes": inboxes.update_episodes,
    "update-matrix": inboxes.update_matrix,
    "update-term-sums": inboxes.update_term_sums,
    "update-answers": inboxes.update_answers,
    "update-assignment": inboxes.update_assignment,
}


def get_side_file_names(job: str) -> list[str]:
    """Return the names of the job's required parameters after its input and output folders."""
    parameters = list(inspect.signature(JOBS[job]).parameters.values())[3:]
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def check_arguments(
    job: str, side_files: Collection[str], options: Collection[str] = ()
) -> None:
    """Raise ``ValueError`` for an unknown job, the wrong number of side files, or an unsupported option."""
    if job not in JOBS:
        raise ValueError(f"unknown job {job}; choose from {', '.join(JOBS)}")
    if len(side_files) != len(expected := get_side_file_names(job)):
        raise ValueError(
            f"job {job} takes these side files: {', '.join(expected) or 'none'}"
        )
    for option in options:
        if option not in inspect.signature(JOBS[job]).parameters:
            raise ValueError(f"job {job} has no option {option}")


def run_job(
    spark: SparkSession,
    source: str,
    output: str,
    job: int | str,
    *side_files: str,
    **options: float,
) -> object:
    """Run a job from ``source`` to ``output`` and return its result. Exceptions propagate to the caller."""
    check_arguments(str(job), side_files, options)
    log.info("job %s reads %s and writes %s", job, source, output)
    return JOBS[str(job)](spark, source, output, *side_files, **options)
