"""End-to-end tests for the file-based batch jobs, using synthetic input files."""

from itertools import product

import pytest
from pyspark.errors import AnalysisException

from stormkin.__main__ import main
from stormkin.jobs.clustering import RoundLog
from stormkin.jobs.loading import load_flights, load_stage_lines
from stormkin.jobs.numbered import JOBS, run_job
from stormkin.jobs.stages import export_ordered_series
from stormkin.operators.clustering import kmedoids
from stormkin.plans.__main__ import main as run_query
from stormkin.schemas import MATRIX_SCHEMA, SERIES_SCHEMA
from stormkin.session import configured
from tests.examples import (
    AIRPORTS,
    FLIGHT_LINES,
    FLIGHT_MATRIX,
    LINE_MATRIX,
    POINTS,
    SERIES_LINES,
    to_csv_lines,
    read_part_lines,
    write_file,
)
from tests.support import assert_rows_equal, data_dir, collect_rows


@pytest.fixture
def flights(tmp_path):
    write_file(tmp_path / "flights/first.csv", FLIGHT_LINES[:3])
    return write_file(tmp_path / "flights/second.csv", FLIGHT_LINES[3:])


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def line_space(table):
    return kmedoids.Space.of(
        table("airport STRING", zip(POINTS)), [], table(MATRIX_SCHEMA, LINE_MATRIX)
    )


def fail(*_arguments):
    raise OSError("made-up failure")


def test_pipeline_writes_every_stage(spark, flights, output):
    airports, series, terms, matrix = (
        read_part_lines(stage.folder) for stage in run_job(spark, flights, output, 7)
    )
    assert sorted(airports) == AIRPORTS
    assert series == SERIES_LINES
    assert len(terms) == 19
    assert "2008,1,1,8,BOS,ORD,6.25" in terms
    assert sorted(matrix) == to_csv_lines(FLIGHT_MATRIX)


def test_pipeline_propagates_failure_and_resumes_from_failed_stage(
    spark, flights, output, tmp_path, monkeypatch
):
    def write_partial_terms_and_fail(spark, series, output, airports):
        write_file(tmp_path / "output/terms/part-00000.csv", ["2008,1,1,8,BOS,JFK,1.0"])
        fail()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setitem(JOBS, "2", write_partial_terms_and_fail)
        run_job(spark, flights, output, 7)
    stages = run_job(spark, flights, output, 7)
    assert [stage.reused for stage in stages] == [True, True, False, False]
    assert sorted(read_part_lines(stages[3].folder)) == to_csv_lines(FLIGHT_MATRIX)
    assert read_part_lines(f"{output}/terms") == ["2008,1,1,8,BOS,JFK,1.0"]
    assert all(stage.reused for stage in run_job(spark, flights, output, 7))
    with pytest.raises(ValueError, match="other inputs"):
        run_job(spark, str(tmp_path), output, 7)


def test_cli_builds_matrix_directly_from_flights(spark, flights, output):
    main([flights, output, "matrix"])
    assert sorted(read_part_lines(output)) == to_csv_lines(FLIGHT_MATRIX)


def test_cli_chains_clustering_membership_and_classification_jobs(
    spark, tmp_path, output
):
    matrix_dir = write_file(tmp_path / "matrix/m", to_csv_lines(LINE_MATRIX))
    airports_dir = write_file(tmp_path / "airports/a", list("ABCEF"))
    main(
        [
            matrix_dir,
            output,
            "5",
            write_file(tmp_path / "medoids/m", list("AF")),
            airports_dir,
            "--max-rounds",
            "1",
        ]
    )
    assert read_part_lines(f"{output}/round-002") == []
    main(
        [matrix_dir, f"{output}-lines", "members", f"{output}/round-001", airports_dir]
    )
    requests_dir = write_file(tmp_path / "requests/r", ["D"])
    main(
        [
            f"{output}-lines",
            f"{output}-report",
            "4",
            requests_dir,
            matrix_dir,
            "--radius",
            "3",
        ]
    )
    assert read_part_lines(f"{output}-report") == ["D--------[E,F]"]


def test_cli_rejects_option_unsupported_by_job(flights, output):
    with pytest.raises(SystemExit):
        main([flights, output, "0", "--radius", "3"])


def test_query_cli_saves_result_and_side_outputs(spark, output):
    run_query(["load_clean_flights", data_dir("sf0.001"), output])
    row_counts = [
        spark.read.parquet(f"{output}/{name}").count()
        for name in ("result", "files/quarantine")
    ]
    assert (
        sum(row_counts)
        == spark.read.parquet(f"{data_dir('sf0.001')}/flight_lines.parquet").count()
    )
    with pytest.raises(FileExistsError):
        run_query(["nearest_airports", data_dir("sf0.001"), output])


@pytest.mark.parametrize("arguments", [["6"], ["-1"], ["2"], ["0", "extra"]])
def test_rejects_unknown_job_or_wrong_number_of_side_inputs(
    spark, flights, output, arguments
):
    with pytest.raises(ValueError, match="job"):
        run_job(spark, flights, output, *arguments)
    with pytest.raises(SystemExit):
        main([flights, output, *arguments])


@pytest.mark.parametrize(
    "arguments", [[0], [1], [2, "x"], [3], [4, "x", "x"], ["matrix"], ["clusters", "x"]]
)
def test_rejects_existing_output_directory(spark, flights, arguments):
    with pytest.raises(FileExistsError):
        run_job(spark, flights, flights, *arguments)


def test_job_fails_on_missing_input(spark, tmp_path, output):
    with pytest.raises(AnalysisException):
        run_job(spark, str(tmp_path / "nothing"), output, 0)


def test_blank_and_short_lines_produce_empty_airport_code(spark, tmp_path, output):
    run_job(
        spark, write_file(tmp_path / "flights/a.csv", ["", "," * 14 + " x"]), output, 0
    )
    assert sorted(read_part_lines(output)) == ["", " x"]


def test_clustering_writes_each_iteration_and_classification_writes_report(
    spark, tmp_path, output
):
    matrix_dir = write_file(
        tmp_path / "matrix/m",
        to_csv_lines([(a, b, 1500 * d) for a, b, d in LINE_MATRIX]),
    )
    airports_dir = write_file(tmp_path / "airports/a", [*POINTS, "A"])
    medoids_dir = write_file(tmp_path / "medoids/m", ["A", "D", "A"])
    clustering = run_job(spark, matrix_dir, output, 5, medoids_dir, airports_dir)
    assert (clustering.run.rounds, clustering.run.converged) == (2, True)
    assert (
        read_part_lines(f"{output}/round-001")
        == read_part_lines(f"{output}/round-002")
        == ["E", "B"]
    )

    rerun = run_job(
        spark, matrix_dir, f"{output}-again", 5, f"{output}/round-002", airports_dir
    )
    assert (rerun.run.medoids, rerun.run.rounds) == (["E", "B"], 1)

    clusters_dir = write_file(tmp_path / "clusters/c", ["E,F", '"A",B', "E,F"])
    requests_dir = write_file(tmp_path / "requests/r", ["D", "C", "X-1", "D"])
    run_job(spark, clusters_dir, f"{output}-report", 4, requests_dir, matrix_dir)
    expected_report = ['C--------["A",B]', "D--------[E,F]", 'X-1--------["A",B]']
    assert sorted(read_part_lines(f"{output}-report")) == expected_report


def test_clustering_resumes_after_partially_written_iteration(
    spark, line_space, tmp_path, output, monkeypatch
):
    log = RoundLog(spark, output, ["A", "D"])
    assert not log.resume(line_space, max_rounds=1).converged
    write_file(tmp_path / "output/round-002/part-00000.txt", ["F"])
    assert log.resume(line_space).converged
    expected = [
        (iteration, initial, 3, medoid, iteration == 1)
        for iteration in (1, 2)
        for initial, medoid in ("AB", "DE")
    ]
    assert_rows_equal(log.history(), expected)

    monkeypatch.setattr(kmedoids, "elect_medoids", fail)
    assert log.resume(line_space).rounds == 2
    with pytest.raises(ValueError, match="other initial medoids"):
        RoundLog(spark, output, ["D", "A"]).resume(line_space)


def test_failed_iteration_is_not_treated_as_convergence(
    spark, line_space, output, monkeypatch
):
    monkeypatch.setattr(kmedoids, "elect_medoids", fail)
    log = RoundLog(spark, output, ["A", "D"])
    with pytest.raises(OSError, match="made-up"):
        log.resume(line_space)
    assert collect_rows(log.history()) == []


def test_clusters_job_writes_matrix_medoids_and_clusters(
    spark, flights, tmp_path, output
):
    run_job(
        spark,
        flights,
        output,
        "clusters",
        write_file(tmp_path / "medoids/m", ["BOS", "JFK", "SFO"]),
    )
    assert sorted(read_part_lines(f"{output}/matrix")) == to_csv_lines(FLIGHT_MATRIX)
    assert read_part_lines(f"{output}/medoids") == ["BOS", "JFK", "SFO"]
    assert sorted(read_part_lines(f"{output}/clusters")) == [
        "BOS,ORD",
        "JFK",
        "SEA,SFO",
    ]


def test_exported_files_are_globally_sorted(spark, table, output):
    codes = ("", " B", "a")
    rows = [
        (2008, 1, day, hour, code, 0.5)
        for day in (10, 9)
        for code in codes
        for hour in (24, 3)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ordered_df = export_ordered_series(table(SERIES_SCHEMA, rows[::-1]), output)
    assert ordered_df.rdd.getNumPartitions() > 1
    assert read_part_lines(output) == to_csv_lines(rows)
    assert_rows_equal(
        ordered_df, [(*row, line_no) for line_no, row in enumerate(rows, start=1)]
    )


def test_every_raw_line_is_loaded_or_quarantined(spark, table, output):
    lines = [
        (line_no, "a.csv", text) for line_no, text in enumerate([*FLIGHT_LINES, ""])
    ]
    loaded_df = load_flights(
        table("line_no BIGINT, file_name STRING, line_text STRING", lines), output
    )
    assert_rows_equal(loaded_df.select("line_no"), zip([1, 2, 3, 5, 6]))
    reasons = {0: "header", 4: "header", 7: "bad_crs_dep_time", 8: "blank"}
    expected = [
        ("a.csv", line_no, reason, lines[line_no][2])
        for line_no, reason in reasons.items()
    ]
    assert_rows_equal(spark.read.parquet(f"{output}/quarantine"), expected)


def test_valid_stage_lines_are_parsed_and_invalid_lines_keep_raw_text(
    spark, table, output
):
    lines = [
        (1, "series", '"2008",1,1,+8,, -1e1 '),
        (2, "matrix", "A,B,-1"),
        (3, "matrix", '"A,1",B,2'),
    ]
    rejected_df = load_stage_lines(
        table("line_no BIGINT, stage_name STRING, line_text STRING", lines), output
    )
    assert_rows_equal(rejected_df, [(2, "matrix", "negative", "A,B,-1")])
    assert_rows_equal(
        spark.read.parquet(f"{output}/series"), [(1, 2008, 1, 1, 8, "", -10.0)]
    )
    assert_rows_equal(spark.read.parquet(f"{output}/matrix"), [(3, "A,1", "B", 2.0)])
    assert_rows_equal(spark.read.parquet(f"{output}/terms"), [])


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    ("job", "line"),
    [
        *product(("2",), ("", "2008,1,1,1,A,9d", "2008,1,1, 1,A,9")),
        *product(
            ("3", "update-term-sums"), ("", "2008,1,1,1,A,B,9d", "2008,1,1,1,A,B,-9.0")
        ),
        *product(("4", "5"), ("", "A,B,9d", "A,B,-9.0")),
    ],
)
def test_job_fails_on_malformed_line(spark, tmp_path, output, job, line):
    malformed_dir = write_file(tmp_path / "faulty/lines", [line])
    codes_dir = write_file(tmp_path / "codes/list", ["A", "B"])
    inputs_by_job = {
        "2": [malformed_dir, codes_dir],
        "4": [codes_dir, codes_dir, malformed_dir],
        "5": [malformed_dir, codes_dir, codes_dir],
    }
    input_dir, *side_inputs = inputs_by_job.get(job, [malformed_dir])
    with pytest.raises(Exception, match="malformed line"):
        run_job(spark, input_dir, output, job, *side_inputs)
