"""Read and write the text files passed between jobs: code lists, series, terms, matrices and reports.

For duplicate keys, the last line takes precedence. Readers therefore add ``line_no``, which
increases in read order: by file name, then by position in the file. It comes from the same scan
as the data, so the ordering holds regardless of file splits or task retries.

Writers fail if the output directory exists and write a ``_SUCCESS`` marker on completion.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    inline,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructType

from stormkin.functions.constants import POSITION_BITS
from stormkin.functions.parsing import CSV_DIALECT
from stormkin.functions.records import (
    first_validation_error,
    split_records,
    parse_typed_fields,
)
from stormkin.schemas import MATRIX_SCHEMA, SERIES_SCHEMA, TERMS_SCHEMA
from stormkin.sources.tables import literal_table

VERBATIM_CSV = {
    **CSV_DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Report line format: the airport code, eight hyphens, and the cluster line in square brackets.
REPORT_FORMAT = "%s--------[%s]"

# line_no packs the file index, the split's byte offset and the row index within the task into a decimal.
# Unlike a struct, a single number lets Spark find each key's last line without sorting.
_LINE_NO_SQL = "CAST(file_no * 1e26BD + CAST(split_start AS DECIMAL(16)) * 1e10BD + row_no AS DECIMAL(38))"


def _add_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Prepend a ``line_no`` column to a file scan."""
    # File metadata uses a single slash after the scheme for URIs without a host.
    paths = sorted({path.replace(":///", ":/", 1) for path in scan_df.inputFiles()})
    files_df = literal_table(
        scan_df.sparkSession, "file_no INT, file_path STRING", enumerate(paths)
    )
    with_metadata_df = scan_df.selectExpr(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        f"monotonically_increasing_id() % {2**POSITION_BITS} AS row_no",
    )
    line_no_expr = f"coalesce({_LINE_NO_SQL}, raise_error('cannot place the file ' || file_path)) AS line_no"
    return with_metadata_df.join(files_df, "file_path", "left").selectExpr(
        line_no_expr, *scan_df.columns
    )


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace the text ``value`` of each line by the columns of ``layout``; a malformed line fails the job.

    Malformed is what the validation of stage files calls faulty, whichever columns are used afterwards.
    """
    passthrough_cols = [name for name in lines.columns if name != "value"]
    parsed_cols = [
        column.alias(name) for name, column in parse_typed_fields(schema).items()
    ]
    parsed_df = split_records(lines, "value", len(schema)).select(
        *lines.columns, "fields", *parsed_cols
    )
    error = first_validation_error({name: col(name) for name in schema.names})
    error_message = format_string("malformed line (%s): %s", error, "value")
    validated_record = when(error.isNull(), struct(*schema.names)).otherwise(
        raise_error(error_message)
    )
    # The generator blocks predicate pushdown, so downstream filters cannot drop a line before validation.
    return parsed_df.select(*passthrough_cols, inline(array(validated_record)))


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headerless CSV with ``schema``, in no guaranteed order; a malformed line fails the job."""
    return parse_records(spark.read.text(path), schema)


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """Read ``year,month,day,hour,airport,mean`` lines and add ``line_no``; a malformed line fails the job."""
    return parse_records(_add_line_numbers(spark.read.text(path)), SERIES_SCHEMA)


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read ``year,month,day,hour,a,b,sq_diff`` lines; a malformed line fails the job."""
    return read_records(spark, path, TERMS_SCHEMA)


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read ``a,b,distance`` lines and add ``line_no``; a malformed line fails the job."""
    return parse_records(_add_line_numbers(spark.read.text(path)), MATRIX_SCHEMA)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, such as cluster files, as ``line_no``, ``file_name`` and ``line_text``."""
    return _add_line_numbers(
        spark.read.text(path).selectExpr("_metadata.file_name", "value AS line_text")
    )


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read one untrimmed ``airport`` code per line; a blank line yields an empty code."""
    return spark.read.text(path).withColumnRenamed("value", "airport")


def read_medoids(spark: SparkSession, path: str) -> DataFrame:
    """Read codes like :func:`read_airports`, adding ``line_no`` because medoid order breaks ties."""
    return read_lines(spark, path).selectExpr("line_no", "line_text AS airport")


def _new_folder_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.mode("errorifexists")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def write_records(df: DataFrame, schema: StructType, path: str) -> None:
    """Write the columns of ``schema`` as headerless CSV, preserving codes verbatim."""
    _new_folder_writer(df.select(*schema.names)).options(**VERBATIM_CSV).csv(path)


def write_lines(df: DataFrame, line_col: Column | str, path: str) -> None:
    """Write a single string column as text, one value per line."""
    _new_folder_writer(df.select(line_col)).text(path)


def write_report(classified_df: DataFrame, path: str) -> None:
    """Write ``airport`` and ``cluster_line`` as the lines of a classification report."""
    write_lines(
        classified_df, format_string(REPORT_FORMAT, "airport", "cluster_line"), path
    )
