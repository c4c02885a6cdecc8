"""Read and write evaluation questions as delimited text with a header, stored in files or in a table column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.functions.delimited import split_fields, split_records
from passagelab.operators.columns import project, with_row_ids
from passagelab.sources.results import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

DEFAULT_SEPARATOR = ";"

# Allow at most 18 digits so that the id fits in a bigint.
_ID_PATTERN = r"\A[0-9]{1,18}\z"


def write_questions(
    questions: DataFrame, path: str, separator: str = DEFAULT_SEPARATOR
) -> None:
    """Write ``question_id`` and ``question`` to a new directory as CSV files with the header ``id;question``."""
    records = questions.select(F.col("question_id").alias("id"), "question")
    records.write.options(**CSV_WRITE_OPTIONS, sep=separator).csv(path)


def read_questions(
    spark: SparkSession, path: str, separator: str = DEFAULT_SEPARATOR
) -> DataFrame:
    """Read ``question_id``, ``id`` and ``question`` from a file or a directory of files with the same header.

    Columns are matched by name and only ``question`` is required. The files are written by hand, so ``id``
    may be missing or duplicated; ``question_id`` is derived from the record and is always unique.
    """
    records = spark.read.options(
        **CSV_READ_OPTIONS, sep=separator, enforceSchema=False
    ).csv(path)
    if "id" not in records.columns:
        records = records.withColumn("id", F.lit(None))
    return with_row_ids(
        project(records, "id string, question string"), "question_id"
    ).drop("copy_number")


def parse_question_files(
    files: DataFrame, separator: str = DEFAULT_SEPARATOR
) -> DataFrame:
    """Parse each ``file_text`` into rows of ``record_number``, ``id`` and ``question``, passing other columns through.

    Invalid records are returned with a ``reason`` and their ``raw_text``. An invalid file produces one such
    row, with a null record number and its first line as the raw text.
    """
    passthrough_columns = [column for column in files.columns if column != "file_text"]
    header = F.col("header")
    has_required_columns = F.coalesce(
        _occurs_once(header, "id") & _occurs_once(header, "question"), F.lit(False)
    )
    parsed_files = (
        files.select(
            *passthrough_columns, split_records("file_text", separator).alias("records")
        )
        .withColumn("header", split_fields(F.get("records", 0), separator))
        .select(
            *passthrough_columns,
            F.when(header.isNull(), "empty_file")
            .when(~has_required_columns, "bad_header")
            .alias("file_fault"),
            F.array_size(header).alias("n_fields"),
            (F.array_position(header, "id") - 1).cast("int").alias("id_at"),
            (F.array_position(header, "question") - 1).cast("int").alias("question_at"),
            "records",
        )
    )
    is_valid_file = F.col("file_fault").isNull()
    records = (
        parsed_files.select(
            "*", F.posexplode_outer("records").alias("position", "record")
        )
        .where(is_valid_file == (F.coalesce("position", F.lit(0)) > 0))
        .withColumn("fields", split_fields("record", separator))
    )
    raw_id = F.get("fields", F.col("id_at"))
    record_error = F.when(
        F.size("fields") != F.col("n_fields"), "wrong_field_count"
    ).when(~raw_id.rlike(_ID_PATTERN), "bad_id")
    is_valid_record = F.col("reason").isNull()
    return records.withColumn("reason", F.coalesce("file_fault", record_error)).select(
        *passthrough_columns,
        F.when(is_valid_file, F.col("position")).alias("record_number"),
        F.when(is_valid_record, raw_id.try_cast("bigint")).alias("id"),
        F.when(
            is_valid_record, F.nullif(F.get("fields", F.col("question_at")), F.lit(""))
        ).alias("question"),
        "reason",
        F.when(~is_valid_record, F.col("record")).alias("raw_text"),
    )


def _occurs_once(header: Column, name: str) -> Column:
    return F.array_size(header) - F.array_size(F.array_remove(header, name)) == 1
