"""Parse the school directory from raw CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions.csv_fields import (
    field_at,
    field_count,
    has_field_count,
    is_well_formed,
)
from citytally.functions.parsing import empty_to_null, whole_number
from citytally.operators.validation import first_failed_check

# Record layout: the expected field count and the 0-based positions of the fields in use.
DIRECTORY_FIELD_COUNT = 58
FIELD_POSITIONS = {
    "dbn": 0,
    "school_name": 1,
    "boro": 2,
    "bus": 10,
    "subway": 11,
    "total_students": 17,
}

NOT_AVAILABLE = "N/A"


def parse_directory(lines: DataFrame) -> DataFrame:
    """Extract the raw field values from each well-formed line, skipping the header.

    Lines are parsed independently, so an unterminated quote does not affect subsequent lines.
    `total_students` is parsed as an integer, or null if invalid.
    """
    lines = lines.filter(
        (F.col("file_line") > 1) & has_field_count("csv_line", DIRECTORY_FIELD_COUNT)
    )
    fields = {
        name: field_at("csv_line", position)
        for name, position in FIELD_POSITIONS.items()
    }
    fields["total_students"] = whole_number(fields["total_students"])
    return lines.withColumns(fields)


def get_schools_with_enrollment(lines: DataFrame) -> DataFrame:
    """Return schools with a student count, nulling empty strings and `N/A` transit fields."""
    schools = parse_directory(lines).filter(F.col("total_students").isNotNull())
    schools = schools.select("line_no", *FIELD_POSITIONS)
    string_cols = [name for name, dtype in schools.dtypes if dtype == "string"]
    return schools.withColumns(
        {name: empty_to_null(name) for name in string_cols}
    ).replace(NOT_AVAILABLE, None, ["bus", "subway"])


def count_parse_outcomes(lines: DataFrame) -> DataFrame:
    """Count `lines` per file and `outcome`, which is either `parsed` or the rejection reason."""
    rejection_reason = first_failed_check(
        {
            "header": F.col("file_line") > 1,
            "empty": F.col("csv_line") != "",
            "bad_quoting": is_well_formed("csv_line"),
            "too_short": F.col("width") >= DIRECTORY_FIELD_COUNT,
            "too_long": F.col("width") <= DIRECTORY_FIELD_COUNT,
        }
    )
    return (
        lines.withColumn("width", field_count("csv_line"))
        .groupBy(
            "file_name", F.coalesce(rejection_reason, F.lit("parsed")).alias("outcome")
        )
        .agg(F.count("*").alias("lines"))
    )
