"""Parse and format version timestamps: the UTC ``_yyyyMMdd_HHmmss`` suffix of a landed file's name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.evaluation import evaluate_once
from vintagelake.functions.utc import SECONDS_PER_DAY, format_utc_timestamp

TIMESTAMP_SUFFIX_PATTERN = r"_[0-9]{8}_[0-9]{6}\z"

# Wrap the digits in a leading 1 and a trailing 0 so that the cast rejects signs and whitespace.
_DIGITS_SQL = """CASE WHEN substring(_ending, 1, 1) = binary('_') AND substring(_ending, 10, 1) = binary('_')
                  AND length(_ending) = 16
    THEN try_cast(concat('1', string(substring(_ending, 2, 8)), string(substring(_ending, 11, 6)), '0') AS BIGINT)
END"""

_FIELD_EXPRESSIONS = {
    "_year": "int(_digits DIV 100000000000 % 10000)",
    "_month": "int(_digits DIV 1000000000 % 100)",
    "_day": "int(_digits DIV 10000000 % 100)",
    "_hour": "_digits DIV 100000 % 100",
    "_minute": "_digits DIV 1000 % 100",
    "_second": "_digits DIV 10 % 100",
}

_TIMESTAMP_SQL = f"""CASE
    WHEN _year < 1 OR _month < 1 OR _month > 12 OR _day < 1 OR _hour > 23 OR _minute > 59 OR _second > 59 THEN NULL
    WHEN _day <= 28 OR _day <= day(last_day(make_date(_year, _month, 1))) THEN timestamp_seconds(
        unix_date(make_date(_year, _month, _day)) * {SECONDS_PER_DAY}L + _hour * 3600 + _minute * 60 + _second)
END"""


def with_version_timestamp(
    df: DataFrame, file_name: Column | str = "source_file"
) -> DataFrame:
    """Add a ``stamp`` column parsed from the timestamp suffix of ``file_name``, null if it is missing or invalid.

    This runs on every bronze row, so it uses integer arithmetic, which is several times cheaper
    than a regular expression followed by a date parser.
    """
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    return (
        df.withColumn("_ending", F.substring(file_name.cast("binary"), -16, 16))
        .withColumn("_digits", F.expr(_DIGITS_SQL))
        .selectExpr(
            "*",
            *(
                f"{expression} AS {field}"
                for field, expression in _FIELD_EXPRESSIONS.items()
            ),
        )
        .withColumn("stamp", evaluate_once(F.expr(_TIMESTAMP_SQL)))
        .drop("_ending", "_digits", *_FIELD_EXPRESSIONS)
    )


def strip_timestamp_suffix(file_name: Column | str = "source_file") -> Column:
    """Strip any suffix in timestamp format, leaving the base name shared by all versions of a file."""
    return F.regexp_replace(file_name, TIMESTAMP_SUFFIX_PATTERN, "")


def strip_json_suffix(file_name: Column | str = "source_file") -> Column:
    """Strip ``.json`` from a snapshot's name so that it ends in its timestamp like other versioned files."""
    return F.regexp_replace(file_name, r"\.json\z", "")


def add_timestamp_suffix(file_name: Column | str, timestamp: Column | str) -> Column:
    """Build a versioned file name: ``<file_name>_<yyyyMMdd_HHmmss>``."""
    return F.concat(
        file_name, F.lit("_"), F.translate(format_utc_timestamp(timestamp), " -:", "_")
    )
