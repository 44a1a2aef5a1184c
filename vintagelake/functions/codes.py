"""Period constants and helpers for extracting the codes in a series ID."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTERS = ("Q01", "Q02", "Q03", "Q04")
ANNUAL_AVERAGE = "Q05"
PERIODS = (*QUARTERS, ANNUAL_AVERAGE)

# SQL expression for a row's period number (1 to 5).
PERIOD_NUMBER_SQL = "try_cast(substring(period, 3) AS INT)"

# Values of the duration code.
YEAR_OVER_YEAR = "1"
QUARTER_OVER_QUARTER = "2"
INDEX = "3"

SEASONALLY_ADJUSTED = "S"

SERIES_ID_PATTERN = "PR[SU][0-9]{8}"


class SeriesIdField(NamedTuple):
    """The position of a code in a series ID and its column name in published tables."""

    column: str
    start: int
    length: int


# Layout of a series ID after the "PR" prefix, keyed by each code's lookup table.
SERIES_ID_LAYOUT = {
    "seasonal": SeriesIdField("season_code", 3, 1),
    "sector": SeriesIdField("sector_code", 4, 4),
    "class": SeriesIdField("class_code", 8, 1),
    "measure": SeriesIdField("measure_code", 9, 2),
    "duration": SeriesIdField("duration_code", 11, 1),
}


def extract_code(kind: str, series_id: Column | str = "series_id") -> Column:
    """Extract one code from a series ID, as a string to preserve leading zeros."""
    field = SERIES_ID_LAYOUT[kind]
    return F.substring(series_id, field.start, field.length)


def explode_codes() -> Column:
    """Explode ``series_id`` into a row for each of its five codes, with the columns ``kind`` and ``code``."""
    map_args = (
        column
        for kind in SERIES_ID_LAYOUT
        for column in (F.lit(kind), extract_code(kind))
    )
    return F.explode(F.create_map(*map_args)).alias("kind", "code")


def decode_series_id(*kinds: str) -> dict[str, Column]:
    """Return the code columns of the given kinds (default: all five) as a mapping for ``withColumns``."""
    return {
        SERIES_ID_LAYOUT[kind].column: extract_code(kind)
        for kind in kinds or SERIES_ID_LAYOUT
    }
