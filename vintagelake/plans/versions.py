"""Contents and ordering of data file versions, used by history reports and retention."""

from pyspark.sql import DataFrame

from vintagelake.functions.stamps import with_version_timestamp, strip_timestamp_suffix
from vintagelake.operators.timeline import Timeline
from vintagelake.plans import observations
from vintagelake.storage.scratch import materialize


def contents(delivered: DataFrame) -> DataFrame:
    """Materialize one row per version (``source_file`` and ``stamp``), series and year, with a column per period.

    Invalid rows are excluded, and duplicate keys within a version resolve to the greatest value.
    Validation runs only once, and downstream steps read a fifth as many rows.
    """
    pivoted_df = observations.pivot_periods(
        observations.releases(delivered), "value", "source_file"
    )
    return materialize(with_version_timestamp(pivoted_df), dense=True)


def with_next_stamp(contents_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``next_stamp``, the timestamp of the file's next version, to :func:`contents` rows.

    ``next_stamp`` is null for a file's latest version. Both are null for versions without a timestamp.
    """
    versions_df = (
        contents_df.select("source_file", "stamp")
        .dropna()
        .distinct()
        .withColumn("file_name", strip_timestamp_suffix())
    )
    next_timestamps_df = Timeline.by_time(["file_name"], "stamp").with_next(
        versions_df, "stamp", "next_stamp"
    )
    return contents_df.join(
        materialize(next_timestamps_df.drop("stamp")), "source_file", "left"
    )
