"""Raw layer: land population API responses as files named by fetch timestamp."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vintagelake.functions.documents import is_json
from vintagelake.functions.stamps import add_timestamp_suffix
from vintagelake.operators.timeline import Timeline
from vintagelake.plans.sync import report_failures
from vintagelake.sources.landing import write_files
from vintagelake.storage.lake import Lake
from vintagelake.storage.scratch import materialize

_FAILED = "outcome NOT IN ('landed', 'overwritten')"


def land_responses(
    lake: Lake, responses: DataFrame, counter: Observation | None = None
) -> DataFrame:
    """Write each successful JSON response to ``population_<stamp>.json`` and return the logged outcomes.

    ``outcome`` is http_error, not_json, overwritten (a later response was fetched in the same second),
    landed, or write_failed (file system error). Bodies are validated before anything is written.
    ``counter`` collects the ``rejected`` response count while the outcomes are written.
    """
    file_name = _file_name(F.lit("population"))
    validated_df = materialize(
        responses.select(
            "response_id",
            "url",
            _rejection_reason().alias("rejection"),
            file_name.alias("name"),
        )
    )
    valid_by_path = validated_df.filter("rejection IS NULL").groupBy(
        F.col("name").alias("landed_path")
    )
    write_results_df = _write_responses(
        lake, responses, valid_by_path.agg(F.max("response_id").alias("response_id"))
    )
    outcomes_df = validated_df.join(write_results_df, "response_id", "left").selectExpr(
        "response_id",
        """CASE WHEN rejection IS NOT NULL THEN rejection WHEN error IS NOT NULL THEN 'write_failed'
                WHEN landed_path IS NULL THEN 'overwritten' ELSE 'landed' END AS outcome""",
        "landed_path AS source_file",
        "landed_bytes AS size_bytes",
        "url",
        "error",
    )
    if counter is not None:
        outcomes_df = outcomes_df.observe(
            counter, F.expr(f"count_if({_FAILED}) AS rejected")
        )
    return lake.response_log.append(outcomes_df).rows


def filter_unusable(responses: DataFrame) -> DataFrame:
    """Return the responses that fail validation, with their ``outcome``: http_error or not_json."""
    return responses.select(
        "response_id", "url", _rejection_reason().alias("outcome")
    ).filter("outcome IS NOT NULL")


def filter_rejected(outcomes_df: DataFrame) -> DataFrame:
    """Return only the failed outcomes."""
    return outcomes_df.filter(_FAILED)


def report_rejected(outcomes_df: DataFrame, strict: bool = False) -> DataFrame:
    """Log a warning for any failed outcomes and return them. In strict mode, raise instead of warning."""
    failed_df = filter_rejected(outcomes_df)
    names_df = failed_df.selectExpr(
        "format_string('%s (response %d, %s)', url, response_id, outcome) AS name"
    )
    report_failures("population responses that were rejected", names_df, strict)
    return failed_df


def land_changed_responses(lake: Lake, responses: DataFrame) -> DataFrame:
    """Write a response only if its body differs from the previous response for the same URL.

    Returns one row per accepted response with its ``sha256``, whether it was ``written`` and the ``copy_id``
    of the response whose file holds its content. Change detection resumes from earlier calls and shuffles
    only the digests. File names include the response ID to avoid collisions.
    """
    log_table = lake.audit(
        "response_copies",
        "response_id bigint, url string, fetched_at timestamp, sha256 string, written boolean, copy_id bigint",
    )
    logged_df = log_table.read()
    accepted_df = responses.filter(_rejection_reason().isNull()).selectExpr(
        "response_id", "url", "fetched_at", "sha2(body, 256) AS sha256", "true AS fresh"
    )
    written_df = logged_df.filter("written").selectExpr(
        "response_id", "url", "fetched_at", "sha256", "false AS fresh"
    )
    digests_df = materialize(
        accepted_df.join(logged_df, "response_id", "left_anti").unionByName(written_df)
    )

    timeline = Timeline.by_time(["url"], "fetched_at", "response_id")
    lagged_df = timeline.with_previous(digests_df, "sha256", "before")
    flagged_df = materialize(
        lagged_df.selectExpr("*", "NOT (fresh AND sha256 <=> before) AS written")
    )
    with_last_copy_df = timeline.with_earlier_max(
        flagged_df, F.expr("if(written, struct(fetched_at, response_id), NULL)"), "copy"
    )

    landed_path = _file_name(F.expr("concat('population.', response_id)")).alias(
        "landed_path"
    )
    write_results_df = _write_responses(
        lake,
        responses,
        flagged_df.filter("fresh AND written").select("response_id", landed_path),
    )
    new_responses_df = with_last_copy_df.filter("fresh").join(
        write_results_df.select("response_id", "error"), "response_id", "left"
    )
    log_entries_df = new_responses_df.selectExpr(
        "response_id",
        "url",
        "fetched_at",
        "sha256",
        "if(error IS NULL, written, raise_error(error)) AS written",
        "if(written, response_id, copy.response_id) AS copy_id",
    )
    return log_table.append(log_entries_df).rows


def _rejection_reason() -> Column:
    return F.when(F.expr("NOT http_status <=> 200"), "http_error").when(
        ~is_json(F.col("body")), "not_json"
    )


def _file_name(prefix: Column) -> Column:
    return F.concat(add_timestamp_suffix(prefix, "fetched_at"), F.lit(".json"))


def _write_responses(
    lake: Lake, responses: DataFrame, target_paths_df: DataFrame
) -> DataFrame:
    # Use a sort-merge join: bodies compress so well that Spark could underestimate their size and broadcast them.
    bodies_df = responses.select("response_id", "body").hint("merge")
    return write_files(
        bodies_df.join(target_paths_df, "response_id"), lake.landed_populations
    )
