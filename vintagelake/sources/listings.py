"""Parse the publisher's HTML directory listings.

Inside a page's first ``pre`` element, each file appears as ``9/3/2026 8:30 AM 1204 <a href="...">name</a>``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.evaluation import evaluate_once
from vintagelake.functions.links import join_url, unescape_html, remove_dot_segments
from vintagelake.operators.latest import deduplicate_by_key

_COMMENT = r"(?s)<!--.*?-->"
_PRE_ELEMENT = r"(?is)<pre(?:\s[^>]*)?>.*?(?:</pre\s*>|\z)"
_DETAILS = r"\d{1,2}/\d{1,2}/\d{4}\s++(?:0?[1-9]|1[0-2]):[0-5]\d\s++[AP]M\s++\d++"
_ATTRIBUTE_PIECE = r"""(?:[^>"'\s]++|\s|"[^"]*+"|'[^']*+')"""
_TAG = rf"<(?:!|/?[A-Za-z]{_ATTRIBUTE_PIECE}*+)>"
_ENTRY_PREFIX = rf"(?s){_TAG}\s*+({_DETAILS})\s*+<[aA](\s{_ATTRIBUTE_PIECE}*+)>"
# The lookahead leaves the closing tag unconsumed, since it may be the tag that precedes the next entry.
_ENTRY_IN_LISTING = rf"{_ENTRY_PREFIX}.*?(?=</[aA]\s*(?:>|\z))"
_ENTRY = f"{_ENTRY_PREFIX}(.*)"
# In a URL, "&copy=2" is a query parameter. Only numeric or semicolon-terminated forms are character references.
_PARAMETER_AMPERSAND = "&(?!#|[A-Za-z0-9]+;)"
_HREF = rf"""(?i)\A{_ATTRIBUTE_PIECE}*?\shref\s*=\s*("[^"]*"|'[^']*'|\S+)"""
_QUOTES = r"""\A["']|["']\z"""

# "_details" holds month, day, year, hour, minute, AM or PM, and size.
_LAST_MODIFIED = """try_make_timestamp(
    nullif(int(_details[2]), 0), int(_details[0]), int(_details[1]),
    int(_details[3]) % 12 + if(_details[5] = 'PM', 12, 0), int(_details[4]), 0, 'UTC')"""


def parse_entries(pages_df: DataFrame) -> DataFrame:
    """Parse every page into one row per file entry, keeping duplicates.

    Columns: the page's ``listing_id`` and ``fetched_at``, then ``file_name``, ``last_modified`` (UTC),
    ``size_bytes`` and the absolute ``url``. Parent links, folders and entries with invalid dates are skipped.
    """
    return _explode_entries(_extract_listings(pages_df))


def get_listed_files(pages_df: DataFrame) -> DataFrame:
    """Return the currently published files: one row per file name from each directory's latest valid listing.

    Error pages and pages without a listing are ignored, so an outage does not make files appear deleted.
    """
    latest_listings_df = deduplicate_by_key(
        _extract_listings(pages_df).drop("listing"),
        ["url"],
        ["fetched_at", "listing_id"],
    )
    entries_df = parse_entries(
        pages_df.join(latest_listings_df, "listing_id", "left_semi")
    ).drop("listing_id", "fetched_at")
    return deduplicate_by_key(
        entries_df, ["file_name"], ["last_modified", "size_bytes", "url"]
    )


def _extract_listings(pages_df: DataFrame) -> DataFrame:
    listing = F.regexp_extract(
        F.regexp_replace("html", _COMMENT, "<!>"), _PRE_ELEMENT, 0
    )
    return (
        pages_df.filter("http_status = 200 AND html IS NOT NULL")
        .select(
            "listing_id", "url", "fetched_at", evaluate_once(listing).alias("listing")
        )
        .filter("listing != ''")
    )


def _explode_entries(listings_df: DataFrame) -> DataFrame:
    details, attributes, link_text = (
        F.regexp_extract("_entry", _ENTRY, group) for group in (1, 2, 3)
    )
    parsed_entry = F.struct(
        F.expr(_LAST_MODIFIED).alias("last_modified"),
        F.expr("try_cast(_details[6] AS BIGINT)").alias("size_bytes"),
        F.regexp_extract(attributes, _HREF, 1).alias("href"),
        F.regexp_replace(link_text, "<[^>]*>", "").alias("text"),
    )
    link = F.regexp_replace(
        F.trim(F.regexp_replace("_file.href", _QUOTES, "")),
        _PARAMETER_AMPERSAND,
        "&amp;",
    )
    return (
        listings_df.withColumn(
            "_entry",
            F.explode(F.regexp_extract_all("listing", F.lit(_ENTRY_IN_LISTING), 0)),
        )
        .withColumn("_details", F.split(details, r"[\s/:]+"))
        .withColumn("_file", evaluate_once(parsed_entry))
        .filter(
            "_file.last_modified IS NOT NULL AND _file.size_bytes IS NOT NULL AND _file.href != ''"
        )
        .withColumns(
            {
                "file_name": unescape_html(F.col("_file.text")),
                "_link": unescape_html(link),
            }
        )
        .withColumn("url", F.expr(join_url("url", "_link")))
        .withColumn("url", F.expr(remove_dot_segments("url")))
        .selectExpr(
            "listing_id",
            "fetched_at",
            "file_name",
            "_file.last_modified",
            "_file.size_bytes",
            "url",
        )
    )
