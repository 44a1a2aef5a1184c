"""HTML entity decoding and URL resolution for directory listings."""

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_PATH_REST = rf"(?s)\A((?:{_SCHEME})?(?://[^/?#]*)?)([^?#]*)(.*)"


def unescape_html(text: Column) -> Column:
    """Decode HTML character references such as ``&amp;`` and ``&#233;``.

    Spark cannot decode named entities, so this uses a Python UDF. Only strings that contain
    an ampersand are sent to it.
    """

    @F.arrow_udf(StringType())
    def decode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value and html.unescape(value) for value in texts.to_pylist()], pa.string()
        )

    return F.coalesce(decode(F.when(text.contains("&"), text)), text)


def join_url(base: str, link: str) -> str:
    """Return SQL that resolves an absolute, root-relative or relative link against a base URL (RFC 3986, 5.2.2)."""
    origin, path, _ = _split_url(base)
    return rf"""concat(CASE
        WHEN {link} RLIKE r'\A{_SCHEME}' THEN ''
        WHEN startswith({link}, '//') THEN regexp_extract({base}, r'\A{_SCHEME}', 0)
        WHEN startswith({link}, '/') THEN {origin}
        WHEN startswith({link}, '?') THEN concat({origin}, {path})
        WHEN startswith({link}, '#') OR {link} = '' THEN substring_index({base}, '#', 1)
        ELSE concat({origin}, regexp_replace({path}, r'/[^/]*\z', ''), '/')
    END, {link})"""


def remove_dot_segments(url: str) -> str:
    """Return SQL that resolves ``.`` and ``..`` segments in a URL path (RFC 3986, 5.2.4)."""
    origin, path, suffix = _split_url(url)
    segments = (
        rf"split(substring(regexp_replace({path}, r'(/\.\.?)\z', '$1/'), 2), '/')"
    )
    normalized_path = rf"""aggregate({segments}, '', (so_far, segment) -> CASE segment
        WHEN '.' THEN so_far
        WHEN '..' THEN regexp_replace(so_far, r'/[^/]*\z', '')
        ELSE concat(so_far, '/', segment)
    END)"""
    return f"if(contains({url}, '/.') AND startswith({path}, '/'), concat({origin}, {normalized_path}, {suffix}), {url})"


def _split_url(url: str) -> list[str]:
    return [
        f"regexp_extract({url}, r'{_ORIGIN_PATH_REST}', {group})" for group in (1, 2, 3)
    ]
