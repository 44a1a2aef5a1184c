"""End-to-end CLI tests for the daily job on a persistent lake, using a local mirror of both sources."""

import grp
import json
import os
import stat

import pytest

from tests.support.building import (
    POPULATION_COLUMNS,
    SERIES_ID,
    make_listing_html,
    to_local_path,
    make_population_record,
)
from tests.support.comparing import collect_sorted_rows
from vintagelake.cli import main
from vintagelake.plans import access, catalog, gold


@pytest.fixture
def run_daily(lake, tmp_path):
    """Return a function that publishes files to the mirror as of a date and runs the daily job against them."""
    mirror = tmp_path / "mirror"
    mirror.mkdir()
    (mirror / "people.json").write_text(
        json.dumps(
            {"columns": POPULATION_COLUMNS, "data": [make_population_record(2020, 500)]}
        )
    )

    def run(date: str, files: dict[str, str | None], *extra_args: str) -> int:
        (mirror / "index.html").write_text(
            make_listing_html(*((name, f"{date} 8:30 AM 1") for name in files))
        )
        for name, content in files.items():
            if content is not None:
                (mirror / name).write_text(content)
        source_args = [
            "--directory",
            (mirror / "index.html").as_uri(),
            "--population",
            (mirror / "people.json").as_uri(),
        ]
        # The contact address is a placeholder.
        return main(
            [
                "daily",
                lake.root.path,
                *source_args,
                "--contact",
                "me@example.org",
                "--pause",
                "0",
                *extra_args,
            ]
        )

    return run


def best_year(lake):
    return collect_sorted_rows(
        gold.BEST_YEAR.table(lake).read().select("year", "total", "seasonal_text")
    )


def test_grant_read_limits_access_to_current_and_future_gold_tables(spark, lake):
    group = grp.getgrgid(os.getgid()).gr_name
    lake.set_up().table("silver", "private").replace(spark.range(1))
    for _ in range(2):
        assert access.grant_read(lake, group) == {
            "raw",
            "bronze",
            "silver",
            "gold",
            "audit",
        }
    lake.table("gold", "later").replace(spark.range(3))

    modes = {
        name: stat.S_IMODE(to_local_path(lake.root / name).stat().st_mode)
        for name in lake.root.names()
    }
    assert modes == {
        "raw": 0o700,
        "bronze": 0o700,
        "silver": 0o700,
        "audit": 0o700,
        "gold": 0o750,
    }
    assert access.list_grants(lake) == [(group, "gold")]
    assert collect_sorted_rows(
        access.report_access(lake, group).select("table_name", "granted", "access")
    ) == [
        ("ingest_state", False, "none"),
        ("later", True, "read"),
        ("private", False, "none"),
    ]
    to_local_path(lake.root / "silver").chmod(0o707)
    assert (lake.root / "silver").access_of("strangers") == "write"
    assert (lake.root / "gold").access_of("strangers") == "none"


def test_grant_read_rejects_malformed_group_name(lake):
    with pytest.raises(ValueError):
        access.grant_read(lake, "analysts:rwx,other")
