"""Directory listing parsing, landing zone writes and ingestion state."""

import io
from datetime import datetime
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from tests.support.building import (
    make_download,
    read_all_files,
    make_df,
    make_listing_html,
    make_page,
    make_response,
)
from tests.support.comparing import collect_sorted_rows
from vintagelake.plans import responses, sync
from vintagelake.sources import listings, web
from vintagelake.sources.downloads import get_attempted_versions
from vintagelake.sources.landing import write_files

MORNING_TIMESTAMP = "2026-04-01T08:30"


def test_parses_listing_entry_format_variants(spark):
    html = """<!-- <pre> 1/1/2026 1:00 AM 1 <a href="x">comment</a></pre> --><preview></preview>
        <PRE class="files">09/03/2026 12:05 AM 007 <a class="a>b" HREF = 'a b'> spaced </A><br>
        9/3/2026\t12:05 PM\r\n2<a href=../up>q&amp;a &#233;&eacute; &amp;lt;</a>
        9/3/2026 1:00 PM 3 <a href="/get?a=1&amp;b=2"><b>bold</b></a>
        9/3/2026 2:00 PM 4 <a href="g?a=1&copy=2">parameter</a>
        x > 9/3/2026 8:30 AM 1 <a href="x">no tag before</a>
        9/3/2026 13:00 PM 1 <a href="x">no such hour</a>
        2/29/2026 1:00 PM 1 <a href="x">no such day</a>
        on 9/3/2026 1:00 PM 1 <a href="x">five words</a>
        9/3/2026 1:00 PM 1 <a data-href="x">no link</a>
        9/3/2026 1:00 PM 1 <br><a href="x">tag in between</a>
        </PRE><pre> 9/3/2026 1:00 PM 1 <a href="x">second listing</a></pre>"""
    entries_df = listings.parse_entries(
        make_df(spark, [make_page(1, "2026-10-01", html)], "listing_pages")
    )
    assert collect_sorted_rows(entries_df.drop("listing_id", "fetched_at")) == [
        (" spaced ", datetime(2026, 9, 3, 0, 5), 7, "https://files.example/pr/a b"),
        ("bold", datetime(2026, 9, 3, 13), 3, "https://files.example/get?a=1&b=2"),
        (
            "parameter",
            datetime(2026, 9, 3, 14),
            4,
            "https://files.example/pr/g?a=1&copy=2",
        ),
        ("q&a éé &lt;", datetime(2026, 9, 3, 12, 5), 2, "https://files.example/up"),
    ]


def test_landed_versions_are_written_verbatim_and_never_overwritten(spark, lake):
    def land_downloads(*attempts):
        downloads_df = make_df(
            spark,
            [make_download(i, *attempt) for i, attempt in enumerate(attempts)],
            "downloads",
        )
        return sync.land_versions(lake, get_attempted_versions(downloads_df))

    results_df = land_downloads(
        ("a", MORNING_TIMESTAMP, "é\r\n"),
        ("empty", MORNING_TIMESTAMP, ""),
        ("../up", MORNING_TIMESTAMP, "x"),
        ("n" * 300, MORNING_TIMESTAMP, "x"),
    )
    land_downloads(
        ("a", MORNING_TIMESTAMP, "another body"),
        ("a", "2026-05-01", "newer"),
        (":", MORNING_TIMESTAMP, "1"),
        ("%3A", MORNING_TIMESTAMP, "2"),
    )

    assert (
        results_df.filter("landed_path IS NULL").count() == 2
        and results_df.filter("error IS NOT NULL").count() == 1
    )
    assert read_all_files(lake.root / "raw") == {
        "landing/files/%3A/%3A_20260401_083000": b"1",
        "landing/files/%253A/%253A_20260401_083000": b"2",
        "landing/files/a/a_20260401_083000": "é\r\n".encode(),
        "landing/files/a/a_20260501_000000": b"newer",
        "landing/files/empty/empty_20260401_083000": b"",
    }


def test_reported_landing_paths_match_written_files(spark, lake):
    attempts = [
        make_download(i, name, MORNING_TIMESTAMP, name)
        for i, name in enumerate(["notes 8:30", "%3A", "plain"])
    ]
    results = sync.land_versions(
        lake, get_attempted_versions(make_df(spark, attempts, "downloads"))
    ).collect()
    assert {
        row.landed_path: row.file_name.encode() for row in results
    } == read_all_files(lake.landed_files)


def test_failure_report_lists_every_file(spark):
    file_names = [f"file {i:02d}" for i in range(45)]
    with pytest.raises(sync.SyncFailed, match="45 in all") as exc_info:
        sync.report_failures(
            "files", make_df(spark, zip(file_names), "name string"), strict=True
        )
    report_df = spark.read.text(
        str(exc_info.value).rpartition("listed in ")[2].removesuffix(")")
    )
    assert (
        collect_sorted_rows(report_df)
        == collect_sorted_rows(exc_info.value.failures)
        == list(zip(file_names))
    )


def test_landing_task_retry_is_idempotent(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    payloads_df = spark.range(0, 6, numPartitions=2).selectExpr(
        "concat('f/', id) AS landed_path", "string(id) AS body"
    )
    results_df = write_files(payloads_df, lake.landed_files)
    landing_log_df = lake.landing_log.append(
        results_df.mapInArrow(fail_first_attempt, results_df.schema)
    ).rows
    assert collect_sorted_rows(
        landing_log_df.select("landed_path", "landed_bytes")
    ) == [(f"f/{i}", 1) for i in range(6)]
    assert read_all_files(lake.landed_files) == {
        f"f/{i}": str(i).encode() for i in range(6)
    }


def test_partial_sync_records_successes_and_next_run_retries_only_failures(spark, lake):
    html = make_listing_html(("a", "4/1/2026 8:30 AM 1"), ("b", "4/1/2026 8:30 AM 1"))
    listed_df = listings.get_listed_files(
        make_df(spark, [make_page(1, "2026-04-02", html)], "listing_pages")
    )
    fetch_calls = []

    def make_fetcher(*attempts):
        def fetch(requested_df):
            fetch_calls.append([name for name, *_ in collect_sorted_rows(requested_df)])
            return sync.make_replay_fetcher(make_df(spark, attempts, "downloads"))(
                requested_df
            )

        return fetch

    failing_fetcher = make_fetcher(
        make_download(1, "a", MORNING_TIMESTAMP, "1"),
        make_download(2, "b", MORNING_TIMESTAMP, "", 500),
    )
    with pytest.raises(sync.SyncFailed, match="landed: b$"):
        sync.sync_files(lake, listed_df, failing_fetcher, strict=True)
    assert collect_sorted_rows(lake.ingest_state.read()) == [
        ("a", datetime(2026, 4, 1, 8, 30), 1, "https://files.example/pr/a")
    ]

    healthy_fetcher = make_fetcher(
        make_download(3, "a", MORNING_TIMESTAMP, "changed"),
        make_download(4, "b", MORNING_TIMESTAMP, "2"),
    )
    sync.sync_files(lake, listed_df, healthy_fetcher, strict=True)
    sync.sync_files(lake, listed_df, healthy_fetcher, strict=True)
    assert fetch_calls == [["a", "b"], ["b"], []]
    assert read_all_files(lake.landed_files) == {
        "a/a_20260401_083000": b"1",
        "b/b_20260401_083000": b"2",
    }
    assert lake.ingest_state.read().count() == 2


def test_only_json_responses_are_written(spark, lake, caplog):
    rows = [
        make_response(1, MORNING_TIMESTAMP, "[1]"),
        make_response(2, MORNING_TIMESTAMP, " [2] "),
        make_response(3, MORNING_TIMESTAMP, "[3"),
    ]
    outcomes_df = responses.land_responses(lake, make_df(spark, rows, "api_responses"))
    assert read_all_files(lake.landed_responses) == {
        "population/population_20260401_083000.json": b" [2] "
    }
    assert (
        responses.report_rejected(outcomes_df).count() == 1
        and "(response 3, not_json)" in caplog.text
    )
    with pytest.raises(sync.SyncFailed):
        responses.report_rejected(outcomes_df, strict=True)


def test_unchanged_responses_are_skipped_across_runs(spark, lake):
    rows = [
        make_response(month, f"2026-0{month}-01", body)
        for month, body in enumerate(["1", "1", "2", "2", "1"], 1)
    ]
    responses.land_changed_responses(lake, make_df(spark, rows[:3], "api_responses"))
    second_run_df = responses.land_changed_responses(
        lake, make_df(spark, rows, "api_responses")
    )
    assert collect_sorted_rows(
        second_run_df.select("response_id", "written", "copy_id")
    ) == [(4, False, 3), (5, True, 5)]
    assert [
        body for _, body in sorted(read_all_files(lake.landed_populations).items())
    ] == [b"1", b"2", b"1"]


def test_client_sends_contact_in_user_agent_and_returns_failures_without_raising(
    monkeypatch,
):
    def fake_urlopen(request, timeout):
        if request.full_url.endswith("slow"):
            raise TimeoutError
        if "me@example.org" not in request.get_header("User-agent"):
            raise HTTPError(request.full_url, 403, "Forbidden", None, None)
        response = io.BytesIO(b"body")
        response.status = 200
        return response

    monkeypatch.setattr(web.request, "urlopen", fake_urlopen)
    # The contact address is a test placeholder.
    client = web.WebClient("me@example.org")
    assert client.get("https://files.example/a") == (200, b"body")
    assert client.get("https://files.example/slow") == (None, None)
    assert client.get("file:///etc/hostname") == (None, None)
    assert web.WebClient("").get("https://files.example/a") == (403, None)
