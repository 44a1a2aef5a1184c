"""Small, fully synthetic input tables with many invalid records, ties and boundary cases."""

import json
import random

from tests.support.building import (
    HEADER,
    POPULATION_COLUMNS,
    SERIES_ID,
    parse_utc,
    make_data_file,
    data_line,
    make_download,
    make_listing_html,
    make_observation,
    make_page,
    make_population_record,
    make_response,
    make_snapshot,
)
from vintagelake.datasets import SERIES
from vintagelake.functions.codes import PERIODS

INDEX_SERIES_ID = "PRU12345093"
VALID_NUMBERS = ["+.5", "5.", "-0.0", " 1.5e2 ", "007", "1E-3"]
INVALID_NUMBERS = [
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "1,204.5",
    "-",
    ".",
    "",
    "\t1",
    "1\n",
    "٣",
    None,
]
INVALID_SERIES_IDS = [
    "prs30006032",
    "PRS30006032\u00a0",
    "\tPRS30006032",
    "PRS30006032\n",
    "PRS3000603",
    "series_id",
    None,
]
INVALID_TIMESTAMP_SUFFIXES = [
    "",
    "_20230229_083000",
    "_20240101_240000",
    "_20240101_083060",
    "_2024-101_083000",
    "_20240101_083000x",
]


def tables() -> dict[str, list]:
    return {
        "all_data": _make_regular_versions(seed=1) + _make_edge_case_observations(),
        "current_data": _make_regular_versions(seed=2, first_year=2022)
        + _make_edge_case_observations()[::2],
        "series_catalog": _make_series(),
        "code_lookups": _make_lookups(),
        "population_snapshots": _make_snapshots(),
        "listing_pages": _make_pages(),
        "ingest_state": _make_sync_state(),
        "downloads": _make_downloads(),
        "api_responses": _make_responses(),
    }


def _make_regular_versions(seed: int, first_year: int = 2019) -> list[dict]:
    """Build versions of two overlapping files that update, delete and reinsert keys, including late arrivals."""
    rng = random.Random(seed)
    landed_at_by_version = {
        "_20230301_083000": "2023-12-31T23:59:59.999999",
        "_20240229_235959": "2024-01-01",
        ".7_20240229_235959": "2024-01-01",
        "_20240701_000000": "2025-12-01",
        "_20240630_235959": "2025-12-02",
        ".7_20250101_000000": "2025-11-30T23:59:59",
    }
    return [
        make_observation(
            value,
            str(year),
            period,
            series=series,
            version=version,
            landed_at=parse_utc(landed_at),
        )
        for version, landed_at in landed_at_by_version.items()
        for series in (SERIES_ID, INDEX_SERIES_ID, "PRU12345091", "PRS99990012")
        for year in range(first_year, 2025)
        for period in PERIODS
        if (
            value := rng.choice(
                ["0", "1.5", "1.50", "2.25", "-3", "4", "5.125", "900", "", "", ""]
            )
        )
    ]


def _make_edge_case_observations() -> list[dict]:
    latest_version = "_20250601_120000"
    rows = [
        make_observation(value, str(1990 + i), version=latest_version)
        for i, value in enumerate(VALID_NUMBERS + INVALID_NUMBERS)
    ]
    rows += [
        make_observation(series=series, version=".8_20250101_000000")
        for series in INVALID_SERIES_IDS
    ]
    rows += [
        make_observation(year=year, version=latest_version)
        for year in (" 0000", "9999", "+202", "20201", "20.1", None)
    ]
    rows += [
        make_observation(period=period, version=latest_version)
        for period in (" Q02 ", "Q06", "q01", "Qxx", None)
    ]
    rows += [
        make_observation(str(i), "1980", version=version)
        for i, version in enumerate(INVALID_TIMESTAMP_SUFFIXES)
    ]
    rows += [
        make_observation("7", "1981", footnote_codes=codes)
        for codes in (None, "  ", " A, B ,A,,", "A")
    ]
    rows += [
        make_observation("7", "1982", footnote_codes=codes) for codes in (None, "  ")
    ]
    for year in ("2019", "2022", "2023"):
        rows += [
            make_observation("2", year, period, series="PRS00000003")
            for period in PERIODS
        ]
    rows += [
        make_observation("99", _rescued_data="surplus"),
        make_observation(
            "3", period="Q05", series="PRS55555555", landed_at=parse_utc("2026-01-01")
        ),
        make_observation("0.1", "2001", series="PRS77777777"),
        make_observation("0.2", "2001", "Q02", series="PRS77777777"),
        make_observation(
            "0.3",
            "2002",
            series="PRS77777777",
            version="_20200101_000000_20210101_000000",
        ),
        make_observation("7", "1981", landed_at=parse_utc("2025-12-03")),
    ]
    return rows + rows[:3]


def _make_series() -> list[tuple]:
    def make_row(
        series,
        suffix,
        sector="3000",
        measure="03",
        base="-",
        begin="2019",
        end="2024",
        rescued=None,
    ):
        fields = (
            series,
            sector,
            "6",
            measure,
            "2",
            "S",
            base,
            None,
            begin,
            "Q01",
            end,
            "Q04",
        )
        return (*fields, rescued, f"pr.series{suffix}", parse_utc("2024-06-01"))

    return [
        make_row(
            f"{SERIES_ID}  ", "_20240101_000000", base=" - ", begin="+0", end=" 9999"
        ),
        make_row(SERIES_ID, "_20230101_000000", sector="300"),
        make_row(SERIES_ID, "_20250101_000000", rescued="surplus"),
        make_row(SERIES_ID, "_20250101_000000", measure="3"),
        make_row(INDEX_SERIES_ID, "_20240101_000000", sector=None, base="2017"),
        make_row(
            INDEX_SERIES_ID, "_20240101_000000", sector="  ", begin="9", end="20.5"
        ),
        make_row(
            INDEX_SERIES_ID, "_20240101_000000", sector="", begin="10", end="2147483648"
        ),
        make_row("PRS20001111", "", begin="FY19"),
        make_row(None, "_20240101_000000"),
    ]


def _make_lookups() -> list[tuple]:
    def make_row(
        kind,
        code,
        label,
        level=None,
        order=None,
        suffix="_20240101_000000",
        rescued=None,
    ):
        abbr = " QTR " if kind in ("period", "class") else None
        return (
            kind,
            code,
            label,
            abbr,
            level,
            level and "T",
            order,
            rescued,
            f"pr.{kind}{suffix}",
            parse_utc("2024-06-01"),
        )

    return [
        make_row("sector", "1000", "Indented root", "2", "1"),
        make_row("sector", "2000", "Root", "0", "2"),
        make_row("sector", "3000", ' "Quoted" é ', "3", "3"),
        make_row("sector", "3000", "Older name", "1", "9", suffix="_20230101_000000"),
        make_row("sector", " 1234 ", "", "1", "5000"),
        make_row("sector", "1235", "Same place", "2", "5000"),
        make_row("sector", "4000", "Negative", "-1", "2147483647"),
        make_row("sector", "5000", "No level", "top", "7"),
        make_row("measure", "3", "Lost zero"),
        make_row("measure", "09", None),
        make_row("measure", "09", "Later left blank", suffix="_20230101_000000"),
        make_row("measure", "09", None, suffix="_20220101_000000"),
        make_row("measure", "09", "Has no stamp", suffix=""),
        make_row("class", "6", "～"),
        make_row("class", "6", "\U0001f600"),
        make_row("duration", "2", "Rescued", rescued="surplus"),
        make_row("seasonal", "S", "Adjusted"),
        make_row("Seasonal", "U", "Unknown kind"),
        make_row("period", "Q01", "First quarter"),
        make_row("footnote", "A", "Amended", "1", "1"),
        make_row("footnote", None, "No code"),
    ]


def _make_snapshots() -> list[dict]:
    populations = [
        "5120",
        " 5120.9 ",
        "5.12E+03",
        "0.9",
        "-4",
        "n/a",
        "1e19",
        "9007199254740993",
        "NaN",
        None,
    ]
    return [
        make_snapshot(
            "20240101_000000",
            [
                make_population_record(str(year), str(year**2))
                for year in (2012, 2013, 2018, 2019, 2022, 2023)
            ],
        ),
        make_snapshot(
            "20240201_000000",
            [
                make_population_record("2013", "77", nation=None),
                make_population_record(" +2013", "77", nation=" A "),
                None,
            ],
        ),
        make_snapshot(
            "20240231_000000",
            [
                make_population_record("2013", "999999999"),
                make_population_record("2014", "5"),
            ],
        ),
        make_snapshot(
            "20240301_000000",
            [
                make_population_record(str(2010 + i), population, " B ")
                for i, population in enumerate(populations)
            ],
        ),
        make_snapshot(
            "20240302_000000",
            [
                make_population_record("2019", "5", ""),
                make_population_record("2019", "5", "b"),
                make_population_record("2019", "5", None),
            ],
        ),
        make_snapshot(
            "20240303_000000",
            [
                make_population_record("-2", "5", "C"),
                make_population_record("2", "9", "C"),
                make_population_record("2.0", "7", "C"),
                {},
            ],
        ),
        make_snapshot(
            "20240304_000000",
            [make_population_record("2018", "6", nation=None)],
            columns=POPULATION_COLUMNS[::-1],
        ),
        make_snapshot(
            "20250101_000000",
            [make_population_record("2013", "1")],
            _rescued_data="surplus",
        ),
        make_snapshot(
            "20250102_000000",
            [make_population_record("2013", "2")],
            columns=[*POPULATION_COLUMNS, "Year"],
        ),
        make_snapshot(
            "20250103_000000",
            [make_population_record("2013", "3")],
            columns=[*POPULATION_COLUMNS[:3], None],
        ),
        make_snapshot("20250104_000000", [], columns=None),
        make_snapshot("20250105_000000", None),
    ]


def _make_pages() -> list[dict]:
    old_html = make_listing_html(
        ("pr.data.1.AllData", "1/5/2026 8:30 AM 10"),
        ("pr.gone", "01/05/2026 12:05 PM 0"),
    )
    new_html = make_listing_html(
        ("pr.data.1.AllData", "3/1/2026 12:00 AM 123"),
        ("pr.data.1.AllData", "3/1/2026 12:00 AM 99"),
        ("pr.data.1.AllData.1", "4/1/2026 8:30 AM 1"),
        ("pr.sector", "4/1/2026 8:30 AM 9999"),
        ("pr.series", "4/1/2026 8:30 AM 5"),
        ("pr.class", "4/1/2026 8:30 AM 5"),
        ("pr.notes.2", "4/1/2026 8:30 AM 2"),
        (".hidden", "4/1/2026 8:30 AM 5"),
        ("impossible", "2/30/2026 8:30 AM 5"),
        ("folder", "4/1/2026 8:30 AM &lt;dir&gt;"),
    )
    return [
        make_page(1, "2026-01-06", old_html),
        make_page(2, "2026-04-02", old_html),
        make_page(3, "2026-04-02", new_html),
        make_page(4, "2026-05-01", old_html, status=503),
        make_page(
            5,
            "2026-05-02",
            '<p>No listing</p> 1/2/2026 9:00 AM 77 <a href="/help">help</a>',
        ),
        make_page(6, "2026-05-03", None),
        make_page(
            7,
            "2026-02-01",
            make_listing_html(("pr.series", "5/1/2026 8:30 AM 5")),
            url="https://files.example/other/",
        ),
        make_page(8, "2026-03-01", "<pre></pre>", url="https://files.example/other/"),
    ]


def _make_sync_state() -> list[tuple]:
    return [
        (
            "pr.data.1.AllData",
            parse_utc("2026-01-05T08:30"),
            10,
            "https://files.example/old",
        ),
        ("pr.series", parse_utc("2026-07-02"), None, None),
        ("pr.sector", None, 5, None),
        ("pr.class", parse_utc("2026-03-30T23:59:59"), 5, None),
        ("pr.gone", parse_utc("2026-03-31"), None, None),
        ("pr.series.1.2", None, 3, None),
        ("", parse_utc("1969-12-31T23:59:59.5"), 0, ""),
    ]


def _make_downloads() -> list[dict]:
    line = data_line()
    full_history_bodies = [
        make_data_file(
            data_line("8", "2026", footnotes='"P'),
            line,
            line,
            header=HEADER.upper(),
            end="\r\n",
        ),
        "\n\r\n"
        + make_data_file(line, "", data_line("2", "2026", footnotes="a\rb")).rstrip(
            "\n"
        ),
        make_data_file(line, "   "),
        make_data_file(line, line + "\t", line + "\tx\t\ty", "short"),
        make_data_file(line, data_line("NaN"), HEADER),
        make_data_file(),
        make_data_file(line, header=line),
        "",
        "\n\n",
        make_data_file(
            line + "\tx\t", line + "\t\té", header=HEADER + "\t Source_File\tit's a.`b`"
        ),
        make_data_file(line + "\tx", header=HEADER + "\tit's a.`b`"),
        make_data_file(line + "\tx", line, header=HEADER + "\tragged"),
        make_data_file(line + "\tx", header=HEADER + "\tyear"),
        make_data_file(line + "\t", header=HEADER + "\t"),
        make_data_file(line, header=HEADER.replace("year\tperiod", "period\tyear")),
        make_data_file(line, data_line("9", "1999", footnotes="P"), end="\r\n")[:-1],
        make_data_file(line, data_line("9", "1998"), end="\r\n")[:-1],
        make_data_file(line, line.rstrip("\t"), end="\r\n")[:-1],
        make_data_file(line, "", end="\r\n")[:-1],
        make_data_file(line + "\t", header=HEADER + "\tcut", end="\r\n")[:-1],
        make_data_file(end="\r\n")[:-1],
        "\n\r",
        "\ufeff" + make_data_file(line),
        "\ufeff" + make_data_file(line, "", end="\r\n")[:-1],
    ]
    series_line = f"{SERIES_ID}\t3000\t6\t03\t2\tS\t-\t\t1987\tQ01\t2026\tQ02"
    other_files = {
        "pr.data.0.Current": make_data_file(line),
        "pr.series": make_data_file(series_line, header="\t".join(SERIES.header)),
        "pr.sector": "sector_code\tsector_name\tdisplay_level\tselectable\tsort_sequence\n3000\tRenamed \t0\tT\t1\n",
        "pr.period": "period\tperiod_abbr\tperiod_name\nQ05\tAN AV\tAnnual average",
        "pr.seasonal.3": "Seasonal_code\tSeasonal_text\nS\t\n",
        "pr.footnote": "footnote_code\tfootnote_text\nab\tToo long\n",
        "pr.series.1x": "not a slice",
        "pr.series.1.2": "not a slice",
        "pr.notes.2": "é",
        "_odd name 100%[1]": "kept",
        "notes 8:30": "kept",
        ".hidden": "unsafe",
        "../escape": "unsafe",
        "a/b": "unsafe",
        "": "unsafe",
    }
    slice_files = {
        f"pr.data.1.AllData.{i}": body for i, body in enumerate(full_history_bodies, 1)
    }
    attempts = [
        (
            "pr.data.1.AllData",
            "2026-01-05T08:30",
            make_data_file(data_line("1", footnotes="R")),
        ),
        (
            "pr.data.1.AllData",
            "2026-01-05T08:30:00.75",
            make_data_file(data_line("2", "2019", footnotes=" R ")),
        ),
        ("pr.data.1.AllData", "2026-03-01", "Busy", 503),
        ("pr.data.1.AllData", "2026-03-01", make_data_file(data_line("3"))),
        ("pr.data.1.AllData", "2026-03-01", make_data_file(data_line("4000"))),
        ("pr.data.1.AllData", "2026-03-01", None),
        ("pr.data.1.AllData", "2026-05-01", make_data_file(data_line("5", "2021"))),
        ("pr.data.1.AllData", None, make_data_file(line)),
        ("pr.class", "2026-04-01T08:30", None, None),
        ("pr.gone", None, "no time"),
        *(
            (name, "2026-04-01T08:30", body)
            for name, body in (slice_files | other_files).items()
        ),
    ]
    return [
        make_download(download_id, *attempt)
        for download_id, attempt in enumerate(attempts)
    ]


def _make_responses() -> list[dict]:
    def make_body(population=5120, **overrides) -> str:
        payload = {
            "annotations": {"n": 1},
            "columns": POPULATION_COLUMNS,
            "data": [make_population_record(2020, population)],
        }
        return json.dumps(payload | overrides, indent=1, ensure_ascii=False)

    bodies = [
        make_body(),
        make_body(),
        make_body(0, page=None),
        make_body(),
        " " + make_body() + "\r\n",
        make_body(
            data=[make_population_record(2019, 1.5e3, "é"), {"Year": {"nested": []}}],
            columns=POPULATION_COLUMNS[::-1],
        ),
        make_body(Data=[]),
        make_body(annotations=[]),
        make_body(page="1"),
        make_body(data=[]),
        make_body(data=[None]),
        make_body(data=[make_population_record(2020, 1), 7]),
        make_body(data=make_population_record(2020, 1)),
        make_body(columns=POPULATION_COLUMNS[:3]),
        f"[{make_body()}]",
        make_body()[:-1],
        make_body() + " trailing",
        make_body() + make_body(),
        "null",
        '"text"',
        "{}",
        "",
        None,
    ]
    rows = [
        make_response(100 - day, f"2026-01-{day:02d}", text)
        for day, text in enumerate(bodies, 1)
    ]
    return rows + [
        make_response(
            1, "2026-02-01T00:00:00.9", make_body(1), url="https://api.example/b"
        ),
        make_response(
            2, "2026-02-01T00:00:00.1", make_body(2), url="https://api.example/b"
        ),
        make_response(
            3, "2026-02-01T00:00:00.2", "<html>", url="https://api.example/b"
        ),
        make_response(4, "2026-02-02", make_body(), status=500),
        make_response(5, "2026-02-03", make_body(), status=None),
    ]
