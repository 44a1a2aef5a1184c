"""Build small DataFrames, input tables and landing files for tests."""

from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vintagelake.sources.tables import SCHEMAS
from vintagelake.storage.folder import Folder
from vintagelake.storage.lake import Lake

DIRECTORY_URL = "https://files.example/pr/"
API_URL = "https://api.example/a"
HEADER = "series_id        \tyear\tperiod\t       value\tfootnote_codes"
SERIES_ID = "PRS30006032"
POPULATION_COLUMNS = ["Nation ID", "Nation", "Year", "Population"]


def parse_utc(text: str | None) -> datetime | None:
    """Parse an ISO 8601 string as a UTC datetime."""
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples in schema order or from dicts, where missing columns become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(data_dir: Path, **tables) -> Path:
    """Write all input tables as Parquet. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return data_dir


def make_observation(
    value="1",
    year="2020",
    period="Q01",
    series=SERIES_ID,
    version="_20240101_083000",
    **overrides,
) -> dict:
    """Build a raw observation row. ``version`` is the suffix appended to the full-history file name."""
    fields = {"series_id": series, "year": year, "period": period, "value": value}
    return {
        **fields,
        "source_file": f"pr.data.1.AllData{version}",
        "landed_at": parse_utc("2024-06-01"),
        **overrides,
    }


def make_population_record(
    year, population, nation_id="01000US", nation="Homeland"
) -> dict:
    return dict(zip(POPULATION_COLUMNS, (nation_id, nation, year, population)))


def make_snapshot(timestamp: str, records, **overrides) -> dict:
    fields = {
        "source_file": f"population_{timestamp}.json",
        "columns": POPULATION_COLUMNS,
        "data": records,
    }
    return {**fields, "landed_at": parse_utc("2024-06-01"), **overrides}


def make_download(
    download_id: int,
    file_name: str,
    last_modified: str | None,
    body: str | None,
    status: int | None = 200,
) -> dict:
    return {
        "download_id": download_id,
        "file_name": file_name,
        "last_modified": parse_utc(last_modified),
        "url": DIRECTORY_URL + file_name,
        "fetched_at": parse_utc(last_modified or "2026-06-01"),
        "http_status": status,
        "body": body,
    }


def make_response(
    response_id: int,
    fetched_at: str,
    body: str | None,
    status: int | None = 200,
    url=API_URL,
) -> dict:
    return {
        "response_id": response_id,
        "url": url,
        "fetched_at": parse_utc(fetched_at),
        "http_status": status,
        "body": body,
    }


def make_page(
    listing_id: int,
    fetched_at: str,
    html: str | None,
    status: int | None = 200,
    url=DIRECTORY_URL,
) -> dict:
    return {
        "listing_id": listing_id,
        "url": url,
        "fetched_at": parse_utc(fetched_at),
        "http_status": status,
        "html": html,
    }


def make_listing_html(*entries: tuple[str, str]) -> str:
    """Build an HTML directory listing from (file name, details) pairs, where details are the date, time and size."""
    lines = "".join(
        f' {details} <A HREF="{name}">{name}</A><br>' for name, details in entries
    )
    return f'<html><body><pre><A HREF="/">[To Parent Directory]</A><br><br>{lines}</pre></body></html>'


def make_data_file(*lines: str, header: str = HEADER, end: str = "\n") -> str:
    return "".join(line + end for line in (header, *lines))


def data_line(
    value="1", year="2020", period="Q01", footnotes="", series=SERIES_ID
) -> str:
    return f"{series}      \t{year}\t{period}\t   {value}\t{footnotes}"


def to_local_path(folder: Folder) -> Path:
    return Path(folder.path.removeprefix("file:"))


def read_all_files(folder: Folder) -> dict[str, bytes]:
    """Read all files recursively, including hidden ones, and return their contents keyed by relative path."""
    root = to_local_path(folder)
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def write_landing_file(lake: Lake, file_name: str, timestamp: str, text: str) -> Path:
    """Write a file version to the landing path that the sync job would use."""
    path = to_local_path(lake.landed_files) / file_name / f"{file_name}_{timestamp}"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path
