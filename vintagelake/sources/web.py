"""Fetch pages, files and API responses on the executors."""

import sys
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from urllib import error, parse, request

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vintagelake.storage.scratch import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSE_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("http_status", pa.int32()),
        ("body", pa.binary()),
    ]
)


@dataclass(frozen=True)
class WebClient:
    """An HTTP client with identification and rate limit settings.

    Attributes:
        contact: an address sent in the User-Agent; the publisher rejects anonymous requests.
        connections: the number of concurrent fetch tasks. Each waits ``pause`` seconds between its requests.
        schemes: the allowed URL schemes. Links come from untrusted pages, so ``file`` is opt-in.
    """

    contact: str
    connections: int = 1
    pause: float = 1.0
    timeout: float = 60.0
    schemes: Sequence[str] = ("http", "https")

    def get(self, url: str) -> tuple[int | None, bytes | None]:
        """Request ``url`` and return the status and body. The status is None if there was no complete response."""
        try:
            if parse.urlsplit(url).scheme not in self.schemes:
                return None, None
            http_request = request.Request(
                url, headers={"User-Agent": f"vintagelake ({self.contact})"}
            )
            with request.urlopen(http_request, timeout=self.timeout) as response:
                return response.status or 200, response.read()
        except error.HTTPError as http_error:
            return http_error.code, None
        except (OSError, HTTPException, ValueError):
            return None, None


def fetch(wanted: DataFrame, client: WebClient, id_column: str) -> DataFrame:
    """Request each row's ``url`` and add ``fetched_at``, ``http_status``, ``body`` and an attempt id.

    Failed requests also produce a row. The result is materialized, so reusing it does not repeat the requests.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, url in enumerate(batch["url"].to_pylist()):
                values = (datetime.now(timezone.utc), *client.get(url))
                response_columns = [
                    pa.array([value], field.type)
                    for value, field in zip(values, _RESPONSE_SCHEMA)
                ]
                yield pa.record_batch(
                    [*batch.slice(index, 1).columns, *response_columns],
                    [*batch.schema.names, *_RESPONSE_SCHEMA.names],
                )
                time.sleep(client.pause)

    schema = StructType(
        [
            *wanted.schema,
            *StructType.fromDDL("fetched_at timestamp, http_status int, body binary"),
        ]
    )
    responses_df = wanted.repartition(client.connections, "url").mapInArrow(
        fetch_partition, schema
    )
    attempt_id = F.shiftrightunsigned(F.xxhash64("url", "fetched_at"), 1)
    return materialize(
        responses_df.withColumns(
            {"body": F.col("body").cast("string"), id_column: attempt_id}
        )
    )
