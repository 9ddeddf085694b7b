"""Call the weather archive API from the executors and store each response as a row."""

import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from skyledger import schemas
from skyledger.operators.responses import has_success_status
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import stored
from skyledger.sources.tables import read_table

TIMEOUT_SECONDS = 30
SLICE_REQUESTS = 50_000

# Takes query parameters and a timeout; returns the HTTP status and body, or raises an exception.
Transport = Callable[[Mapping[str, object], float], tuple[int, str]]

_REQUEST_KEY = ["run_id", "location_id"]
_LEAST_SLICES = 4
_ANSWERS_PER_BATCH = 256
_ANSWER = pa.schema(
    [
        ("location_id", pa.int64()),
        ("batch_seq", pa.int64()),
        ("http_status", pa.int32()),
        ("body", pa.string()),
        ("transport_error", pa.string()),
        ("run_id", pa.int64()),
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("elapsed_ms", pa.int32()),
    ]
)


def http_transport(url: str) -> Transport:
    """Return a transport that sends a single GET request to the archive API at ``url``."""
    separator = "&" if "?" in url else "?"

    def get(query_params: Mapping[str, object], timeout: float) -> tuple[int, str]:
        request_url = url + separator + urllib.parse.urlencode(query_params)
        try:
            response = urllib.request.urlopen(request_url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")

    return get


def fetch(
    requests: DataFrame,
    transport: Transport,
    tasks: int | None = None,
    connections_per_task: int = 4,
) -> DataFrame:
    """Return one response row per request, including failures. Requests are not retried.

    At most ``tasks * connections_per_task`` requests run concurrently. Every Spark action on the
    result resends the requests, so use ``fetch_to_landing`` unless it is written immediately.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _ANSWERS_PER_BATCH):
                    request_rows = batch.slice(offset, _ANSWERS_PER_BATCH).to_pylist()
                    responses = list(
                        pool.map(partial(_send_request, transport), request_rows)
                    )
                    yield pa.RecordBatch.from_pylist(responses, _ANSWER)

    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    partitioned_requests = requests.repartition(tasks, "location_id")
    return partitioned_requests.mapInArrow(fetch_partition, schemas.RESPONSES)


def fetch_to_landing(
    requests: DataFrame,
    transport: Transport,
    landing_path: str,
    requests_per_slice: int = SLICE_REQUESTS,
    **fetch_options: int,
) -> DataFrame:
    """Fetch responses, append them to the landing folder and return its full contents.

    Requests are hashed into at least four slices of up to roughly ``requests_per_slice`` rows, and
    each slice is committed before the next starts. Run and location pairs that already have a
    response are skipped, so an interruption or lost executor repeats at most one slice.
    ``fetch_options`` are forwarded to ``fetch``.
    """
    spark = requests.sparkSession
    landing = Folder(spark, landing_path)
    if landing.exists():
        existing = read_table(spark, landing_path, schemas.RESPONSES)
        requests = requests.join(
            existing.select(*_REQUEST_KEY).distinct(), _REQUEST_KEY, "left_anti"
        )
    landing.create()

    num_slices = max(_LEAST_SLICES, math.ceil(requests.count() / requests_per_slice))
    sliced_requests = requests.withColumn(
        "slice", pmod(xxhash64(*_REQUEST_KEY), num_slices)
    )
    pending = stored(sliced_requests.repartition("slice").sortWithinPartitions("slice"))
    for (slice_id,) in sorted(pending.select("slice").distinct().collect()):
        responses = fetch(
            pending.filter(col("slice") == slice_id), transport, **fetch_options
        )
        responses.write.mode("append").parquet(landing_path)
    return read_table(spark, landing_path, schemas.RESPONSES)


def with_failure_flag(responses: DataFrame) -> DataFrame:
    """Return the responses with a ``failed`` flag for missing responses and HTTP errors."""
    failed = coalesce(~has_success_status(), lit(True)).alias("failed")
    return responses.select(
        "location_id", "http_status", "body", "transport_error", failed
    )


def _send_request(transport: Transport, request: dict) -> dict:
    query_params = {
        "latitude": request["lat"],
        "longitude": request["lon"],
        "start_date": request["start_date"].isoformat(),
        "end_date": request["end_date"].isoformat(),
        "daily": request["variables"],
        "timezone": request["timezone"],
    }
    start_time = time.monotonic()
    response = {
        "location_id": request["location_id"],
        "run_id": request["run_id"],
        # Each run requests a location once, so run_id works as an increasing sequence number.
        "batch_seq": request["run_id"],
        "fetched_at": time.time_ns() // 1000,
    }
    try:
        response["http_status"], response["body"] = transport(
            query_params, TIMEOUT_SECONDS
        )
    except Exception as error:
        response["transport_error"] = f"{type(error).__name__}: {error}"
    response["elapsed_ms"] = round((time.monotonic() - start_time) * 1000)
    return response
