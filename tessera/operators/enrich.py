"""Landing remote lookups: a caller's ``fetch`` called once per distinct request.

Requests are reduced to distinct keys, spread over ``partitions`` tasks (which also caps how
many calls run at once), and each task calls ``fetch`` row by row inside ``mapInPandas``. A
failure becomes an error payload instead of failing the job: a call exceeding ``timeout``
gives ``Request timed out after <timeout> seconds``, an HTTP error ``HTTP <code>`` with the body
as message, anything else ``Request failed`` with the exception text. Payloads are written
before they are joined back, so task retries or later reuse never repeat remote calls.
"""

from __future__ import annotations

import concurrent.futures
import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import read_version, write_version


class HttpError(Exception):
    """Raised by a ``fetch`` for a non-success HTTP status."""

    def __init__(self, status: int, body: str = ""):
        super().__init__(f"HTTP {status}")
        self.status = status
        self.body = body


def _error_json(error: str, message: str | None = None) -> str:
    payload = {"error": error}
    if message is not None:
        payload["message"] = message
    return json.dumps(payload)


def _call_all(fetch, timeout: float):
    def run(batches):
        pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)
        try:
            for pdf in batches:
                payloads, statuses = [], []
                for key in pdf["_key"]:
                    future = pool.submit(fetch, json.loads(key))
                    try:
                        body = future.result(timeout=timeout)
                        payloads.append(body if isinstance(body, str) else json.dumps(body))
                        statuses.append(200)
                    except concurrent.futures.TimeoutError:
                        payloads.append(_error_json(f"Request timed out after {int(timeout)} seconds"))
                        statuses.append(None)
                        pool.shutdown(wait=False, cancel_futures=True)
                        pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)
                    except HttpError as e:
                        payloads.append(_error_json(f"HTTP {e.status}", e.body))
                        statuses.append(e.status)
                    except Exception as e:
                        payloads.append(_error_json("Request failed", str(e)))
                        statuses.append(None)
                yield pd.DataFrame({"_key": pdf["_key"], "payload": payloads,
                                    "http_status": pd.array(statuses, dtype="Int32")})
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
    return run


def enrich(requests: DataFrame, fetch, key_cols: list[str], store_path: str,
           timeout: float = 30, partitions: int = 8) -> DataFrame:
    """``requests`` plus ``payload`` (JSON text) and ``http_status`` from ``fetch(dict)``.

    ``fetch`` receives one request's ``key_cols`` as a dict and returns a JSON string or a
    JSON-serialisable value; it may raise :class:`HttpError`. Credentials belong inside
    ``fetch``, never in columns.
    """
    key = F.to_json(F.struct(*[F.col(c) for c in key_cols]))
    keys = requests.select(key.alias("_key")).distinct().repartition(partitions, "_key")
    fetched = keys.mapInPandas(_call_all(fetch, timeout), "_key string, payload string, http_status int")
    write_version(fetched, store_path)
    landed = read_version(requests.sparkSession, store_path)
    return requests.withColumn("_key", key).join(landed, "_key", "left").drop("_key")
