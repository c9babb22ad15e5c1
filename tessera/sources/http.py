"""Web API reads as Spark jobs.

Requests are rows; a ``mapInPandas`` function on the executors performs
them, so the number of calls in flight is the number of partitions the
caller asks for. The HTTP client is a *transport*: a picklable callable
``(url, headers) -> (status, body, error)``. Secrets (API keys) live in
the transport, never in a column, a plan or an error message.

Every fetch result is checkpointed before it is used, because Spark
would otherwise call the API again each time the result is recomputed.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

Transport = Callable[[str, dict], tuple]
#: Performs requests given as rows: returns them with the columns of ``FETCH_FIELDS``, and leaves out those that nobody answers.
Caller = Callable[[DataFrame], DataFrame]

FETCH_FIELDS = [StructField("status", IntegerType()), StructField("body", StringType()),
                StructField("error", StringType()), StructField("fetched_at", TimestampType())]


class UrlTransport:
    """A plain ``urllib`` transport with a timeout and bounded retries.

    ``secret_params`` (for example an API key) are appended to each URL
    inside the call. Connection failures and timeouts return a NULL
    status with the error class as text; HTTP errors return their status
    and body.
    """

    def __init__(self, timeout: float = 30.0, retries: int = 2, backoff: float = 1.0,
                 secret_params: dict | None = None):
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff
        self._secret = dict(secret_params or {})

    def _url(self, url: str) -> str:
        if not self._secret:
            return url
        sep = "&" if urllib.parse.urlparse(url).query else "?"
        return url + sep + urllib.parse.urlencode(self._secret)

    def __call__(self, url: str, headers: dict) -> tuple:
        last_error = None
        for attempt in range(self.retries + 1):
            try:
                req = urllib.request.Request(self._url(url), headers=headers or {})
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace"), None
            except urllib.error.HTTPError as exc:
                body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
                if exc.code < 500 and exc.code != 429:
                    return exc.code, body, None
                last_error = (exc.code, body, None)
            except Exception as exc:
                last_error = (None, None, type(exc).__name__)
            time.sleep(self.backoff * (2 ** attempt))
        return last_error


def ship_by_value(obj) -> None:
    """Send the module defining ``obj`` (e.g. a transport class) to the workers inside the task.

    Workers then need no copy of this package on their path.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules.get(getattr(type(obj), "__module__", ""))
    for m in (module, sys.modules[__name__]):
        if m is not None and m.__name__ not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(m)


def fetch(requests: DataFrame, transport: Transport, url_col: str = "url", headers: dict | None = None,
          partitions: int | None = None) -> DataFrame:
    """Perform one GET per row of ``requests``; add status, body, error and fetched_at.

    ``partitions`` bounds how many calls run at once across the cluster.
    """
    schema = StructType(list(requests.schema.fields) + FETCH_FIELDS)
    hdrs = dict(headers or {})
    ship_by_value(transport)

    def call_all(batches):
        for pdf in batches:
            results = [transport(u, hdrs) if u is not None else (None, None, "no_url") for u in pdf[url_col]]
            out = pdf.copy()
            out["status"] = pd.array([r[0] for r in results], dtype="Int32")
            out["body"] = [r[1] for r in results]
            out["error"] = [r[2] for r in results]
            out["fetched_at"] = pd.Timestamp(dt.datetime.now(dt.timezone.utc)).tz_localize(None)
            yield out

    source = requests.repartition(partitions) if partitions else requests
    return source.mapInPandas(call_all, schema)


def settle(df: DataFrame) -> DataFrame:
    """Materialise fetched rows once (reliable checkpoint) so no action repeats the calls."""
    return df.checkpoint(eager=True)
