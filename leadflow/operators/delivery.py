"""Calling an HTTP endpoint once per row, from the executors.

A transport maps a DataFrame of requests (a key column and a body column) to
one response row per call: key, status_code, body, error_kind, error.
Transport errors become rows (error_kind 'timeout', 'connection' or 'other'),
never job failures.

* ``HttpTransport`` posts from executors. A task makes about ``calls_per_task`` calls,
  which are made again if it fails, and up to ``calls_at_once`` of them together, as they
  mostly wait for the endpoint. That number times the application's task slots
  (``spark.cores.max``, or the executors' number and cores) limits the load on the endpoint.
* ``RecordedTransport`` answers from a table of recorded responses, keyed like
  the requests; it stands in for the endpoint when replaying logs.

Results must be persisted once (``deliver_leads``/``resubmit_leads`` do so):
a lazy plan that is computed twice would post twice.
"""

import base64
import urllib.error
import urllib.request
import socket
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.sources.workspace import persist

RESPONSE_COLUMNS = ["status_code", "body", "error_kind", "error"]

# Shortest downstream timeout the intake service accepts, in seconds.
MIN_DELIVERY_TIMEOUT_S = 5

CALLS_PER_TASK = 200
CALLS_AT_ONCE = 16


def urllib_post(url: str, data: bytes, headers: dict, timeout: float):
    """POST with the standard library; returns (status_code, body text)."""
    req = urllib.request.Request(url, data=data, headers=headers, method="POST")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _call(post, url, data, headers, timeout):
    try:
        status, body = post(url, data, headers, timeout)
        return (int(status), body, None, None)
    except (socket.timeout, TimeoutError) as err:
        return (None, None, "timeout", str(err) or "timed out")
    except urllib.error.URLError as err:
        if isinstance(getattr(err, "reason", None), (socket.timeout, TimeoutError)):
            return (None, None, "timeout", str(err.reason) or "timed out")
        return (None, None, "connection", str(err.reason))
    except (ConnectionError, OSError) as err:
        return (None, None, "connection", str(err))
    except Exception as err:
        return (None, None, "other", str(err))


class HttpTransport:
    """Posts each row's body to an endpoint from the executors."""

    def __init__(
        self,
        url: str,
        *,
        timeout_s: float,
        content_type: str,
        query: str = "",
        user: str = None,
        password: str = None,
        idempotency_header: str = "Idempotency-Key",
        calls_per_task: int = CALLS_PER_TASK,
        calls_at_once: int = CALLS_AT_ONCE,
        post=None,
    ):
        self.url = url + (("?" + query) if query else "")
        self.timeout_s = timeout_s
        self.content_type = content_type
        self.user = user
        self.password = password
        self.idempotency_header = idempotency_header
        self.calls_per_task = calls_per_task
        self.calls_at_once = calls_at_once
        self.post = post or urllib_post

    def send(self, requests: DataFrame, key: str, body: str) -> DataFrame:
        url, timeout, post, at_once = self.url, self.timeout_s, self.post, self.calls_at_once
        headers = {"Content-Type": self.content_type}
        if self.user is not None:
            token = f"{self.user}:{self.password or ''}".encode("utf-8")
            headers["Authorization"] = "Basic " + base64.b64encode(token).decode("ascii")
        id_header = self.idempotency_header
        key_type = requests.schema[key].dataType.simpleString()

        def call(k, text):
            own = {id_header: str(k)} if id_header else {}
            return (k, *_call(post, url, (text or "").encode("utf-8"), headers | own, timeout))

        def call_partition(batches):
            with ThreadPoolExecutor(at_once) as pool:
                for batch in batches:
                    yield pd.DataFrame(pool.map(call, batch[key], batch[body]), columns=[key] + RESPONSE_COLUMNS)

        schema = (
            f"{key} {key_type}, status_code int, body string, error_kind string, error string"
        )
        tasks = max(1, -(-requests.count() // self.calls_per_task))
        return requests.select(key, body).repartition(tasks).mapInPandas(call_partition, schema)


class RecordedTransport:
    """Answers each call with the recorded response for its key."""

    def __init__(self, recorded: DataFrame, key: str):
        # Dealt by key first, the answers need not move again to meet the calls.
        self.recorded = recorded.select(key, *RESPONSE_COLUMNS).repartition(key).distinct()
        self.key = key

    def send(self, requests: DataFrame, key: str, body: str) -> DataFrame:
        calls = requests.select(F.col(key).alias(self.key))
        return calls.join(self.recorded, self.key, "inner").withColumnRenamed(self.key, key)


def delivery_transport(
    url: str, *, user: str, password: str, timeout_s: float = 10, **kwargs
) -> HttpTransport:
    """Transport for the downstream lead API: XML bodies, Basic auth, 5 s floor."""
    return HttpTransport(
        url,
        timeout_s=max(float(timeout_s), MIN_DELIVERY_TIMEOUT_S),
        content_type="application/xml; charset=utf-8",
        user=user,
        password=password,
        **kwargs,
    )


def resubmit_transport(url: str, *, timeout_s: float = 30, param: str = "retryJob", **kwargs):
    """Transport for the intake endpoint in retry mode: JSON bodies, 30 s timeout."""
    return HttpTransport(
        url,
        timeout_s=timeout_s,
        content_type="application/json",
        query=f"{param}=true",
        **kwargs,
    )


def deliver_leads(leads: DataFrame, transport, path: str) -> DataFrame:
    """Post each lead's XML (columns seq, xml) once; the answers are persisted at path."""
    return persist(transport.send(leads, "seq", "xml"), path)


def resubmit_leads(payloads: DataFrame, transport, path: str) -> DataFrame:
    """Post each retry payload (request_id, payload) once; answers persisted at path."""
    return persist(transport.send(payloads, "request_id", "payload"), path)
