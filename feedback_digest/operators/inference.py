"""Batch inference: one model call per request, run inside Spark tasks.

The backend is supplied by the caller as a picklable factory. A few tasks hold several calls open each,
so that waiting for a model does not occupy a core per call; a failed call becomes an ``error`` value on
that row only. Calls open at once and calls started per minute are bounded.

Each reply is filed in a call log the moment it arrives. A task that is run again, because its executor
was lost or because the caller starts the job anew with the same log, takes the filed replies and calls
only for the rest: at most the calls that were open when it died are paid for twice. Results must be
written to a table before anything reads them twice, because Spark recomputes a plan on every action
(see :func:`store_replies`).

A second source of replies, :func:`recorded_replies`, answers each request with the last recorded
attempt of an earlier run: a join, used to replay or resume a run without paying again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedback_digest import session
from feedback_digest.settings import DEFAULTS

REPLIES = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("reply_text", T.StringType()),
    T.StructField("prompt_tokens", T.LongType()),
    T.StructField("completion_tokens", T.LongType()),
    T.StructField("error", T.StringType()),
])


class Backend(Protocol):
    def __call__(self, messages: list[dict], *, model: str, temperature: float, max_tokens: int,
                 reply_format: str) -> tuple[str, int | None, int | None]:
        """Return the reply text and the prompt and completion token counts. ``reply_format`` is what
        the model must be held to, such as one JSON object."""


#: The reply must be one JSON object.
JSON_OBJECT = "json_object"


class CallLog:
    """Replies filed one by one in a folder that all tasks share, under a hash of what was asked.

    The folder is a local path or an address that Arrow's file systems open (HDFS, S3 and the like)."""

    def __init__(self, path: str):
        if "://" in path:
            self._files, self._root = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
        else:
            self._files, self._root = fs.LocalFileSystem(), path

    def _place(self, asked: list) -> tuple[str, str]:
        name = hashlib.sha256(json.dumps(asked).encode()).hexdigest()
        return f"{self._root}/{name[:2]}", f"{name[2:]}.json"

    def find(self, asked: list) -> list | None:
        path = "/".join(self._place(asked))
        if self._files.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with self._files.open_input_stream(path) as file:
            return json.loads(file.read())

    def add(self, asked: list, reply: list) -> None:
        folder, name = self._place(asked)
        self._files.create_dir(folder, recursive=True)
        # Written beside its place and then moved there, so that no reader meets half a reply.
        draft = f"{folder}/.{uuid.uuid4().hex}"
        with self._files.open_output_stream(draft) as file:
            file.write(json.dumps(reply).encode())
        self._files.move(draft, f"{folder}/{name}")


class _Pace:
    """Lets one caller pass every ``gap`` seconds."""

    def __init__(self, gap: float):
        self._gap, self._next, self._lock = gap, 0.0, threading.Lock()

    def wait(self) -> None:
        with self._lock:
            at = max(self._next, time.monotonic())
            self._next = at + self._gap
        time.sleep(max(0.0, at - time.monotonic()))


def _partition_caller(backend_factory: Callable[[], Backend], model: str, settings: dict, open_calls: int,
                      gap: float, call_log: str):
    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        log, pace, own = CallLog(call_log), _Pace(gap), threading.local()

        def ask(sku: str, chat: list[dict]) -> tuple:
            asked = [sku, model, settings, chat]
            reply = log.find(asked)
            if reply is None:
                pace.wait()
                started = dt.datetime.now(dt.timezone.utc)
                try:
                    if not hasattr(own, "backend"):
                        own.backend = backend_factory()
                    text, *tokens = own.backend(chat, model=model, **settings)
                    reply = [started.isoformat(), text, *(None if n is None else int(n) for n in tokens), None]
                except Exception as exc:
                    reply = [started.isoformat(), None, None, None, f"{type(exc).__name__}: {exc}"]
                log.add(asked, reply)
            return sku, model, dt.datetime.fromisoformat(reply[0]), *reply[1:]

        with ThreadPoolExecutor(open_calls) as pool:
            for batch in batches:
                chats = [[{"role": m["role"], "content": m["content"]} for m in messages]
                         for messages in batch["messages"]]
                yield pd.DataFrame(list(pool.map(ask, batch["sku"], chats)), columns=REPLIES.fieldNames()).astype(
                    {"prompt_tokens": "Int64", "completion_tokens": "Int64"})

    return call_all


def run_inference(requests: DataFrame, backend_factory: Callable[[], Backend], model: str,
                  temperature: float = DEFAULTS.temperature,
                  max_tokens: int = DEFAULTS.max_output_tokens,
                  concurrency: int = 8, per_task: int = 4, per_minute: float | None = None,
                  call_log: str | None = None) -> DataFrame:
    """One backend call per request row (``sku``, ``messages``).

    At most ``concurrency`` calls are open at once, ``per_task`` of them in one task, each with a backend
    of its own, and at most ``per_minute`` are started in a minute. Replies are filed in the folder
    ``call_log``; by default each call of this function has a new one. Failures are filed like replies, and
    equal requests are one: both are asked again only with another log."""
    tasks = max(1, concurrency // per_task)
    settings = {"temperature": temperature, "max_tokens": max_tokens, "reply_format": JSON_OBJECT}
    caller = _partition_caller(backend_factory, model, settings, min(per_task, concurrency),
                               60 * tasks / per_minute if per_minute else 0.0,
                               call_log or session.new_work_dir(requests.sparkSession, "calls"))
    return requests.select("sku", "messages").repartition(tasks, "sku", "messages").mapInPandas(caller, REPLIES)


def store_replies(replies: DataFrame, path: str) -> DataFrame:
    """Write replies once and read them back, so later steps never trigger another call."""
    replies.write.mode("errorifexists").parquet(path)
    return replies.sparkSession.read.schema(replies.schema).parquet(path)


def recorded_replies(requests: DataFrame, recorded_calls: DataFrame, run_id: str) -> DataFrame:
    """Answer each request with the last attempt recorded for its product in ``run_id``.

    A product without a recorded attempt gets a call error. ``recorded_calls`` holds one row per
    request id (see :func:`feedback_digest.operators.replies.distinct_calls`)."""
    from feedback_digest.operators.replies import last_attempts

    last = last_attempts(recorded_calls.filter(F.col("run_id") == F.lit(run_id)))
    answered = requests.select("sku").join(last, "sku", "left")
    missing = F.col("request_id").isNull()
    return answered.select(
        "sku", "model", "requested_at", "reply_text", "prompt_tokens", "completion_tokens",
        F.when(missing, F.lit("no recorded reply")).otherwise(F.col("error")).alias("error"),
        "request_id",
    )
