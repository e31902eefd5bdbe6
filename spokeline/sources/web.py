"""Fetching web pages on the executors, politely and with patience."""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.session import ship_package

# Answers that another try may better: asked too often, and faults of the server.
PASSING = {408, 425, 429, 500, 502, 503, 504}
FETCHED = "url string, status int, html string, fetched_at timestamp_ntz"


class Client:
    """Fetches one page after another, with at least ``pause`` seconds between requests to a host.

    A passing failure is tried again, up to ``attempts`` times in all, after ``backoff`` seconds and
    twice as many each further time, or after what the server asks for, up to ``longest_wait``.
    ``open_url``, ``sleep`` and ``clock`` can be replaced.
    """

    def __init__(self, timeout: float = 30.0, pause: float = 1.0, attempts: int = 4, backoff: float = 2.0,
                 longest_wait: float = 120.0, open_url: Callable = urllib.request.urlopen,
                 sleep: Callable[[float], None] = time.sleep, clock: Callable[[], float] = time.monotonic):
        self.timeout, self.pause, self.attempts, self.backoff, self.longest_wait = timeout, pause, attempts, backoff, longest_wait
        self.open_url, self.sleep, self.clock = open_url, sleep, clock
        self.last_request: dict[str, float] = {}

    def _wait_for_turn(self, host: str) -> None:
        due = self.last_request.get(host, -self.pause - 1e9) + self.pause
        if due > self.clock():
            self.sleep(due - self.clock())
        self.last_request[host] = self.clock()

    def fetch(self, url: str) -> tuple[int | None, str | None]:
        """Status and text of a page; no status if the last try got no answer."""
        status = None
        for attempt in range(self.attempts):
            self._wait_for_turn(urlsplit(url).netloc.lower())
            wait = self.backoff * 2**attempt
            try:
                with self.open_url(url, timeout=self.timeout) as answer:
                    return answer.status, answer.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as error:
                status = error.code
                if status not in PASSING:
                    break
                asked = (error.headers or {}).get("Retry-After") or ""
                wait = max(wait, float(asked)) if asked.isdecimal() else wait
            except (TimeoutError, OSError):  # also every failure to connect
                status = None
            if attempt + 1 < self.attempts:
                self.sleep(min(wait, self.longest_wait))
        return status, None


def http_fetcher(client: Callable[[], Client] = Client) -> Callable[[DataFrame], DataFrame]:
    """A function from (url) rows to (url, status, html, fetched_at) rows.

    All pages of a host are fetched by one task, so that its pause holds across the cluster;
    different hosts are fetched in parallel. A 404 is an ordinary answer; a page that could not
    be fetched after all tries has a NULL ``html``.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = client()
        for batch in batches:
            for url in batch["url"]:
                yield pd.DataFrame([(url, *own.fetch(url), dt.datetime.now())], columns=["url", "status", "html", "fetched_at"])

    def run(urls: DataFrame) -> DataFrame:
        ship_package(urls.sparkSession)
        return urls.select("url").repartition(F.parse_url("url", F.lit("HOST"))).mapInPandas(fetch, FETCHED)

    return run
