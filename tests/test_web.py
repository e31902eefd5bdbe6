"""Fetching with an invented opener and clock; nothing is requested."""

import io
from urllib.error import HTTPError, URLError

from spokeline.sources.web import Client, http_fetcher


class Web:
    """Answers each url with its next outcome: a text, or a failure to raise."""

    def __init__(self, outcomes):
        self.outcomes, self.now, self.requests = {u: list(o) for u, o in outcomes.items()}, 0.0, []

    def open(self, url, timeout):
        self.requests.append((self.now, url))
        outcome = self.outcomes[url].pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        answer = io.BytesIO(outcome.encode())
        answer.status = 200
        return answer

    def sleep(self, seconds):
        self.now += seconds

    def client(self, **settings):
        return Client(open_url=self.open, sleep=self.sleep, clock=lambda: self.now, **settings)


def failure(code, **headers):
    return HTTPError("http://a", code, "", {k.replace("_", "-"): v for k, v in headers.items()}, None)


def test_passing_failures_are_tried_again_after_growing_waits():
    web = Web({"http://a/1": [failure(503), URLError("no route"), failure(429, Retry_After="50"), "page é"]})
    assert web.client(pause=1, backoff=2).fetch("http://a/1") == (200, "page é")
    assert [t for t, _ in web.requests] == [0, 2, 6, 56]


def test_lasting_failures():
    web = Web({"http://a/gone": [failure(404), "never"], "http://a/down": [failure(503)] * 9, "http://a/slow": [TimeoutError()] * 9})
    client = web.client(attempts=3)
    assert client.fetch("http://a/gone") == (404, None)
    assert client.fetch("http://a/down") == (503, None)
    assert client.fetch("http://a/slow") == (None, None)
    assert len(web.requests) == 7


def test_requests_to_a_host_keep_their_distance():
    urls = ["http://a/1", "http://b/1", "http://A/2", "http://a/3"]
    web = Web({u: ["x"] for u in urls})
    client = web.client(pause=5)
    for url in urls:
        client.fetch(url)
    assert [t for t, _ in web.requests] == [0, 0, 5, 10]


def test_each_host_is_fetched_by_one_task(spark):
    def open_url(url, timeout):
        import os
        answer = io.BytesIO(f"{os.getpid()}-{url}".encode())
        answer.status = 200
        return answer

    urls = spark.createDataFrame([(f"http://host{i % 5}/{i}",) for i in range(40)], "url string").repartition(8)
    found = http_fetcher(lambda: Client(pause=0, open_url=open_url))(urls).collect()
    assert len(found) == 40 and all(r.status == 200 and r.html.endswith(r.url) and r.fetched_at for r in found)
    assert len({(r.url.split("/")[2], r.html.split("-")[0]) for r in found}) == 5
