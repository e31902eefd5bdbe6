"""Loads, streams and crawls give the same result in any time zone and after any stop."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from spokeline.session import new_workspace
from spokeline.sources.landed import read_landed
from spokeline.sources.tables import TableStore

JOBS = ("load_transactions", "load_products", "load_customers", "stage_replace", "stamp_insert", "upsert",
        "insert_if_absent")
COUNT = """
import sys
from spokeline import jobs
from spokeline.session import build_session
spark = build_session("local[4]", "zone", 4)
print("ROWS", [getattr(jobs, name + "_job")(spark, sys.argv[1]).count() for name in sys.argv[2:]])
"""


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """Stops instead of the write with the given number."""
    left = None

    def _next_folder(self, name, kind):
        if self.left is not None:
            self.left -= 1
            if self.left < 0:
                raise Stopped
        return super()._next_folder(name, kind)


def stopped_everywhere(spark, work):
    """Run ``work`` on a fresh store for each of its writes, stopped there and run again."""
    stop = 0
    while True:
        store = StoppingStore(spark, new_workspace(spark, "stops"))
        store.left = stop
        try:
            work(store)
            return
        except Stopped:
            store.left = None
            yield store
        stop += 1


def test_loads_in_other_time_zones(sf001):
    def rows(zone):
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        done = subprocess.run([sys.executable, "-c", COUNT, sf001, *JOBS], capture_output=True, text=True, check=True,
                              env={**os.environ, "TZ": zone, "PYTHONPATH": root})
        return done.stdout.split("ROWS")[1].strip()
    expected = rows("UTC")
    assert "0" not in expected.strip("[]").split(", ")
    assert rows("America/New_York") == rows("Asia/Tokyo") == expected


@pytest.fixture(scope="module")
def pages(spark, sf001):
    pages = read_landed(spark, sf001, "catalogue_pages")
    few = pages.select("category").distinct().orderBy("category").limit(3)
    return pages.join(few, "category", "left_semi").cache()


def products(rows):
    return sorted(map(tuple, rows.select("category", "page_number", "tile_position", "item_name").collect()), key=str)


def shop(last_page):
    """An invented shop: every category has pages up to ``last_page``, then one without products."""
    tile = '<div class="col-tile"><a class="product-title">Bike</a><span class="ty-list-price">5</span></div>'

    def fetch(urls):
        page = F.regexp_extract("url", r"page-(\d+)", 1).cast("int")
        return urls.select("url", F.lit(200).alias("status"), F.when(page <= last_page, tile).otherwise("<p>none</p>")
                           .alias("html"), F.localtimestamp().alias("fetched_at"))
    return fetch
