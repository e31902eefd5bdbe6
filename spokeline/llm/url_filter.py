"""URL filter: host and path rules first, a character language model for the rest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.common import beside_own_row, prepare, row_sums, text_slices, utf8_view

ALLOW, BLOCK = "allow", "block"
#: Longest context of a character, in characters.
ORDER = 4
CELLS = 1 << 18
#: Weight of the shorter context's estimate, in characters seen.
SMOOTHING = 2.0
SYMBOLS = 96

# All digits count as one, as page numbers say nothing about a site.
_SYMBOL = np.arange(256, dtype=np.uint8)
_SYMBOL[ord("0"):ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class Rule:
    """``action`` for ``host`` and its subdomains, where the path starts with ``path``."""
    action: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
                  for part in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of ``rule`` and ``action`` of the longest rule that fits, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.action).alias("action"))
                       ).otherwise(found)
    return found


def _contexts(data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For contexts of 0 to ``ORDER`` characters, the cells that count the context and
    the context with the character after it. Contexts end at the URL's start."""
    symbols = _SYMBOL[data].astype(np.uint64) + np.uint64(1)
    place = np.arange(len(data)) - np.repeat(rows[:-1], np.diff(rows))
    context = np.zeros(len(data), dtype=np.uint64)
    for order in range(ORDER + 1):
        if order:
            back = np.zeros(len(data), dtype=np.uint64)
            back[order:] = symbols[:-order]
            back[place < order] = 0
            context |= back << np.uint64(8 * (order - 1) + 12)
        key = context + np.uint64(order)
        yield tuple(((k * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64)
                    for k in (key, key + (symbols << np.uint64(50)) + np.uint64(8)))


@dataclass
class UrlModel:
    """Character counts of accepted and rejected URLs, and the ``threshold`` on the
    difference of their mean log-likelihoods from which a URL is accepted."""
    accepted: np.ndarray
    rejected: np.ndarray
    threshold: float = 0.0

    def differences(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Log-likelihood per character as an accepted URL less that as a rejected one.

        The estimate from each context is mixed with that from the next shorter one,
        the more so the less often the context was seen; unseen contexts have no say.
        """
        cells = list(_contexts(data, rows))
        logs = []
        for counts in (self.accepted, self.rejected):
            likely = np.full(len(data), 1 / SYMBOLS)
            for context, whole in cells:
                likely = (counts[whole] + SMOOTHING * likely) / (
                    np.maximum(counts[context], counts[whole]) + SMOOTHING)
            logs.append(np.log(likely))
        return row_sums(logs[0] - logs[1], rows) / np.maximum(np.diff(rows), 1)


def fit(urls: DataFrame) -> UrlModel:
    """Learn from ``url`` and ``action`` (allow or block). A fifth of the URLs, chosen
    by hash, sets the threshold: the one with the least mean of both error rates.

    Tables have a fixed number of cells, which bounds what reaches the driver. With
    URLs of one kind only, or none, no URL is rejected.
    """
    prepare(urls.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {ALLOW: np.zeros(CELLS, np.int64), BLOCK: np.zeros(CELLS, np.int64)}
        for part in text_slices(batches, "url"):
            for action, table in tables.items():
                own = part.filter(pa.array([a == action for a in part.column("action").to_pylist()]))
                for cells in _contexts(*utf8_view(own.column("url"))):
                    table += sum(np.bincount(c, minlength=CELLS) for c in cells)
        for action, table in tables.items():
            met = np.flatnonzero(table)
            yield pa.record_batch({"action": pa.array([action] * len(met), pa.string()),
                                   "cell": met, "n": table[met]})

    known = urls.where(F.col("url").isNotNull() & F.col("action").isin(ALLOW, BLOCK)).select("url", "action")
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    found = (known.where(~held).mapInArrow(count, "action string, cell long, n long")
             .groupBy("action", "cell").agg(F.sum("n").alias("n")).toArrow())
    tables = {ALLOW: np.zeros(CELLS), BLOCK: np.zeros(CELLS)}
    names = np.array(found.column("action").to_pylist(), dtype=object)
    for action, table in tables.items():
        table[np.asarray(found.column("cell"))[names == action]] = np.asarray(found.column("n"))[names == action]
    if not all(table.any() for table in tables.values()):
        return UrlModel(tables[ALLOW], tables[BLOCK], -np.inf)
    model = UrlModel(tables[ALLOW], tables[BLOCK])
    # One row for each hundredth that scores take, at most a few thousand.
    step = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(F.col("difference") * 100))).cast("int")
    spread = (differences(known.where(held), model).groupBy(step.alias("step"))
              .agg(F.count_if(F.col("action") == ALLOW).alias("good"),
                   F.count_if(F.col("action") == BLOCK).alias("bad")).orderBy("step").collect())
    good, bad = (np.array([r[k] for r in spread], dtype=float) for k in ("good", "bad"))
    if len(spread) and good.sum() and bad.sum():
        lost = np.append(0, np.cumsum(good)) / good.sum() + 1 - np.append(0, np.cumsum(bad)) / bad.sum()
        best = np.flatnonzero(lost == lost.min())
        cuts = [r.step / 100 for r in spread] + [(spread[-1].step + 1) / 100]
        below = spread[best[0] - 1].step + 1 if best[0] else cuts[best[0]] * 100
        model.threshold = (cuts[best[-1]] + below / 100) / 2
    return model


def differences(urls: DataFrame, model: UrlModel) -> DataFrame:
    """``urls`` with ``difference``, the model's score of column ``url`` (0 if null or empty)."""
    shared = urls.sparkSession.sparkContext.broadcast((model.accepted, model.rejected))

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = UrlModel(*shared.value)
        for batch in parts:
            slices = text_slices([pa.record_batch({"url": batch})], "url")
            found = [own.differences(*utf8_view(part.column("url"))) for part in slices]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return urls.withColumn("difference", F.arrow_udf(run, "double")("url"))


def judge(pages: DataFrame, rules: Sequence[Rule], url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and
    ``difference``.

    The longest fitting rule decides. URLs that no rule fits are judged by a model
    trained on those that one does. A null or empty URL has difference 0. Existing
    columns with these names are replaced.
    """
    def work(rows: DataFrame) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        ruled = (rows.withColumns({"host": host, "path": path})
                 .withColumn("fitting", longest_rule(F.col("host"), F.col("path"), rules)))
        model = fit(ruled.where("fitting is not null").select("url", F.col("fitting.action").alias("action")))
        own = F.when(F.col("difference") >= model.threshold, ALLOW).otherwise(BLOCK)
        return differences(ruled, model).withColumns({
            "rule": F.col("fitting.rule"), "verdict": F.coalesce("fitting.action", own)})

    return beside_own_row(pages, {"url": url_column}, ("host", "path", "rule", "verdict", "difference"), work)
