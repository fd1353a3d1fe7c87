"""Benchmark decontamination with a full-text index of every training shard.

Each task indexes the texts it holds, a few megabytes at a time, and searches
all benchmark windows in the index at once. Occurrences are merged into spans
to remove. Nothing is shuffled but the benchmark itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import once, small_batches, text_runs
from rentflow.llm.fm_index import FMIndex
from rentflow.llm.words import ALPHANUMERIC, word_numbers
from rentflow.sources.tables import scan_table

#: Consecutive words of an item that count as a leak; a shorter item is one window.
WINDOW = 10
#: Windows sent to the tasks together; a larger benchmark is searched in several parts.
PART = 500_000
SHARD_CHARS = 1 << 20
SPANS = "n_words long, spans array<struct<first:int,last:int,start:int,end:int>>, items array<string>"


@dataclass
class Windows:
    phrases: np.ndarray  # word hashes, one row for each window
    lengths: np.ndarray
    items: list[list[str]]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> Iterator[Windows]:
    """The distinct windows of all items (item_id, text) and the items that hold each, in bounded parts.

    Items without words, text or id have no windows.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words, text, _, _ = word_numbers([t or "" for t in frame["text"]], ALPHANUMERIC)
            rows = []
            for k, item in enumerate(frame["item"]):
                own = words[text == k].view(np.int64)
                rows += [(item, own[s : s + window]) for s in range(max(len(own) - window, 0) + 1) if len(own)]
            yield pd.DataFrame(rows, columns=["item", "phrase"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter("item is not null")
    found = (items.mapInPandas(cut, "item string, phrase array<long>")
             .groupBy("phrase").agg(F.collect_set("item").alias("items")))
    held = []
    for row in found.toLocalIterator():
        held.append(row)
        if len(held) == PART:
            yield _pack(held, window)
            held = []
    yield _pack(held, window)


def _pack(rows: list, window: int) -> Windows:
    phrases = np.zeros((len(rows), window), np.int64)
    for k, row in enumerate(rows):
        phrases[k, : len(row.phrase)] = row.phrase
    return Windows(phrases.view(np.uint64), np.array([len(r.phrase) for r in rows], np.int64), [r.items for r in rows])


def leaks(texts: list[str], windows: Windows) -> list[tuple[int, list[dict], list[str]]]:
    """For each text of a shard: its words, the merged spans that windows cover (by word and by byte), the items."""
    words, text, start, end = word_numbers(texts, ALPHANUMERIC)
    counts = np.bincount(text, minlength=len(texts))
    result: list[tuple[int, list[dict], list[str]]] = [(int(n), [], []) for n in counts]
    if not len(words) or not len(windows.lengths):
        return result
    known, numbers = np.unique(words, return_inverse=True)
    at = np.minimum(np.searchsorted(known, windows.phrases), len(known) - 1)
    own = known[at] == windows.phrases
    # a phrase with a word that the shard lacks needs no search
    tried = np.flatnonzero((own | (np.arange(own.shape[1]) >= windows.lengths[:, None])).all(axis=1))
    if not len(tried):
        return result
    # a number that no phrase holds keeps phrases from running across texts
    place = np.arange(len(words)) + text
    shard = np.full(len(words) + len(texts), len(known), np.int64)
    shard[place] = numbers
    index = FMIndex(shard)
    low, high = index.search(np.where(own, at, -1)[tried], windows.lengths[tried])
    size = high - low
    which = np.repeat(tried, size)
    if not len(which):
        return result
    rows = np.arange(len(which)) - np.repeat(np.cumsum(size) - size - low, size)
    begin = np.searchsorted(place, index.locate(rows))
    order = np.argsort(begin, kind="stable")
    begin, which = begin[order], which[order]
    last = begin + windows.lengths[which]
    # the next span begins where no earlier window reaches
    reach = np.maximum.accumulate(last)
    fresh = np.append(True, (begin[1:] > reach[:-1]) | (text[begin[1:]] != text[begin[:-1]]))
    opens = np.flatnonzero(fresh)
    closes = np.append(opens[1:], len(begin)) - 1
    base = np.cumsum(counts) - counts
    for a, b in zip(begin[opens].tolist(), reach[closes].tolist(), strict=True):
        k = int(text[a])
        result[k][1].append({"first": a - int(base[k]), "last": b - int(base[k]), "start": int(start[a]), "end": int(end[b - 1])})
    pairs = np.unique(np.stack([text[begin], which]), axis=1)
    items: dict[int, set[str]] = {}
    for k, w in pairs.T.tolist():
        items.setdefault(k, set()).update(windows.items[w])
    for k, own in items.items():
        result[k][2].extend(sorted(own))
    return result


def contamination(spark: SparkSession, text: Column, parts: list[Broadcast]) -> Column:
    """struct<n_words, spans, items> of a text: what benchmark windows it holds, and where.

    A null or empty text has no words and no spans.
    """

    def search(part: Broadcast) -> Column:
        @once(SPANS)
        def find(texts: pd.Series) -> pd.DataFrame:
            rows = [row for run in text_runs(texts, SHARD_CHARS) for row in leaks(run, part.value)]
            return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

        return find(text)

    found = [search(part) for part in parts]
    if len(found) == 1:
        return found[0]
    return F.struct(found[0].getField("n_words").alias("n_words"),
                    F.array_sort(F.flatten(F.array(*[f.getField("spans") for f in found]))).alias("spans"),
                    F.array_distinct(F.flatten(F.array(*[f.getField("items") for f in found]))).alias("items"))


def covered(spans: Column) -> Column:
    """Words that sorted spans cover, each counted once."""
    return F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["last"] - F.greatest(s["first"], a["reach"]), F.lit(0))).alias("n"),
            F.greatest(s["last"], a["reach"]).alias("reach")), lambda a: a["n"])


def search_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All columns of ``docs`` and the contamination of each text, as column ``leaks``."""
    spark = docs.sparkSession
    small_batches(spark)
    parts = [spark.sparkContext.broadcast(part) for part in benchmark_windows(benchmark)]
    return docs.withColumn("leaks", contamination(spark, F.col("text"), parts))


def without_spans(text: Column, spans: Column) -> Column:
    """The text with the spans cut out, a line break in the place of each."""

    @once("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        def one(text: str | None, own: list[dict]) -> str | None:
            if text is None or not len(own):
                return text
            data, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
            for span in own:
                if span["start"] >= at:
                    kept.append(data[at : span["start"]])
                at = max(at, span["end"])
            return b"\n".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")

        return pd.Series([one(t, s) for t, s in zip(texts, found, strict=True)], dtype=object)

    return cut(text, spans)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, the words that benchmark windows cover, and the items they come from."""
    found = search_benchmark(scan_table(spark, folder, "documents").select("doc_id", "text"), scan_table(spark, folder, "benchmark"))
    hit = covered(F.col("leaks.spans"))
    return found.select(
        "doc_id", F.col("leaks.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("leaks.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("leaks.spans") > 0).alias("contaminated"))
