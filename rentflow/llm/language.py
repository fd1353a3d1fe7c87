"""Language identification as inference of a mixture.

A text is a mixture of languages with unknown proportions. Character n-gram
likelihoods say how well each language explains each stretch of the text;
expectation-maximisation estimates the proportions; languages join the
document's set only while the likelihood gains more than each one costs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import code_points, fold, once, small_batches, text_runs
from rentflow.sources.tables import scan_table

#: Documents of each language that the model is fitted on, about; of a language with fewer, all.
SAMPLE = 20_000
BUCKETS = 1 << 16
#: Characters of a stretch, the unit that one language explains.
STRETCH = 64
#: Log-likelihood that another language must gain, in units of half the logarithm of the number of stretches.
PENALTY = 6.0
ROUNDS = 12
BLOCK_CHARS = 1 << 19


@dataclass
class Model:
    languages: list[str]
    logs: np.ndarray  # log-probability of each n-gram bucket, by bucket and language


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the texts' letter trigrams, lower-cased, with the place of each and where each text starts.

    Other characters count as one space between words.
    """
    points, starts = code_points([t.lower() for t in texts], pad=2)
    letters = letter_table()[points]
    points = np.where(letters, points, 32).astype(np.uint64)
    mixed = (points[:-2] * np.uint64(0x9E3779B1) + points[1:-1] * np.uint64(0x85EBCA77) + points[2:] * np.uint64(0xC2B2AE3D))
    mixed ^= mixed >> np.uint64(15)
    at = np.flatnonzero(letters[1:-1])  # trigrams around a letter
    return (mixed[at] * np.uint64(0x27D4EB2F) >> np.uint64(12)).astype(np.int64) % BUCKETS, at + 1, starts


_letters: list[np.ndarray] = []


def letter_table() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0]


def fit(docs: DataFrame, most: int = SAMPLE) -> Model:
    """Fit on about ``most`` documents of each language, picked by a hash of the id; a language with fewer is learned from all.

    Repeated rows count as often as they occur. Without any labelled document the model has no language.
    """
    small_batches(docs.sparkSession)
    labelled = docs.filter("lang is not null")
    share = labelled.groupBy("lang").agg((F.lit(most) / F.count(F.lit(1))).alias("share"))
    shares = {row["lang"]: row["share"] for row in share.filter("share < 1").collect()}
    limit = F.coalesce(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")], F.lit(1.0)) if shares else F.lit(1.0)
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < limit * (1 << 30)).select("lang", "text")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, own in frame.groupby("lang"):
                total = np.zeros(BUCKETS, np.int64)
                for run in text_runs(own["text"], BLOCK_CHARS):
                    total += np.bincount(grams(run)[0], minlength=BUCKETS)
                found = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": found, "n": total[found]})

    counts = (sample.mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.05)
    for k, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[own["bucket"], k] += own["n"]
    return Model(languages, np.log(table / table.sum(axis=0)).astype(np.float32)) if languages else Model([], np.zeros((BUCKETS, 0)))


def stretches(texts: list[str], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each stretch of letters in each language, and the text of each stretch."""
    buckets, at, starts = grams(texts)
    text = np.searchsorted(starts, at, "right") - 1
    unit = text * (1 << 32) + (at - starts[text]) // STRETCH
    first = np.flatnonzero(np.diff(unit, prepend=-1))
    if not len(first):
        return np.zeros((0, len(model.languages))), np.zeros(0, np.int64)
    return np.add.reduceat(model.logs[buckets], first, axis=0).astype(np.float64), text[first]


def mixtures(scores: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions by text and language, and how sure the leading language is.

    ``scores`` and ``text``: from ``stretches``, sorted by text. Starting from
    the best single language, each round offers every text its next best
    language and keeps it if the penalised likelihood rises.
    """
    langs = scores.shape[1]
    shares, sure = np.zeros((n, langs)), np.zeros(n)
    if not len(text) or not langs:
        return shares, sure
    first = np.flatnonzero(np.diff(text, prepend=-1))
    own = text[first]
    size = np.diff(np.append(first, len(text)))
    row = np.repeat(np.arange(len(own)), size)
    top = scores.max(axis=1, keepdims=True)
    likely = np.exp(np.maximum(scores - top, -60))

    def estimate(chosen: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expectation-maximisation over the chosen languages of some texts."""
        part = chosen[rows] / chosen[rows].sum(axis=1, keepdims=True)
        use = np.isin(row, rows)
        like, edge = likely[use], np.concatenate(([0], np.cumsum(size[rows])[:-1]))
        where = np.repeat(np.arange(len(rows)), size[rows])
        for _ in range(ROUNDS):
            joint = like * part[where]
            part = np.add.reduceat(joint / joint.sum(axis=1, keepdims=True), edge, axis=0) / size[rows][:, None]
        total = np.log((like * part[where]).sum(axis=1))
        return part, np.add.reduceat(total, edge)

    alone = np.add.reduceat(scores - top, first, axis=0)
    best = alone.argmax(axis=1)
    chosen = np.eye(langs)[best]
    found, value = chosen.copy(), alone.max(axis=1)
    gaps = np.exp(np.maximum(alone - value[:, None], -60))
    cost = PENALTY * (0.5 * np.log(size) + 1)
    open_rows = np.flatnonzero(size > 1) if langs > 1 else np.zeros(0, int)
    if len(open_rows):
        full, _ = estimate(np.ones_like(chosen), open_rows)
    while len(open_rows):
        rest = np.where(chosen[open_rows] > 0, -1, full)
        offered = chosen[open_rows].copy()
        offered[np.arange(len(open_rows)), rest.argmax(axis=1)] = 1
        trial = chosen.copy()
        trial[open_rows] = offered
        part, gained = estimate(trial, open_rows)
        better = gained - value[open_rows] > cost[open_rows]
        taken = open_rows[better]
        chosen[taken], found[taken], value[taken] = offered[better], part[better], gained[better]
        more = better & (offered.sum(axis=1) < langs)
        open_rows, full = open_rows[more], full[more]
    shares[own] = found
    sure[own] = found.max(axis=1) / gaps.sum(axis=1)
    return shares, sure


def language(spark: SparkSession, text: Column, model: Model) -> Column:
    """Leading language, score (its share of the text, lower if others explain the text as well) and all shares.

    A text that is null or has no letter is 'und' with score 0, and so is every text if the model has no language.
    """
    shared = spark.sparkContext.broadcast(model)  # BUCKETS numbers for each language

    @once("lang string, score double, shares map<string,double>")
    def infer(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        rows = []
        for run in text_runs(texts, BLOCK_CHARS):
            shares, sure = mixtures(*stretches(run, m), len(run))
            for own, score in zip(shares, sure, strict=True):
                known = {m.languages[k]: float(own[k]) for k in np.flatnonzero(own)}
                rows.append((max(known, key=known.get) if known else "und", float(score), known))
        return pd.DataFrame(rows, columns=["lang", "score", "shares"])

    return infer(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; one fifth of the ids is held out from learning. An empty table gives no rows."""
    docs = scan_table(spark, folder, "documents")
    held = fold("doc_id", 5) == 0
    model = fit(docs.select("doc_id", "text", "lang").filter(~held))
    found = docs.select("doc_id", held.alias("held_out"), language(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        F.col("found.shares").alias("shares"))
