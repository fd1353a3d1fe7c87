"""Toxicity scores from a learned lexicon, misspellings included.

Abusive terms and stems are learned from labelled documents. A Levenshtein
automaton intersected with the lexicon's trie finds them and their
misspellings in every text; a window around each hit tells quoted terms from
plain ones. A small logistic model weighs the four kinds of hits.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.automaton import Automaton, Entry, build, find
from rentflow.llm.common import fold, labelled_sample, once, small_batches, stored, text_runs
from rentflow.sources.tables import scan_table

#: Labelled documents that the model is fitted on, at most, for each label.
SAMPLE = 10_000
#: Toxic documents that must use a term before its evidence is weighed.
SUPPORT = 3
#: Entries of one automaton, at most; a larger lexicon takes several.
ENTRIES = 400
#: Characters on either side of a hit that are searched for quotation marks.
WINDOW = 60
#: What closes a quotation, by the mark that opens it. Before a letter, ’ is an apostrophe.
CLOSING = {mark: re.compile(pattern) for mark, pattern in {
    '"': '"', "“": "”", "”": "”", "„": "[“”]", "«": "»", "»": "«", "‹": "›", "›": "‹", "‘": r"’(?!\w)", "「": "」"}.items()}
#: Marks that open a quotation in any place; the others do so only between a space or mark and a word.
ALWAYS_OPEN = "«‹「"
WORDS = re.compile(r"[^\W\d_]{3,}")
BLOCK_CHARS = 1 << 19
#: Multipliers of the hash functions whose least values sketch a text.
SKETCH = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint64)
THRESHOLD = 0.7


@dataclass
class Model:
    lexicon: list[Entry]
    automata: list[Automaton]
    harmless: frozenset[str]  # near misses of the lexicon that clean text uses
    weights: np.ndarray


def terms(text: str) -> set[str]:
    """The distinct words of a text, with an end mark, and their beginnings from four letters on."""
    found = set()
    for word in set(WORDS.findall(text.lower())):
        found.add(word + "$")
        found.update(word[:n] for n in range(4, min(len(word), 12) + 1))
    return found


def term_counts(sample: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """term, n: documents of the sample that use each term."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in (run for frame in frames for run in text_runs(frame["text"], BLOCK_CHARS)):
            counts: Counter[str] = Counter()
            for text in texts:
                counts.update(terms(text) if among is None else terms(text) & among)
            if counts:
                yield pd.DataFrame({"term": list(counts), "n": list(counts.values())})

    return sample.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def learn_lexicon(sample: DataFrame, toxic: int, clean: int) -> list[Entry]:
    """Terms that toxic documents use far more often than chance allows, in their most telling form."""
    often = {r.term: r.n for r in term_counts(sample.filter("label = 1")).filter(F.col("n") >= SUPPORT).toLocalIterator()}
    rare = {r.term: r.n for r in term_counts(sample.filter("label = 0"), frozenset(often)).toLocalIterator()}

    def surprise(a: int, b: int) -> float:
        """Log-likelihood ratio of a term with one rate per label against one rate for both."""
        both = (a + b) / (toxic + clean)
        return 2 * sum(n * math.log(n / m / both) for n, m in ((a, toxic), (b, clean)) if n)

    least = 2 * math.log(max(len(often), 2)) + 6
    told = [(n, term) for term, n in often.items()
            if n / toxic > 20 * rare.get(term, 0) / max(clean, 1) and surprise(n, rare.get(term, 0)) > least]
    longer: Counter[str] = Counter()  # the best support among the terms that continue a term
    for n, term in told:
        for k in range(4, len(term)):
            longer[term[:k]] = max(longer[term[:k]], n)
    told = [(n, term) for n, term in told if longer[term] < 0.9 * n]
    kept: dict[str, int] = {}
    for n, term in sorted(told, key=lambda t: (-t[0], -len(t[1]), t[1])):
        if not any(term[:k] in kept for k in range(4, len(term))):
            kept[term] = n
    return [Entry(term.rstrip("$"), not term.endswith("$")) for term in kept]


def build_all(lexicon: list[Entry]) -> list[Automaton]:
    """Automata of neighbouring entries, so that a word's first letter rules out most of them."""
    ordered = sorted(lexicon, key=lambda entry: entry.text)
    return [build(ordered[k : k + ENTRIES]) for k in range(0, len(ordered), ENTRIES)]


def without_copies(sample: DataFrame) -> DataFrame:
    """Leave one of the texts that share a rare-word sketch, so that copies of a text don't count as many witnesses."""

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            least = []
            for text in frame["text"]:
                words = WORDS.findall(text.lower())
                runs = [zlib.crc32(" ".join(words[k : k + 3]).encode()) for k in range(max(len(words) - 2, 1))]
                runs = np.array(runs, np.uint64)
                least.append([int((runs * m % np.uint64(4294967291)).min()) for m in SKETCH])
            yield frame[["doc_id"]].assign(least=least)

    seen: list[set[int]] = [set() for _ in SKETCH]
    copies = []
    for row in sample.orderBy("doc_id").mapInPandas(sketch, "doc_id long, least array<long>").toLocalIterator():
        if any(v in known for v, known in zip(row.least, seen, strict=True)):
            copies.append((row.doc_id,))
        for v, known in zip(row.least, seen, strict=True):
            known.add(v)
    return sample.join(F.broadcast(sample.sparkSession.createDataFrame(copies, "doc_id long")), "doc_id", "left_anti")


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether a quotation opens before the span and closes behind it, both within WINDOW characters."""
    opening = next((k for k in range(start - 1, max(start - WINDOW, 0) - 1, -1) if text[k] in CLOSING), None)
    if opening is None:
        return False
    mark = text[opening]
    if mark not in ALWAYS_OPEN and (text[opening - 1 : opening].isalnum() or text[opening + 1].isspace()):
        return False
    closing = CLOSING[mark]
    return not closing.search(text, opening + 1, start) and closing.search(text, end, end + WINDOW) is not None


def hits(texts: list[str], automata: list[Automaton]) -> Iterator[tuple[int, str, int, int, int, bool]]:
    """text number, word, start, end, edits, quoted."""
    for k, start, end, edits in zip(*(x.tolist() for x in find(automata, texts)), strict=True):
        yield k, texts[k][start:end], start, end, edits, is_quoted(texts[k], start, end)


def features(found: Iterator[tuple[int, str, int, int, int, bool]], n: int, harmless: frozenset[str]) -> np.ndarray:
    """By text: 1, and the logarithms of hits that are exact, exact and quoted, misspelled, misspelled and quoted."""
    counts = np.zeros((n, 4))
    for k, word, _, _, edits, quoted in found:
        if not edits or word not in harmless:
            counts[k, 2 * (edits > 0) + quoted] += 1
    return np.hstack([np.ones((n, 1)), np.log1p(counts)])


def fit_weights(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty on all but the constant."""
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [0.5] * (x.shape[1] - 1))
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge @ w
        w = w + np.clip(np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + ridge, slope), -2, 2)
        w[1:] = np.maximum(w[1:], 0)  # a hit never speaks for a text
    return w


def fit(docs: DataFrame, labels: DataFrame, each: int = SAMPLE) -> Model:
    """Fit on at most ``each`` documents of either label. ``labels``: doc_id, toxic (0, 1; others are left out)."""
    small_batches(docs.sparkSession)
    sample = stored(labelled_sample(docs, labels, "toxic", each), "toxicity-sample")
    sample = stored(without_copies(sample), "toxicity-sample")
    size = {r.label: r.n for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    lexicon = learn_lexicon(sample, toxic, clean) if toxic else []
    automata = build_all(lexicon)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            at = 0
            for texts in text_runs(frame["text"].str.lower(), BLOCK_CHARS):
                rows += [(frame["doc_id"].iat[at + k], word, edits, quoted)
                         for k, word, _, _, edits, quoted in hits(texts, automata)]
                at += len(texts)
            yield pd.DataFrame(rows, columns=["doc_id", "word", "edits", "quoted"])

    found = sample.mapInPandas(scan, "doc_id long, word string, edits int, quoted boolean").toPandas()
    rows = sample.select("doc_id", "label").toPandas()
    place = {d: k for k, d in enumerate(rows["doc_id"])}
    y = rows["label"].to_numpy(float)
    half = np.array([hash(int(d)) // 7 % 2 for d in rows["doc_id"]], dtype=int)
    near = [(place[d], w) for d, w, e in zip(found["doc_id"], found["word"], found["edits"], strict=True) if e]
    # Harmless near misses come from one half of the clean documents and are tried on the other half.
    tried = frozenset(w for k, w in near if not y[k] and not half[k])
    x = features(((place[r.doc_id], r.word, 0, 0, r.edits, r.quoted) for r in found.itertuples()), len(y), tried)
    use = half == 1 if (y[half == 1] == 1).any() else half >= 0
    # the constant follows the share of toxic documents among all labelled ones
    every = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    weight = np.where(y == 1, every.get(1, 0) / max(toxic, 1), every.get(0, 0) / max(clean, 1))
    weights = fit_weights(x[use], y[use], weight[use] / max(weight.min(), 1e-9)) if len(y) else np.array([-3.0, 0, 0, 0, 0])
    return Model(lexicon, automata, frozenset(w for k, w in near if not y[k]), weights)


def toxicity(spark: SparkSession, text: Column, model: Model) -> Column:
    """Score of a text from 0 to 1, higher for likelier abuse, and its hits as spans of the lower-cased text.

    A null or empty text has no hits and so the score of any text without hits.
    """
    shared = spark.sparkContext.broadcast(model)  # its lexicon comes from a sample of bounded size

    @once("score double, hits array<struct<start:int,end:int,edits:int,quoted:boolean>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        scores, spans = [], []
        for run in text_runs((t and t.lower() for t in texts), BLOCK_CHARS):
            found = list(hits(run, m.automata))
            scores.append(1 / (1 + np.exp(-np.clip(features(iter(found), len(run), m.harmless) @ m.weights, -30, 30))))
            own: list[list[dict]] = [[] for _ in run]
            for k, word, start, end, edits, quoted in found:
                if not edits or word not in m.harmless:
                    own[k].append({"start": start, "end": end, "edits": edits, "quoted": quoted})
            spans += own
        return pd.DataFrame({"score": np.concatenate(scores) if scores else [], "hits": spans})

    return score(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of one third of the ids are held out from learning."""
    docs = scan_table(spark, folder, "documents")
    labels = scan_table(spark, folder, "labels").select("doc_id", "toxic").filter(fold("doc_id", 3) != 1)
    model = fit(docs, labels)
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                         toxicity(spark, F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.score").alias("score"),
                         (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), F.size("found.hits").alias("n_hits"))
