"""Text quality as perplexity under an n-gram model of trusted text.

An interpolated model with modified Kneser-Ney discounts. A word, with its
punctuation, is expected after the word before it; what the discount of such a
pair leaves over goes to the word by itself, by the number of words it follows,
and then to its spelling, by character n-grams. The logarithm of a probability
is a sum of what the pair, each word and the spelling add. Pairs and words lie
in shards, and every document's pairs and words are joined with them there. A document is kept when its perplexity lies
below a high quantile of the trusted documents of its language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import code_points, discard, fold, small_batches, stored, text_runs, texts_among, write_parts
from rentflow.llm.words import character_span_numbers, mix
from rentflow.session import run_dir
from rentflow.sources.tables import scan_table

#: Length of the character n-grams. Their symbols have five bits, so spelling takes SYMBOLS ** ORDER numbers.
ORDER = 4
SYMBOLS = 32
#: Share of a language's trusted documents that the threshold lets through.
QUANTILE = 0.99
BLOCK_CHARS = 1 << 21
#: Least length that a text counts for in a block, so that a block's texts can be numbered in two bytes.
LEAST_CHARS = 64
#: Different words and pairs of the model, and uses of them in trusted text, that one task answers for.
SHARD_WORDS = 500_000
SHARD_USES = 8_000_000
#: Parts in which pairs are counted and joined, and in which documents are scored, one after the other, so that shuffles take less disk.
PAIR_PARTS = 3
DOCUMENT_PARTS = 8


@cache
def symbols() -> np.ndarray:
    """Symbol of each code point: 0 space, 1-26 letters without accents, 27 digits, 28 sentence marks, 29 marks, 30-31 other letters."""
    table = np.zeros(0x10000, np.uint8)
    for c in range(0x10000):
        char = chr(c)
        base = unicodedata.normalize("NFD", char)[0].lower()
        if "a" <= base <= "z":
            table[c] = ord(base) - 96
        elif char.isalpha():
            table[c] = 30 + c % 2
        elif char.isdigit():
            table[c] = 27
        elif not char.isspace() and c:
            table[c] = 28 if char in ".,;:!?" else 29
    return table


@cache
def characters() -> np.ndarray:
    """Each code point in lower case; white space is 0."""
    lower = [chr(c).lower() for c in range(0x10000)]
    return np.array([0 if chr(c).isspace() else ord(low) if len(low) == 1 else c for c, low in enumerate(lower)], np.uint32)


class Words(NamedTuple):
    before: np.ndarray  # number of the word before each word; a text's first word follows an empty word
    number: np.ndarray  # hash of each word's characters
    text: np.ndarray  # the text that each word belongs to
    grams: np.ndarray  # the n-gram of symbols that ends at each character
    points: np.ndarray  # each character, those beyond 0xFFFF as 0xFFFF
    begin: np.ndarray  # where each word begins among the characters


def words(texts: list[str]) -> Words:
    """The words of all texts, in lower case.

    A word ends with the white space behind it, or the text's end. Each text ends with an empty word, like a paragraph.
    N-grams don't reach back beyond their word.
    """
    points, starts = code_points(texts, pad=2)
    short = np.minimum(points, 0xFFFF)
    marks = symbols()[short]
    plain = characters()[short]
    stops = np.flatnonzero(marks == 0)
    begin, end = stops[:-1] + 1, stops[1:] + 1
    depth = np.arange(1, len(marks), dtype=np.int32) - np.repeat(begin, end - begin).astype(np.int32)
    grams = marks[1:].astype(np.int32)
    for k in range(1, ORDER):
        grams[k:] += np.where(depth[k:] >= k, marks[1:-k], 0).astype(np.int32) * SYMBOLS**k
    number = character_span_numbers(np.where(points > 0xFFFF, points, plain), begin, end)
    # the first empty word is before all texts
    begin = begin[1:]
    return Words(number[:-1], number[1:], np.searchsorted(starts, begin, "right") - 1, grams[1:], plain[2:], begin - 2)


def pair_numbers(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of each pair of word numbers."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


class Spelling(NamedTuple):
    grams: np.ndarray  # logarithm of the probability of every n-gram's last symbol after the others
    points: np.ndarray  # logarithm of the probability of every character among those with its symbol

    def of(self, found: Words) -> np.ndarray:
        """Logarithm of the probability of each word's spelling."""
        return np.add.reduceat(self.grams[found.grams] + self.points[found.points], found.begin)


def count_grams(trusted: DataFrame) -> DataFrame:
    """gram, n over all trusted texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for texts in text_runs(frame["text"], BLOCK_CHARS):
                found, n = np.unique(words(texts).grams, return_counts=True)
                yield pd.DataFrame({"gram": found, "n": n})

    return trusted.select("text").mapInPandas(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """Discounts for counts of one, two, and three or more."""
    seen = {r.n: r.k for r in counts.filter("n <= 4").groupBy("n").agg(F.count(F.lit(1)).alias("k")).collect()}
    one, two, three, four = (max(seen.get(k, 0), 1) for k in (1, 2, 3, 4))
    y = one / (one + 2 * two)
    return [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.05) for k, a, b in ((1, one, two), (2, two, three), (3, three, four))]


def raised(own: Column, base: Column) -> Column:
    """By how much adding the probability ``own`` raises the logarithm ``base`` of a probability, however small that is."""
    base = base.cast("double")
    return F.log(own) - base + F.log1p(F.exp(base) / own)


def learn_spelling(trusted: DataFrame) -> np.ndarray:
    """Natural logarithm of the probability of every n-gram's last symbol after the others.

    Without trusted text, all symbols are equally likely.
    """
    counts = stored(count_grams(trusted), "gram-counts")
    tables = [counts]
    for k in range(ORDER - 1, 0, -1):  # lower orders count in how many contexts an n-gram continues
        tables.append(stored(tables[-1].groupBy((F.col("gram") % SYMBOLS**k).cast("int").alias("gram")).agg(F.count(F.lit(1)).alias("n")), "gram-counts"))
    model = np.full(1, 1 / SYMBOLS, np.float32)
    for k, table in enumerate(reversed(tables), 1):
        cut = discounts(table)
        taken = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        context = F.floor(F.col("gram") / SYMBOLS).cast("int")
        totals = table.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(taken).alias("left"))
        seen = (table.withColumn("context", context).join(totals, "context")
                .select("gram", ((F.col("n") - taken) / F.col("total")).cast("float").alias("own")).toPandas())
        shares = totals.select("context", (F.col("left") / F.col("total")).cast("float").alias("back")).toPandas()
        back = np.ones(SYMBOLS ** (k - 1), np.float32)
        back[shares["context"].to_numpy()] = shares["back"].to_numpy()
        # unseen n-grams, too, get their context's share of the next lower order
        model = (back.reshape(SYMBOLS, -1, 1) * model.reshape(-1, SYMBOLS)).ravel() if k > 1 else np.repeat(model * back, SYMBOLS)
        model[seen["gram"].to_numpy()] += seen["own"].to_numpy()
    return np.log(model, out=model)


def learn_characters(trusted: DataFrame) -> np.ndarray:
    """Natural logarithm of the probability of every character among the characters with its symbol.

    Characters that trusted text lacks share the weight of as many uses as a symbol has different characters there.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0x10000, np.int64)
        for texts in text_runs((text for frame in frames for text in frame["text"]), BLOCK_CHARS):
            total += np.bincount(characters()[np.minimum(code_points(texts)[0], 0xFFFF)], minlength=0x10000)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"point": found, "n": total[found]})

    seen = trusted.select("text").mapInPandas(count, "point int, n long").groupBy("point").agg(F.sum("n").alias("n")).toPandas()
    uses = np.zeros(0x10000)
    uses[seen["point"].to_numpy()] = seen["n"].to_numpy()
    kind, own = symbols(), np.unique(characters())
    total, different, size = (np.bincount(kind[own], of, SYMBOLS) for of in (uses[own], uses[own] > 0, np.ones(len(own))))
    different = np.maximum(different, 1)
    chance = (uses + (different / np.maximum(size, 1))[kind]) / (total + different)[kind]
    chance[0xFFFF] /= 1 << 20  # stands for all characters beyond it
    return np.log(chance).astype(np.float32)


def count_pairs(trusted: DataFrame, part: int) -> DataFrame:
    """before, word, n of one of PAIR_PARTS parts of the pairs of words in trusted texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in text_runs((text for frame in frames for text in frame["text"] if text), BLOCK_CHARS):
            own = words(texts)
            pairs = pair_numbers(own.before, own.number)
            here = np.flatnonzero(pairs % np.uint64(PAIR_PARTS) == part)
            _, first, n = np.unique(pairs[here], return_index=True, return_counts=True)
            before, word = own.before[here[first]], own.number[here[first]]
            order = np.argsort(before)  # equal numbers in a row take less space
            yield pd.DataFrame({"before": before[order].view(np.int64), "word": word[order].view(np.int64), "n": n[order]})

    return (trusted.select("text").mapInPandas(count, "before long, word long, n long")
            .groupBy("before", "word").agg(F.sum("n").alias("n")).sortWithinPartitions("before"))


def spell_words(trusted: DataFrame, spelling: Spelling) -> DataFrame:
    """word, spelled (logarithm of the probability of its spelling) of the words in trusted texts, repeated between blocks."""
    shared = trusted.sparkSession.sparkContext.broadcast(spelling)  # SYMBOLS ** ORDER and 0x10000 numbers

    def spell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in text_runs((text for frame in frames for text in frame["text"] if text), BLOCK_CHARS):
            own = words(texts)
            number, first = np.unique(own.number, return_index=True)
            yield pd.DataFrame({"word": number.view(np.int64), "spelled": shared.value.of(own)[first]})

    return trusted.select("text").mapInPandas(spell, "word long, spelled float")


def discounted(counts: DataFrame) -> Column:
    """What the discounts take from each count ``n``."""
    cut = discounts(counts)
    return F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])


def packed(numbers: np.ndarray) -> bytes:
    """Increasing numbers as their differences, all first bytes before all second ones, so that the many zeros compress."""
    return np.diff(numbers, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel(), dtype=np.uint64)


def shard_edges(numbers: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins among increasing numbers; shards are ranges of numbers."""
    return np.searchsorted((numbers >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))


def pack_gains(gains: DataFrame, shards: int) -> DataFrame:
    """shard, words, gains: the numbers and gains of each shard, in the order of the numbers."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(frame["number"].to_numpy().view(np.uint64), frame["gain"].to_numpy()) for frame in frames]
        if parts:
            number, gain = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(number)
            number, gain = number[order], gain[order].astype("<f4")
            edge = shard_edges(number, shards).tolist()
            own = [s for s in range(shards) if edge[s] < edge[s + 1]]
            yield pd.DataFrame({"shard": own, "words": [packed(number[edge[s] : edge[s + 1]]) for s in own],
                                "gains": [gain[edge[s] : edge[s + 1]].tobytes() for s in own]})

    shard = F.shiftright(F.shiftrightunsigned("number", 32) * shards, 32).cast("int")
    return gains.select("number", F.col("gain").cast("float").alias("gain")).repartitionById(shards, shard).mapInPandas(
        pack, "shard int, words binary, gains binary")


def learn_words(trusted: DataFrame, spelling: Spelling, path: str) -> tuple[DataFrame, float, int]:
    """Packed gains of every word and pair of words, below ``path``; the logarithm of what is left to spellings; the number of shards.

    A word's gain holds what it adds as a word and as the word before the next one. Tables go when they are no longer
    read, ``path``/trusted among them, where the caller may have put the texts.
    """
    spark = trusted.sparkSession
    parts = [write_parts(f"{path}/pairs-{part}", [count_pairs(trusted, part)]) for part in range(PAIR_PARTS)]
    pairs = reduce(DataFrame.unionByName, parts)
    taken = discounted(pairs)
    uses = pairs.select("word", F.lit(1).alias("n"), F.lit(None).cast("float").alias("spelled"))
    spelled = spell_words(trusted, spelling).select("word", F.lit(0).alias("n"), "spelled")
    alone = write_parts(f"{path}/alone", [uses.unionByName(spelled).groupBy("word").agg(F.sum("n").alias("n"), F.max("spelled").alias("spelled"))])
    discard(spark, f"{path}/trusted")
    cut = discounted(alone)
    size = alone.agg(F.sum("n").alias("total"), F.sum(cut).alias("left")).first()
    back = float(np.log(size["left"] / size["total"])) if size["total"] else 0.0
    base = F.col("spelled") + F.lit(back)
    gain = raised((F.col("n") - cut) / F.lit(size["total"]), base)
    after = pairs.groupBy("before").agg(F.sum("n").alias("total"), F.sum(taken).alias("left"))
    # every word of a text is also the word before another, as texts begin and end with the same empty word
    known = write_parts(f"{path}/known", [alone.select("word", gain.alias("gain"), (base + gain).alias("chance")).join(
        after.withColumnRenamed("before", "word"), "word").withColumn("rest", F.log(F.col("left") / F.col("total"))).drop("left")])
    discard(spark, f"{path}/alone")
    used = known.agg(F.count(F.lit(1)).alias("words"), F.sum("total").alias("total")).first()
    shards = max(spark.sparkContext.defaultParallelism, -(-(used["words"] + (size["total"] or 0)) // SHARD_WORDS),
                 -(-2 * (used["total"] or 0) // SHARD_USES))

    @F.pandas_udf("long")
    def number(before: pd.Series, word: pd.Series) -> pd.Series:
        return pd.Series(pair_numbers(before.to_numpy().view(np.uint64), word.to_numpy().view(np.uint64)).view(np.int64))

    def together(part: DataFrame) -> DataFrame:
        return (part.select("before", "word", (F.col("n") - taken).alias("own"))
                .join(known.select(F.col("word").alias("before"), "total", "rest"), "before")
                .select("word", number("before", "word").alias("number"), (F.col("own") / F.col("total")).alias("own"), "rest")
                .join(known.select("word", "chance"), "word")
                .select("number", raised(F.col("own"), F.col("rest") + F.col("chance")).alias("gain")))

    gains = write_parts(f"{path}/gains", [pack_gains(
        known.select(F.col("word").alias("number"), (F.col("gain") + F.col("rest")).alias("gain")), shards)])
    for k, part in enumerate(parts):
        gains = write_parts(f"{path}/gains", [pack_gains(together(part), shards)])
        discard(spark, f"{path}/pairs-{k}")
    discard(spark, f"{path}/known")
    return gains, back, shards


def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list, list[str]]]:
    """Ids, languages and texts of consecutive documents, about BLOCK_CHARS characters at a time."""
    held: tuple[list, list, list[str]] = ([], [], [])
    size = 0
    for frame in frames:
        for row in zip(frame["doc_id"], frame["lang"], frame["text"], strict=True):
            for column, value in zip(held, row, strict=True):
                column.append(value)
            held[2][-1] = row[2] or ""
            size += max(len(held[2][-1]), LEAST_CHARS)
            if size >= BLOCK_CHARS:
                yield held
                held, size = ([], [], []), 0
    if held[0]:
        yield held


def perplexities(docs: DataFrame, trusted: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, lang, perplexity (per character; null without text) of every document under a model of ``trusted`` texts.

    ``docs`` should come from stored tables: a repeated task must see its rows in the same order.
    Documents are scored in DOCUMENT_PARTS parts, as what they ask of the model takes more space than their texts.
    ``path`` is the new folder of this run; its table ``trusted``, if there is one, is removed once it is counted.
    """
    spark = docs.sparkSession
    path = path or run_dir(spark, "quality")
    spelling = Spelling(learn_spelling(trusted), learn_characters(trusted))
    gains, back, shards = learn_words(trusted, spelling, path)
    shared = spark.sparkContext.broadcast(spelling)

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each block its documents with the sums of their words' spelling, and for each shard its words and pairs with their documents."""
        for k, (ids, langs, texts) in enumerate(blocks(frames)):
            block = (TaskContext.get().partitionId() << 32) + k
            said = words(texts)
            spelled = np.bincount(said.text, shared.value.of(said) + back, len(texts))
            number = np.concatenate((said.number, pair_numbers(said.before, said.number)))
            order = np.argsort(number, kind="stable")
            found, uses = np.unique(number, return_counts=True)
            edge = shard_edges(found, shards)
            place = np.append(0, np.cumsum(uses))[edge].tolist()
            edge = edge.tolist()
            users = np.tile(said.text.astype("<u2"), 2)[order]
            own = [s for s in range(shards) if edge[s] < edge[s + 1]]
            yield pd.DataFrame({
                "shard": own, "block": block, "words": [packed(found[edge[s] : edge[s + 1]]) for s in own],
                "uses": [uses[edge[s] : edge[s + 1]].astype("<u4").tobytes() for s in own],
                "docs": [users[place[s] : place[s + 1]].tobytes() for s in own], "sums": None, "ids": None, "langs": None})
            yield pd.DataFrame({"shard": [k % shards], "block": block, "words": None, "uses": None, "docs": None,
                                "sums": [np.stack([spelled, [len(t) for t in texts]]).astype("<f8").tobytes()], "ids": [ids], "langs": [langs]})

    def answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What a shard's words add to each document. The shard's part of the model comes first."""
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        known, gains = np.zeros(0, np.uint64), np.zeros(0)
        for frame in frames:
            rows = []
            for row in frame.itertuples():
                if row.block < 0:
                    parts.append((unpacked(row.words), np.frombuffer(row.gains, "<f4")))
                    continue
                if parts:
                    known, gains = map(np.concatenate, zip(*parts, strict=True))
                    order = np.argsort(known, kind="stable")  # merges the sorted parts
                    known, gains, parts = known[order], gains[order], []
                users = added = None
                if row.words is not None:
                    asked = unpacked(row.words)
                    at = np.minimum(np.searchsorted(known, asked), max(len(known) - 1, 0))
                    gain = np.where(known[at] == asked, gains[at], 0) if len(known) else np.zeros(len(asked))
                    sums = np.bincount(np.frombuffer(row.docs, "<u2"), np.repeat(gain, np.frombuffer(row.uses, "<u4")))
                    at = np.flatnonzero(sums)
                    users, added = at.astype("<u2").tobytes(), sums[at].astype("<f4").tobytes()
                rows.append((row.block, users, added, row.sums, row.ids, row.langs))
            yield pd.DataFrame(rows, columns=["block", "docs", "added", "sums", "ids", "langs"])

    def total(frame: pd.DataFrame) -> pd.DataFrame:
        about = frame[frame["sums"].notna()].iloc[0]
        sums, length = np.frombuffer(about["sums"], "<f8").reshape(2, -1).copy()
        for users, added in frame.loc[frame["docs"].notna(), ["docs", "added"]].itertuples(index=False):
            sums[np.frombuffer(users, "<u2")] += np.frombuffer(added, "<f4")
        found = pd.array(np.exp(-sums / (length + 1)), "Float64")
        found[length == 0] = pd.NA
        return pd.DataFrame({"doc_id": about["ids"], "lang": about["langs"], "perplexity": found})

    def scored(part: int) -> DataFrame:
        asked = (docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(DOCUMENT_PARTS)) == part)
                 .select(F.col("doc_id").cast("string"), F.col("lang").cast("string"), F.col("text").cast("string"))
                 .mapInPandas(ask, "shard int, block long, words binary, uses binary, docs binary, sums binary, "
                                   "ids array<string>, langs array<string>"))
        model = gains.withColumn("block", F.lit(-1).cast("long"))
        dealt = asked.unionByName(model, allowMissingColumns=True).repartitionById(shards, F.col("shard")).sortWithinPartitions("block")
        answers = dealt.mapInPandas(answer, "block long, docs binary, added binary, sums binary, ids array<string>, langs array<string>")
        return answers.groupBy("block").applyInPandas(total, "doc_id string, lang string, perplexity double").withColumn(
            "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))

    found = write_parts(f"{path}/perplexity", map(scored, range(DOCUMENT_PARTS)))
    discard(spark, f"{path}/gains")
    return found


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """doc_id, lang, perplexity, threshold, keep of every document.

    ``trusted_ids``: doc_id of trusted documents. A document without a language,
    or whose language has no trusted text, is held to the quantile of all
    trusted documents. Without text there is no perplexity, and keep is false.
    """
    small_batches(docs.sparkSession)
    ids = trusted_ids.select("doc_id").distinct()
    # The threshold comes from trusted documents that the model has not seen.
    unseen = fold("doc_id", 5) == 0
    path = run_dir(docs.sparkSession, "quality")
    scored = perplexities(docs, write_parts(f"{path}/trusted", [texts_among(docs, ids.filter(~unseen))]), path)
    trusted = scored.join(ids.filter(unseen), "doc_id", "left_semi").filter("perplexity is not null")
    limit = F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")
    overall = trusted.agg(limit).first()["threshold"]
    by_lang = trusted.filter("lang is not null").groupBy("lang").agg(limit)
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"))
    return scored.join(by_lang, "lang", "left").select(
        "doc_id", "lang", "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.col("perplexity").isNotNull() & threshold.isNull()).alias("keep"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by a model of the documents that are labelled good."""
    good = scan_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    return judge_quality(scan_table(spark, folder, "documents"), good)
