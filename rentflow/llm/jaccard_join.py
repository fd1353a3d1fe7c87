"""Exact Jaccard join of documents by their word n-grams, in a metric space.

The Jaccard distance is a metric, so pivots can divide documents into Voronoi
regions: two linked documents meet in one region if each document is also
copied to every region whose pivot is nearly as close as its own. Regions that
are still too large are divided again.

Unrelated documents share no n-gram and lie at distance 1 from each other and
from every pivot, where no pivot tells them apart. Documents are therefore first
gathered into zones of documents that could be linked at all: of two linked
documents, the n-grams with the smallest hashes (their anchors) overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow.llm.common import small_batches, stored, text_runs, write_parts
from rentflow.llm.components import components
from rentflow.llm.words import SPACED, mix, word_numbers
from rentflow.session import run_dir
from rentflow.sources.tables import scan_table

BLOCK_CHARS = 1 << 19
#: Documents and n-grams that one task joins at once; larger regions are divided.
REGION_SETS = 2_000
REGION_GRAMS = 2_000_000
PIVOTS = 8
#: So many blocks further, on either side, a set is copied at a time where pairs of blocks are joined.
STEPS = 4


def shingles(texts: list[str], size: int) -> list[np.ndarray]:
    """Each text's distinct n-grams of ``size`` words, as sorted numbers.

    A text of fewer words has one n-gram, all of it; without words it has none.
    """
    words, text, _, _ = word_numbers(texts, SPACED)
    grams = words.copy()
    for k in range(1, size):
        grams[:-k] = mix(grams[:-k] * np.uint64(3)) + words[k:]
    grams = mix(grams)
    ends = np.cumsum(np.bincount(text, minlength=len(texts)))
    found = []
    for begin, end in zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True):
        if end - begin >= size:
            found.append(np.unique(grams[begin : end - size + 1]))
        elif end > begin:
            whole = words[begin : begin + 1]
            for word in words[begin + 1 : end]:
                whole = mix(whole * np.uint64(3)) + word
            found.append(mix(whole + np.uint64(end - begin)))
        else:
            found.append(words[:0])
    return found


def anchor_count(n: int, per_cent: int) -> tuple[int, int]:
    """How many anchors a set of ``n`` n-grams has, and how many of the commonest it can spare.

    Linked sets share at least ``per_cent`` of the n-grams of either, so their
    first n - shared + 1 + spare hashes have 1 + spare in common. Small sets can
    spare fewer: of the n-grams that they must share, one has to remain.
    """
    shared = -(-n * per_cent // 100)
    spare = min(math.ceil(n * (100 - per_cent) / 200) + 2, shared - 1)
    return min(n, n - shared + 1 + spare), spare


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, set_id (a digest of the set; null: empty), n (its size)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [own for texts in text_runs(frame["text"], BLOCK_CHARS) for own in shingles(texts, size)]
            ids = [int((mix(own).sum(dtype=np.uint64) ^ np.uint64(len(own))).view(np.int64)) if len(own) else None for own in sets]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "set_id": pd.array(ids, "Int64"), "n": [len(own) for own in sets]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, set_id long, n long")


def anchors(docs: DataFrame, size: int, per_cent: int) -> DataFrame:
    """set_id, spare, anchor: the anchors of each text's set; copies in one batch count once."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: set[int] = set()
            for texts in text_runs(frame["text"], BLOCK_CHARS):
                ids, spares, found = [], [], []
                for own in shingles(texts, size):
                    if len(own):
                        key = int((mix(own).sum(dtype=np.uint64) ^ np.uint64(len(own))).view(np.int64))
                        if key not in seen:
                            seen.add(key)
                            count, spare = anchor_count(len(own), per_cent)
                            ids.append(key)
                            spares.append(spare)
                            found.append(own[:count])
                if found:
                    sizes = [len(f) for f in found]
                    yield pd.DataFrame({"set_id": np.repeat(ids, sizes), "spare": np.repeat(spares, sizes).astype(np.int32),
                                        "anchor": np.concatenate(found).view(np.int64)})

    return docs.select("text").mapInPandas(run, "set_id long, spare int, anchor long")


def zones(docs: DataFrame, size: int, per_cent: int) -> DataFrame:
    """node (set_id), component: sets that share an anchor, directly or through others.

    Each set leaves out as many of its commonest anchors as it can spare, so a
    passage that many documents quote does not gather them all.
    """
    found = anchors(docs, size, per_cent)
    common = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1")
    shared = found.join(common, "anchor").groupBy("set_id", "anchor").agg(F.max("spare").alias("spare"), F.max("uses").alias("uses"))
    order = Window.partitionBy("set_id").orderBy(F.desc("uses"), "anchor")  # a set's anchors: bounded by its text
    rare = stored(shared.withColumn("rank", F.row_number().over(order)).filter("rank > spare").select("set_id", "anchor"), "anchors")
    hubs = rare.groupBy("anchor").agg(F.min("set_id").alias("hub"))
    return components(rare.join(hubs, "anchor").filter("set_id <> hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b")))


def distances(own: np.ndarray, others: list[np.ndarray]) -> list[float]:
    return [1 - (c := len(np.intersect1d(own, o, assume_unique=True))) / max(len(own) + len(o) - c, 1) for o in others]


def by_size(regions: DataFrame, per_cent: int) -> DataFrame:
    """Split regions into classes of similar set sizes; sets near a class's upper end join the next one, too.

    Linked sets differ in size by the threshold at most, so they meet in the class of the larger.
    """
    def size_class(n: Column) -> Column:
        return F.floor(F.log(n.cast("double") + 1e-9) / math.log(max(1.5, 100 / per_cent))).cast("int")

    classes = F.array_distinct(F.array(size_class(F.col("n")), size_class(F.floor(F.col("n") * 100 / per_cent))))
    return regions.withColumn("class", F.explode(classes)).select(
        F.concat_ws("/", "region", "class").alias("region"), "set_id", "n", "grams")


def by_rare_grams(regions: DataFrame, per_cent: int) -> DataFrame:
    """Split regions into sets that share one of their rarest n-grams, directly or through others.

    Rare means few uses in the region. Linked sets share so many n-grams that one
    of them is among the rarest n - shared + 1 of both, so a template that many
    documents fill in differently gathers none of them. Sets that share no rare
    n-gram have no link and are left out.
    """
    def spell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin in range(0, len(frame), 64):
                part = frame.iloc[begin : begin + 64]
                yield pd.DataFrame({"region": np.repeat(part["region"].to_numpy(), part["n"]), "node": np.repeat(part["node"].to_numpy(), part["n"]),
                                    "n": np.repeat(part["n"].to_numpy(), part["n"]), "gram": np.frombuffer(b"".join(part["grams"]), "<i8")})

    # a node is a set in one region: by its size, a set may be in two
    nodes = regions.withColumn("node", F.xxhash64("region", "set_id"))
    # one 64-bit number names an n-gram of a region
    held = nodes.select("region", "node", "n", "grams").mapInPandas(spell, "region string, node long, n long, gram long").select(
        "node", "n", F.xxhash64("region", "gram").alias("gram"))
    uses = held.groupBy("gram").agg(F.count(F.lit(1)).alias("uses")).filter("uses > 1")
    own = Window.partitionBy("node")  # a set's n-grams: bounded by its text
    rarest = F.col("n") - F.ceil(F.col("n") * per_cent / 100) + 1
    rare = stored(held.join(uses, "gram").withColumn("rank", F.row_number().over(own.orderBy("uses", "gram")))
                  .withColumn("shared", F.count(F.lit(1)).over(own)).filter(F.col("rank") + F.col("n") - F.col("shared") <= rarest)
                  .select("node", "gram"), "rare-grams")
    hubs = rare.groupBy("gram").agg(F.min("node").alias("hub"))
    found = components(rare.join(hubs, "gram").filter("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    return nodes.join(found, "node").select(F.concat_ws("/", "region", "component").alias("region"), "set_id", "n", "grams")


def divide(regions: DataFrame, per_cent: int, most: int, grams: int) -> list[DataFrame]:
    """Divide regions (region, set_id, n, grams) until each has at most ``most`` sets and ``grams`` n-grams.

    Every linked pair still meets in a region. Large regions are divided by size
    and rare n-grams first, then by pivots. The regions come in parts to be joined
    one after the other: where only pairs of blocks are left, all copies of a set
    together grow with the region, but those of one part do not.
    """
    reach = 2 * (100 - per_cent) / 100 + 1e-9
    ready, later, level = [], [], 0

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The cells of each set: its nearest pivot's, and those of pivots nearly as near."""
        for frame in frames:
            cells = []
            for body, others in zip(frame["grams"], frame["pivots"], strict=True):
                far = distances(np.frombuffer(body, "<u8"), [np.frombuffer(o, "<u8") for o in others])
                cells.append([k for k, d in enumerate(far) if d <= min(far) + reach])
            yield frame[["region", "set_id", "n", "grams", "sets", "total"]].assign(cells=cells)

    while True:
        sizes = regions.groupBy("region").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("total"))
        large = stored(sizes.filter((F.col("sets") > most) | ((F.col("total") > grams) & (F.col("sets") > 2))), "large-regions")
        if large.isEmpty():
            return [_all([*ready, regions]), *later]
        ready.append(regions.join(large, "region", "left_anti"))
        rest = regions.join(large, "region")
        if not level:
            sized = stored(by_size(rest.drop("sets", "total"), per_cent), "sized")
            regions, level = stored(by_rare_grams(sized, per_cent), "rare-regions"), 1
            continue
        first = Window.partitionBy("region").orderBy(F.xxhash64("set_id", F.lit(level)), "set_id")
        pivots = (rest.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= PIVOTS)
                  .groupBy("region").agg(F.collect_list("grams").alias("pivots")))
        dealt = stored(rest.join(pivots, "region").mapInPandas(
            deal, "region string, set_id long, n long, grams binary, sets long, total long, cells array<int>"), "voronoi")
        # Pivots that cannot tell a region's sets apart would copy them without end: deal such a region by pairs of blocks.
        cells = dealt.select("region", "sets", F.explode("cells").alias("cell")).groupBy("region", "cell").agg(
            F.count(F.lit(1)).alias("own"), F.max("sets").alias("sets"))
        alike = stored(cells.groupBy("region").agg(F.max("own").alias("own"), F.sum("own").alias("copies"), F.max("sets").alias("sets"))
                       .filter("own > 0.7 * sets or copies > 3 * sets").select("region"), "alike")
        blocks = F.ceil(2 * F.greatest(F.col("sets") / most, F.col("total") / grams)).cast("int")
        own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
        # Block k meets the blocks k, k + 1, ... around a circle; each pair has its smaller distance on it.
        own_block = dealt.join(alike, "region").withColumn("blocks", blocks).withColumn("own", own)
        widest = own_block.agg(F.max("blocks")).first()[0] or 0
        pairs = own_block.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
            "apart", F.least(F.pmod(F.col("other") - F.col("own"), "blocks"), F.pmod(F.col("own") - F.col("other"), "blocks")))
        later += [pairs.filter(F.col("apart").between(first_step, first_step + STEPS - 1)).select(
            F.concat_ws("/", "region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "set_id", "n", "grams")
            for first_step in range(0, widest // 2 + 1 if widest else 0, STEPS)]
        regions = dealt.join(alike, "region", "left_anti").withColumn("cell", F.explode("cells")).select(
            F.concat_ws("/", "region", "cell").alias("region"), "set_id", "n", "grams")
        level += 1


def _all(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def join_region(ids: np.ndarray, sets: list[np.ndarray], per_cent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links of one region do."""
    sizes = np.array([len(s) for s in sets])
    # n-grams are numbered in their order, so one sort gives both the numbers and each n-gram's holders
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable").astype(np.int32)
    grams = grams[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    uses = np.diff(np.append(first, len(grams)))
    grams = np.empty(len(order), np.int32)
    grams[order] = np.repeat(np.arange(len(first), dtype=np.int32), uses)
    holders, first = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order], np.append(first, len(order))
    begin = np.cumsum(sizes) - sizes
    group = np.arange(len(sets))
    links = []
    for k in range(len(sets)):
        own = grams[begin[k] : begin[k] + sizes[k]]
        lists = [holders[a:b] for a, b in zip(first[own].tolist(), first[own + 1].tolist(), strict=True) if b - a > 1]
        if not lists:
            continue
        both = np.bincount(np.concatenate(lists), minlength=len(sets))
        near = np.flatnonzero((100 * both >= per_cent * (sizes + sizes[k] - both)) & (group != group[k]))
        for other in near.tolist():
            if group[other] != group[k]:
                links.append((int(ids[k]), int(ids[other])))
                group[group == group[other]] = group[k]
    return links


def similar_groups(docs: DataFrame, size: int = 5, per_cent: int = 80, most: int = REGION_SETS, grams: int = REGION_GRAMS) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable by links) of every document.

    Documents link when their sets of n-grams (``size`` words) have at least
    ``per_cent`` of their union in common. A null text is empty; a text without
    words links with nothing, copies of it included. Repeated rows share a
    group. An empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    nodes = stored(sketches(docs, size), "sets")
    zone = stored(zones(docs, size, per_cent), "zones")
    chosen = (nodes.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("rep"))
              .join(zone.withColumnRenamed("node", "set_id"), "set_id").select("rep", F.col("component").alias("zone")))

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [own for texts in text_runs(frame["text"], BLOCK_CHARS) for own in shingles(texts, size)]
            ids = [int((mix(own).sum(dtype=np.uint64) ^ np.uint64(len(own))).view(np.int64)) if len(own) else 0 for own in sets]
            yield pd.DataFrame({"region": frame["zone"].astype(str), "set_id": ids, "n": [len(own) for own in sets],
                                "grams": [own.astype("<u8").tobytes() for own in sets]})

    texts = docs.join(chosen.hint("shuffle_hash"), F.col("doc_id") == F.col("rep")).select("zone", "text")
    regions = stored(texts.mapInPandas(gather, "region string, set_id long, n long, grams binary"), "regions")

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame[frame["n"] > 0].drop_duplicates("set_id")
        found = join_region(frame["set_id"].to_numpy(), [np.frombuffer(b, "<u8") for b in frame["grams"]], per_cent) if len(frame) > 1 else []
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links = write_parts(run_dir(docs.sparkSession, "links"), (
        part.groupBy("region").applyInPandas(link, "a long, b long") for part in divide(regions, per_cent, most, grams)))
    group = stored(components(links), "groups")
    grouped = nodes.join(group.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "class", F.coalesce("component", "set_id"))
    least = grouped.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word n-grams agree to 90 % or more."""
    return similar_groups(scan_table(spark, folder, "documents"), size=3, per_cent=90)
