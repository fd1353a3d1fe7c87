"""Token counts that follow edits without encoding whole texts again.

A text is kept as a segment tree: its leaves are runs of whole pre-tokens with
their lengths and token counts, its inner nodes hold sums. An edit encodes only
the leaves that it touches, with a neighbour where it reaches a boundary, and
updates the sums above them.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.bpe import Codec, codec
from rentflow.llm.common import once, small_batches

LEAF_CHARS = 512
#: Pre-tokens never run from other characters into white space, so texts may be cut there.
CUT = re.compile(r"(?<=\S)(?=[ \n\t\r])")
TREE = "struct<lengths:array<int>,tokens:array<int>>"


class SegmentTree:
    """Lengths and token counts of a text's leaves, with their sums in heap order."""

    def __init__(self, lengths: np.ndarray, tokens: np.ndarray):
        self.width = 1 << max(len(lengths) - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width : self.width + len(lengths)] = np.stack([lengths, tokens], axis=1)
        first = self.width
        while first > 1:
            self.sums[first // 2 : first] = self.sums[first : 2 * first].reshape(-1, 2, 2).sum(axis=1)
            first //= 2

    def leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def put(self, leaf: int, length: int, tokens: int) -> None:
        node = leaf + self.width
        change = np.array([length, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def replace(self, first: int, last: int, lengths: list[int], tokens: list[int]) -> None:
        """Put new leaves in the place of those from ``first`` to ``last``; only a longer list builds the sums anew."""
        free = last - first + 1 - len(lengths)
        if free >= 0:
            for leaf, own in enumerate(zip(lengths + [0] * free, tokens + [0] * free, strict=True), first):
                self.put(leaf, *own)
            return
        old = self.sums[self.width :]
        new = np.concatenate((old[:first], np.stack([lengths, tokens], axis=1), old[last + 1 :]))
        self.__init__(*new[new[:, 0] > 0].T)


def leaves(text: str) -> list[str]:
    """Pieces of about LEAF_CHARS characters that encode independently."""
    found, start = [], 0
    while start < len(text):
        cut = CUT.search(text, start + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        found.append(text[start:end])
        start = end
    return found


def split_region(region: str) -> list[str]:
    """The leaves of an edited region. One that is no longer than two leaves stays whole, so small edits don't crumble the tree."""
    return leaves(region) if len(region) > 2 * LEAF_CHARS else [region]


def count(codec: Codec, text: str) -> int:
    return len(codec.encode(text)) // 4


def edit(tree: SegmentTree, text: str, start: int, length: int, new: str, codec: Codec) -> tuple[str, int]:
    """Replace ``length`` characters from ``start``; return the text and how many characters were encoded again."""
    start = min(max(start, 0), len(text))
    end = min(start + max(length, 0), len(text))
    total = len(text)
    text = text[:start] + new + text[end:]
    if not total:
        parts = split_region(text)
        tree.replace(0, tree.width - 1, [len(part) for part in parts], [count(codec, part) for part in parts])
        return text, len(text)
    first, begin = tree.leaf(max(start - 1, 0))  # with the leaf that ends where the edit starts
    last, last_begin = tree.leaf(min(end, total - 1))  # and the one that begins where it ends
    stop = last_begin + int(tree.sums[last + tree.width, 0]) + len(new) - (end - start)
    region = text[begin:stop]
    # The region must still end in front of white space and begin with it; else its neighbours join.
    while stop < len(text) and not (region and not region[-1].isspace() and text[stop] in " \n\t\r"):
        last += 1
        stop += int(tree.sums[last + tree.width, 0])
        region = text[begin:stop]
    while begin > 0 and not (region and region[0] in " \n\t\r" and not text[begin - 1].isspace()):
        first -= 1
        begin -= int(tree.sums[first + tree.width, 0])
        region = text[begin:stop]
    parts = split_region(region)
    tree.replace(first, last, [len(part) for part in parts], [count(codec, part) for part in parts])
    return text, len(region)


def token_tree(spark: SparkSession, text: Column, ranks_file: bytes) -> Column:
    """The leaves of a text: their lengths and token counts. Null and empty texts have none."""
    shared = spark.sparkContext.broadcast(ranks_file)

    @once(TREE)
    def build(texts: pd.Series) -> pd.DataFrame:
        own = codec(shared.value)
        parts = [leaves(text or "") for text in texts]
        return pd.DataFrame({"lengths": [[len(p) for p in found] for found in parts], "tokens": [[count(own, p) for p in found] for found in parts]})

    return build(text)


def edited(spark: SparkSession, text: Column, tree: Column, edits: Column, ranks_file: bytes) -> Column:
    """struct<text, n_tokens, n_encoded, tree> after a text's edits.

    ``edits``: array of struct<start int, length int, text string>, applied in
    order; places beyond the end count as the end; null is no edit. The tree
    can be kept for later edits. ``n_encoded`` counts characters encoded again.
    """
    shared = spark.sparkContext.broadcast(ranks_file)

    @once(f"struct<text:string,n_tokens:long,n_encoded:long,tree:{TREE}>")
    def apply(texts: pd.Series, trees: pd.DataFrame, lists: pd.Series) -> pd.DataFrame:
        own, rows = codec(shared.value), []
        for text, lengths, tokens, changes in zip(texts, trees["lengths"], trees["tokens"], lists, strict=True):
            kept, text, again = SegmentTree(np.asarray(lengths, np.int64), np.asarray(tokens, np.int64)), text or "", 0
            for change in changes if changes is not None else []:
                text, encoded = edit(kept, text, change["start"], change["length"], change["text"] or "", own)
                again += encoded
            used = kept.sums[kept.width :][kept.sums[kept.width :, 0] > 0]
            rows.append((text, int(kept.sums[1, 1]), again, {"lengths": used[:, 0].tolist(), "tokens": used[:, 1].tolist()}))
        return pd.DataFrame(rows, columns=["text", "n_tokens", "n_encoded", "tree"])

    return apply(text, tree, edits)


def recount(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """doc_id, n_tokens, n_tokens_after, n_encoded of documents (doc_id, text, edits).

    Null and empty texts have no tokens before their edits. Repeated rows are edited alike. An empty table gives no rows.
    """
    spark = docs.sparkSession
    small_batches(spark)
    trees = docs.select("doc_id", "text", "edits", token_tree(spark, F.col("text"), ranks_file).alias("tree"))
    after = trees.select("doc_id", "tree", edited(spark, F.col("text"), F.col("tree"), F.col("edits"), ranks_file).alias("after"))
    total = F.aggregate("tree.tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    return after.select("doc_id", total.alias("n_tokens"), F.col("after.n_tokens").alias("n_tokens_after"), F.col("after.n_encoded").alias("n_encoded"))
