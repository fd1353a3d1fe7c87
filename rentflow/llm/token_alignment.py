"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the same bytes, at different places. Where tokens of both
end together, a text falls into groups; tokens of a group correspond to each
other, and how many documents hold a pair of ids in one group tells how well the
pair fits. Ids' links can carry embeddings or counts from one vocabulary to the other.

Texts are encoded and aligned in blocks of a few megabytes. A block holds each
pair of ids once, so counting shuffles blocks' pairs, not the documents', and no
frequent pair is heavy: it has one row per block.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.bpe import Codec
from rentflow.llm.common import small_batches, stored
from rentflow.sources.tables import scan_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: A word with the spaces before it, and those that end the text.
UNIT = re.compile(r" +[^ ]+(?: +\Z)?| +\Z")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_ranks(vocabulary: bytes) -> bytes:
    """Rank file content for a byte-level vocabulary file whose ids are in the order of its merges.

    The file writes each byte as a printable character: bytes that are printable
    in Latin-1 as themselves, the others as the characters from 256 on.
    """
    model = json.loads(vocabulary)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    as_byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {token["content"] for token in model["added_tokens"]}
    ids = {token: number for token, number in model["model"]["vocab"].items() if token not in special}
    merged = [ids["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids don't follow its merges")
    return b"\n".join(base64.b64encode(bytes(map(as_byte.__getitem__, token))) + b" %d" % number for token, number in ids.items())


class PieceEncoder:
    """Encodes a text word by word: no piece joins a space to what stands before it."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(k) for k in range(self._model.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the model has pieces that reach over a space")
        self.tokens = [bytes([int(found[1], 16)]) if (found := BYTE_PIECE.fullmatch(piece)) else piece.replace("▁", " ").encode()
                       for piece in pieces]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, and their number per text. Each text is empty or begins with a space.

        A text has none if its pieces don't give its bytes.
        """
        units = [UNIT.findall(text) for text in texts]
        known: dict[str, int] = {}
        unit = np.fromiter((known.setdefault(u, len(known)) for found in units for u in found), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(found) for found in units])
        pieces = self._model.encode([u[1:] for u in known], num_threads=1)
        differs = np.array([b"".join([self.tokens[k] for k in ids]) != u.encode() for u, ids in zip(known, pieces, strict=True)], bool)
        lost = np.bincount(text, differs[unit], len(texts)) > 0
        unit, text = unit[~lost[text]], text[~lost[text]]
        sizes = np.fromiter(map(len, pieces), np.int64)
        ids = np.fromiter(chain.from_iterable(pieces), np.int64)
        return ids[ranges((np.cumsum(sizes) - sizes)[unit], sizes[unit])], np.bincount(text, sizes[unit], len(texts)).astype(np.int64)


class Aligner:
    """Both vocabularies, and the alignment of a block of texts."""

    def __init__(self, ranks: bytes, model: bytes):
        self.first, self.second = Codec(ranks), PieceEncoder(model)
        self.sizes = [np.array([len(token) for token in side.tokens]) for side in (self.first, self.second)]
        #: An id with what follows it: the next id of its side, or the end of its side of the group.
        self.names = np.array([f"{k}{mark}" for side, marks in zip(self.sizes, (",|", ",;"), strict=True)
                               for k in range(len(side)) for mark in marks], object)

    def encode(self, texts: list[str | None]) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """Per side, all texts' ids and their number per text, for a space and the text."""
        spaced = [" " + text if text else "" for text in texts]
        right, n_right = self.second.encode(spaced)
        packed = [self.first.encode(text) if n else b"" for text, n in zip(spaced, n_right.tolist(), strict=True)]
        left = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
        return (left, np.array([len(ids) // 4 for ids in packed], np.int64)), (right, n_right)

    def align(self, texts: list[str | None]) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Counts, groups and links per text, and a, b, docs of each pair of ids in the block."""
        sides, tables = self.encode(texts), []
        for (token, number), sizes in zip(sides, self.sizes, strict=True):
            ends = np.cumsum(sizes[token])
            doc = np.repeat(np.arange(len(texts)), number)
            tables.append(pd.DataFrame({"start": ends - sizes[token], "doc": doc, "token": token}))
        a, b = tables
        # the token of the other side that covers each token's start
        cover = pd.merge_asof(a, b[["start", "doc"]].assign(cover=b["start"]), on="start", by="doc")["cover"]
        a["group"] = np.cumsum((cover == a["start"]).to_numpy()) - 1  # a group begins where tokens of both sides do
        b["group"] = pd.merge_asof(b, a[["start", "doc", "group"]], on="start", by="doc")["group"].to_numpy(np.int64)
        n_groups = int(a["group"].max()) + 1 if len(a) else 0
        n_a, n_b = (np.bincount(side["group"], minlength=n_groups) for side in (a, b))
        of_doc = np.zeros(n_groups, np.int64)
        of_doc[a["group"]] = a["doc"]
        found = pd.DataFrame({
            "n_a": sides[0][1], "n_b": sides[1][1],
            "n_groups": np.bincount(of_doc, minlength=len(texts)),
            "n_links": np.bincount(of_doc, n_a * n_b, len(texts)).astype(np.int64), "groups": self._listed(a, b, len(texts))})
        found["links"], pairs = self._links(a, b, n_a * n_b > n_a + n_b, of_doc, len(texts))
        return found, pairs

    def _listed(self, a: pd.DataFrame, b: pd.DataFrame, texts: int) -> list[str]:
        """The groups of each text: ``a1,a2|b1;a3|b2,b3``."""
        group = np.concatenate([a["group"], b["group"]])
        order = np.argsort(group, kind="stable")
        last = np.concatenate([np.diff(side["group"], append=-1) != 0 for side in (a, b)])
        name = np.concatenate([2 * a["token"], 2 * (b["token"] + len(self.sizes[0]))]) + last
        names = self.names[name[order]].tolist()
        ends = np.cumsum(np.bincount(a["doc"], minlength=texts) + np.bincount(b["doc"], minlength=texts)).tolist()
        return ["".join(names[begin:end])[:-1] for begin, end in zip([0, *ends[:-1]], ends, strict=True)]

    def _links(self, a: pd.DataFrame, b: pd.DataFrame, wide: np.ndarray, of_doc: np.ndarray, texts: int) -> tuple[list[bytes], pd.DataFrame]:
        """Packed links per text, and the block's pairs that they number."""
        (group_a, token_a, times_a), (group_b, token_b, times_b) = (self._distinct(side, wide) for side in (a, b))
        first = np.searchsorted(group_b, np.arange(len(wide)))
        partners = np.bincount(group_b, minlength=len(wide))[group_a]
        left = np.repeat(np.arange(len(group_a)), partners)
        right = ranges(first[group_a], partners)
        width = len(self.sizes[1])
        pair, number = np.unique(token_a[left] * width + token_b[right], return_inverse=True)
        links, times = summed(of_doc[group_a[left]] * max(len(pair), 1) + number, times_a[left] * times_b[right])
        doc, number = np.divmod(links, max(len(pair), 1))
        ends = np.searchsorted(doc, np.arange(texts + 1))
        packed = [pack(number[begin:end], times[begin:end]) for begin, end in zip(ends[:-1], ends[1:], strict=True)]
        return packed, pd.DataFrame({"a": pair // width, "b": pair % width, "docs": np.bincount(number, minlength=len(pair))})

    def _distinct(self, side: pd.DataFrame, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """group, token, times, by group. Tokens repeated in a wide group are counted: its links are those of its distinct tokens."""
        group, token = side["group"].to_numpy(), side["token"].to_numpy()
        many = wide[group]
        keys, times = summed(group[many] << 32 | token[many], np.ones(int(many.sum()), np.int64))
        group, token = np.concatenate([group[~many], keys >> 32]), np.concatenate([token[~many], keys & 0xFFFFFFFF])
        times = np.concatenate([np.ones(len(group) - len(keys), np.int64), times])
        order = np.argsort(group, kind="stable")
        return group[order], token[order], times[order]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sum of each one's values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[begins], np.add.reduceat(values[order], begins)


def pack(numbers: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending numbers of pairs, as steps, and how often each pair is linked."""
    return zstandard.compress(np.concatenate([np.diff(numbers, prepend=0), times]).astype("<i8").tobytes(), 1)


def unpack(links: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, times = np.frombuffer(zstandard.decompress(links), "<i8").reshape(2, -1)
    return np.cumsum(steps), times


@cache
def aligner(ranks: bytes, model: bytes) -> Aligner:
    """One aligner per pair of vocabularies and Python worker."""
    return Aligner(ranks, model)


def align(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups, links, block, pairs of every text.

    ``vocabulary`` is the content of a byte-level BPE vocabulary file (side a),
    ``model`` that of a sentence-piece model with byte fallback (side b), which
    puts a space before the text; side a gets that space too. ``groups`` lists
    both sides' ids by group: ``a1,a2|b1;a3|b2,b3``. All tokens of a group are
    linked with each other. ``links``, ``block`` and ``pairs`` serve ``link_counts``.

    Null and empty texts, and those that a side can't give back byte by byte,
    have no tokens. Repeated rows and null ids are treated like any other row,
    and an empty table gives an empty one. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    files = spark.sparkContext.broadcast((byte_ranks(vocabulary), model))  # vocabularies: their size is fixed

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, pairs = aligner(*files.value).align(frame["text"].tolist())
            found["doc_id"], found["block"] = frame["doc_id"], frame["row"].iloc[0]
            found["pairs"] = [pairs.to_dict("list")] + [None] * (len(found) - 1)
            yield found

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row")).mapInPandas(
        work, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, "
              "block long, pairs struct<a:array<int>,b:array<int>,docs:array<int>>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """The rows of ``align``, stored, with n_best and count_sum in place of links, block and pairs.

    A pair's count is the number of documents that link it. ``n_best`` counts a
    document's links whose pair has the highest count of its side-a id, ties
    included; ``count_sum`` adds up the counts of all its links.
    """
    pairs = aligned.filter("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs.a", "pairs.b", "pairs.docs")).alias("number", "pair"))
    pairs = pairs.select("block", "number", "pair.a", "pair.b", "pair.docs")
    counts = pairs.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    judged = pairs.select("block", "number", "a", "b").join(counts, ["a", "b"]).join(best, "a").select(
        F.col("block").alias("of_block"), "number", "count", (F.col("count") == F.col("best")).alias("is_best"))
    rest = aligned.drop("pairs")
    kept = [field for field in rest.schema.fields if field.name not in ("links", "block")]

    def add_up(texts: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        count, is_best = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)
        count[table["number"]], is_best[table["number"]] = table["count"], table["is_best"]
        links = [unpack(packed) for packed in texts["links"]]
        texts["n_best"] = [int(is_best[number] @ times) for number, times in links]
        texts["count_sum"] = [int(count[number] @ times) for number, times in links]
        return texts.drop(columns=["links", "block"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept) + ", n_best long, count_sum long"
    return rest.groupBy("block").cogroup(judged.groupBy("of_block")).applyInPandas(add_up, schema)


def document_alignments(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of every document by the two public vocabularies, with a digest of its groups."""
    files = []
    for name in (BYTE_VOCABULARY, PIECE_MODEL):
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    aligned = align(scan_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return link_counts(stored(aligned.withColumn("groups", digest), "alignment")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
