"""Byte-level BPE encoding and decoding of whole texts.

A text of ordinary length is encoded where it lies. A long one is cut into
chunks that overlap; the chunks are split into pre-tokens in parallel, and
neighbours are joined where their pre-token boundaries fall together again
inside the overlap. The pieces between those boundaries are encoded
independently, so one very long text keeps many tasks busy. Decoding
concatenates the tokens' raw bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rentflow.llm.common import once, small_batches, stored
from rentflow.sources.tables import scan_table

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 12
#: Runs of white space from this length on are encoded apart: the split pattern's look-ahead backtracks over them.
LONG_SPACE = 10_000


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file's content; ``folder`` defaults to the TOKENIZER_DIR environment variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Codec:
    """Encoder and decoder for one rank file. Ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._space = regex.compile(r"\s{%d,}" % LONG_SPACE)

    @cached_property
    def _split(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT)

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self.tokens) if token}
        return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        ids: list[int] = []
        at = 0
        if len(text) >= LONG_SPACE:
            for run in self._space.finditer(text):
                # before other text, the last character of a run belongs to what follows it
                end = run.end() if run.end() == len(text) else run.end() - 1
                ids += self._split.encode_ordinary(text[at : run.start()])
                ids += self._whole.encode_ordinary(text[run.start() : end])
                at = end
        ids += self._split.encode_ordinary(text[at:])
        return np.asarray(ids, dtype="<u4").tobytes()

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))


@cache
def codec(ranks_file: bytes) -> Codec:
    """One codec per rank file and Python worker."""
    return Codec(ranks_file)


def encode_text(spark: SparkSession, text: Column, ranks_file: bytes) -> Column:
    shared = spark.sparkContext.broadcast(ranks_file)  # a vocabulary: its size is fixed

    @once(BinaryType())
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(codec(shared.value).encode)

    return encode(text)


def decode_ids(spark: SparkSession, ids: Column, ranks_file: bytes) -> Column:
    shared = spark.sparkContext.broadcast(ranks_file)

    @once(BinaryType())
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(codec(shared.value).decode)

    return decode(ids)


def boundaries(text: str, start: int) -> list[int]:
    """Pre-token boundaries of a chunk, as positions in the whole text.

    Only those where a piece may end whatever follows it: behind a character
    that is no white space, where white space or another kind of character begins.
    """
    found = []
    for token in regex.finditer(SPLIT, text):
        end = token.end()
        if end < len(text) and not text[end - 1].isspace() and (
                text[end].isspace() or regex.match(r"\p{L}\P{L}", text[end - 1 : end + 1])):
            found.append(start + end)
    return found


def chunks(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """row, k, start, body of each overlapping chunk of the long texts."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row, text in zip(frame["row"], frame["text"], strict=True):
                for first in range(0, len(text), chunk * 64):  # a few chunks at a time
                    starts = range(first, min(first + chunk * 64, len(text)), chunk)
                    yield pd.DataFrame({"row": row, "k": [s // chunk for s in starts], "start": starts,
                                        "body": [text[s : s + chunk + overlap] for s in starts]})

    return long.select("row", "text").mapInPandas(cut, "row long, k long, start long, body string")


def pieces(long: DataFrame, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Cut long texts (row, text) into row, piece, text: pieces that encode independently, in order.

    Two neighbouring chunks are cut at the first boundary that both of them
    find in their overlap. Without one (a single run longer than the overlap),
    they stay one piece.
    """

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ends = [boundaries(body, start) for body, start in zip(frame["body"], frame["start"], strict=True)]
            edge = frame["start"].tolist()
            frame["head"] = [[e for e in found if e < s + overlap] for found, s in zip(ends, edge, strict=True)]
            frame["tail"] = [[e for e in found if e >= s + chunk] for found, s in zip(ends, edge, strict=True)]
            yield frame

    dealt = chunks(long, chunk, overlap).repartition("row", "k")
    marked = dealt.mapInPandas(mark, "row long, k long, start long, body string, head array<long>, tail array<long>")
    order = Window.partitionBy("row").orderBy("k")
    cut = F.when(F.col("k") == 0, F.lit(0)).otherwise(F.array_min(F.array_intersect(F.lag("tail").over(order), "head")))
    joined = (marked.withColumn("cut", cut)
              .withColumn("next", F.coalesce(F.lead(F.coalesce("cut", "start")).over(order), F.lit(1 << 62)))
              .withColumn("piece", F.count("cut").over(order)))
    begin = F.coalesce("cut", "start")
    length = F.least(F.col("next") - begin, F.lit(chunk + overlap)).cast("int")
    part = F.col("body").substr((begin - F.col("start") + 1).cast("int"), length)
    return (joined.select("row", "piece", "k", part.alias("part")).groupBy("row", "piece")
            .agg(F.array_join(F.array_sort(F.collect_list(F.struct("k", "part"))).getField("part"), "").alias("text")))


@F.pandas_udf(BinaryType())
def join_bytes(parts: pd.Series) -> pd.Series:
    return parts.map(b"".join)


def encode(docs: DataFrame, ranks_file: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """doc_id, ids (packed token ids) of every text.

    A null or empty text has no ids. Repeated rows and null ids are encoded
    like any other row; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    short = texts.filter(F.length("text") <= chunk).select("doc_id", encode_text(spark, F.col("text"), ranks_file).alias("ids"))
    long = stored(texts.filter(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    encoded = pieces(long, chunk, overlap).repartition("row", "piece").select(
        "row", "piece", encode_text(spark, F.col("text"), ranks_file).alias("ids"))
    whole = encoded.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("piece", "ids"))).getField("ids").alias("parts"))
    return short.unionByName(long.select("row", "doc_id").join(whole, "row").select(
        "doc_id", join_bytes("parts").alias("ids")))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return its token count and the digests of ids and decoded text."""
    ranks_file = read_ranks(tokenizer_dir)
    encoded = encode(scan_table(spark, folder, "documents"), ranks_file)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(spark, F.col("ids"), ranks_file), 256).alias("decoded_sha256"))
