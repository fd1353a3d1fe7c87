"""Cleaning of a text corpus, from raw documents to token ids.

``STAGES`` names the stages in order. Each takes (spark, docs, folder), where
``docs`` is what the stage before it kept and ``folder`` holds the tables that
stages learn from or search for (labels, benchmark). All but the last return
the columns of ``docs``, extra ones included. An empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm import bpe, decontaminate, exact_dedup, jaccard_join
from rentflow.llm import toxicity as abuse
from rentflow.llm.common import stored
from rentflow.sources.tables import scan_table


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity score reaches the threshold; learn from all labels."""
    model = abuse.fit(docs, scan_table(spark, folder, "labels").select("doc_id", "toxic"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), abuse.toxicity(spark, docs["text"], model).alias("found"))
    return rows.filter(F.col("found.score") < abuse.THRESHOLD).select("row.*")


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts keep the row with the largest id; of rows that repeat an id and its text, one."""
    stay = exact_dedup.deduplicate(docs).filter("kept").groupBy(
        F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest")).agg(F.count(F.lit(1)).alias("rows"))
    stay = stored(stay, "kept")
    norm = F.translate(F.coalesce(docs["text"], F.lit("")), exact_dedup.UPPER, exact_dedup.LOWER)
    kept = docs.join(stay.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(stay["kept_id"])
                     & (F.unhex(F.sha2(norm.cast("binary"), 256)) == stay["kept_digest"]), "left_semi")
    return kept if stay.filter("rows > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies (five words, 80 %)."""
    groups = jaccard_join.similar_groups(docs)
    gone = groups.filter("component_id <> doc_id").select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone.hint("shuffle_hash"), docs["doc_id"] == gone["gone_id"], "left_anti")


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts; a document that consists of nothing else goes."""
    found = decontaminate.search_benchmark(
        docs.select(F.struct(*docs.columns).alias("row"), "text"), scan_table(spark, folder, "benchmark"))
    # stored between the search and the cut, so that a task never holds a Python worker for each
    found = stored(found.select("row", F.col("leaks.spans").alias("spans")), "corpus/passages")
    text, spans = F.col("row.text"), F.col("spans")
    rest = F.when(F.size(spans) > 0, decontaminate.without_spans(text, spans)).otherwise(text)
    changed = {"text": F.col("rest"), "n_chars": F.when(F.size(spans) > 0, F.length("rest").cast("long")).otherwise(F.col("row.n_chars"))
               if "n_chars" in docs.columns else None}
    return (found.withColumn("rest", rest).filter((F.size(spans) == 0) | (F.trim("rest") != ""))
            .select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens, packed ids and the digest of the text that they decode to."""
    ranks_file = bpe.read_ranks()
    # stored before it is decoded, so that a task never holds two Python workers with a vocabulary each
    return stored(bpe.encode(docs, ranks_file), "corpus/encoded").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2(bpe.decode_ids(spark, F.col("ids"), ranks_file), 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", toxicity),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("benchmark_passages", benchmark_passages),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's rows are stored before the next one reads them."""
    docs = scan_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus/{name}")
    return docs
