"""Runnable jobs over the text tables, one for each operator, with production parameters.

Each takes ``(spark, source_dir)``, reads whole tables, and returns one row for
each document, page, piece or query.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import alignment, byte_bpe, decontamination, language, lines, neighbours, packing, pii, secrets, simhash, spans, toxicity, webpages, whitening
from cadenza.workspace import run_folder

TOXIC_FROM = 0.3


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a public vocabulary's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_level_ranks(folder: str | None = None) -> bytes:
    """The public byte-level vocabulary of 50,000 tokens."""
    return vocabulary_file("byte_bpe_50k.tiktoken", folder)


def is_held_out() -> Column:
    """A quarter of all documents, chosen by id, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicate_groups(table(spark, source_dir, "documents"), run_folder(spark, "simhash"), 3, 2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets of every document: how many of each plain form, their digest, and all spans."""
    found = secrets.find_secrets(table(spark, source_dir, "documents"), byte_level_ranks())
    return _with_digest(found, ("assign", "access", "hex"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data of every document: how many plain ones of each kind, their digest, and all spans."""
    return _with_digest(pii.find_personal_data(table(spark, source_dir, "documents")), pii.KINDS)


def _with_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return found.select(
        "doc_id",
        *(spans.count_of("spans", kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans.listed(spans.base_only("spans")), 256).alias("base_sha256"),
        spans.listed("spans").alias("spans"),
    )


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without lines that repeat an earlier one."""
    return lines.drop_repeated_lines(table(spark, source_dir, "documents"), run_folder(spark, "line_dedup"))


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    found = webpages.extract_main_text(table(spark, source_dir, "pages"), run_folder(spark, "page_text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by models learned from the labelled documents that are not held out."""
    docs = table(spark, source_dir, "documents")
    models = language.train_language_models(docs.filter(~is_held_out()))
    found = language.identify_languages(docs, models)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_documents(table(spark, source_dir, "documents"), run_folder(spark, "packing"))


def pack_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of ``docs`` with a checksum in place of their token ids, packed."""
    pieces = packing.token_pieces(docs, byte_level_ranks())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(digests, folder)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = table(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), run_folder(spark, "neighbours"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity(docs, labels.filter(~is_held_out()))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, by a model learned from the labels that are not held out."""
    docs = table(spark, source_dir, "documents")
    score = toxicity.toxicity_score(toxicity_model(docs, table(spark, source_dir, "labels")))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs, benchmark = table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark")
    items = F.array_join(F.array_sort(F.transform("hits.items", lambda i: i.cast("string"))), ",")
    return decontamination.find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        decontamination.is_contaminated("hits").alias("contaminated"),
    )


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document's tokens of two public vocabularies line up, and how usual their links are in the corpus."""
    ranks, model = byte_level_ranks(), vocabulary_file("piece_bpe_32k.model")
    aligned = alignment.align_tokens(
        table(spark, source_dir, "documents"), partial(alignment.ByteLevelTokens, ranks), partial(alignment.PieceTokens, model)
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return alignment.score_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), run_folder(spark, "alignment"))


def byte_level_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number and digest of every document's tokens in a vocabulary for many languages, and of what they decode to."""
    tokenizer = byte_bpe.ByteLevelTokenizer(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_documents(table(spark, source_dir, "documents"), tokenizer).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded(tokenizer), 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first sixteen whitened components of every vector, with its distance from the mean and how good the fit is.

    Vectors are whitened as whole numbers: 64 steps to one, counted from a million below zero.
    """
    step = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = whitening.finite(table(spark, source_dir, "embeddings")).select("vec_id", step.alias("x"))
    found = whitening.whiten(vectors, run_folder(spark, "whitening"), components=16)
    return found.select("*", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("col").alias("whitened"),
        F.get("explained", F.col("pos")).alias("explained"),
        "identity_error",
    )
