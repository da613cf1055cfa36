"""Preparation of a training corpus: documents in, packed training sequences out.

``run`` applies the stages to the ``documents`` table in order. Each stage is
written to the shared folder and read again by the next, so a failure repeats
one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import decontamination, jobs, lines, simhash, toxicity
from cadenza.llm.tables import stored
from cadenza.workspace import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go; null and empty texts are clean."""
    model = jobs.toxicity_model(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(model) < jobs.TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that repeat an earlier line of any document go, and documents of which nothing else is left.

    Null and blank texts and rows without an id stay as they are.
    """
    return lines.drop_repeated_lines(docs, run_folder(spark, "pipeline-lines"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays; rows without an id stay too.

    Documents are compared as they are now and as they were at first, since
    only the changed lines of a near copy may be left.
    """
    folder, first = run_folder(spark, "pipeline-simhash"), jobs.table(spark, sf_dir, "documents")
    kept = simhash.one_per_group(docs, f"{folder}/now", shingle_words=3, max_distance=2)
    return simhash.one_per_earlier_group(kept, first, f"{folder}/first", shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a notable share of benchmark text go, and shorter benchmark passages are cut out of the others."""
    return decontamination.without_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What is left is cut into token pieces and packed into training sequences."""
    return jobs.pack_documents(docs, run_folder(spark, "pipeline-packing"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs, folder = jobs.table(spark, sf_dir, "documents"), run_folder(spark, "pipeline")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), folder, name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
