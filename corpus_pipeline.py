"""Prepares a text corpus for training: a chain of stages over ``documents``.

Each stage gets the documents its predecessor kept; the last one makes the
shards of mixed text from them.  A stage's result is written
as Parquet before the next one starts, so lost executors cost at most the
running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweather.llm import decontamination, exact_dedup, language_id, mixing, simhash
from geoweather.llm.tables import Workspace, read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any recognisable language (no text, or no letter in it).

    Where no document has a usable label, no language can be learned, and
    every text with a letter stays.
    """
    labeller = language_id.train_labeller(docs)
    if labeller is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.detect_language(docs, labeller)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    found = exact_dedup.exact_duplicates(docs, Workspace.create(spark, "pipeline-exact"))
    return found.where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal SimHash fingerprints."""
    found = simhash.near_duplicates(docs, Workspace.create(spark, "pipeline-simhash"))
    return found.where("kept").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    found = decontamination.benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training text: blocks of the documents' words, by source in target proportions."""
    return mixing.mixed_blocks(docs, Workspace.create(spark, "pipeline-mix"))


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    workspace = Workspace.create(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        docs = workspace.save(stage(spark, docs, sf_dir), f"stage-{n}")
    return docs
