"""From raw documents to a training mix: a pipeline of the text operators.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on;
``run`` writes each stage's result to the shared folder and reads it back as the
next one's input, so a lost executor or a failed stage costs one stage's work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import decontaminate, language, mixing, near_dup, repeats
from roadlens.llm.common import unused_name
from roadlens.sources.tables import read_table
from roadlens.sources.workspace import new_run_dir


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are recognised as one of the languages that the documents'
    own labels teach; without any label, all documents that hold a letter."""
    return language.in_known_language(docs, language.fit_language_model(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dup.without_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has; emptied ones go."""
    kept = repeats.without_repeats(docs)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_tests(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passages to speak of."""
    return decontaminate.decontaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a weighted mix of the sources uses, with the times it uses
    each in ``uses`` (with underscores added where documents have such a column)."""
    placed = mixing.with_places(docs.select("doc_id", "text", "source", F.struct("*").alias("document")), F.array("source"))
    plan, _, _ = mixing.mixing_plan(placed, mixing.ranked_weights)
    used = mixing.with_uses(placed, plan).where("uses > 0")
    return used.select("document.*", F.col("uses").alias(unused_name(docs, "uses")))


STAGES = [
    ("language ID", with_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_tests),
    ("source mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix made from the table ``documents``."""
    folder = new_run_dir(spark, "corpus")

    def apply(docs: DataFrame, stage: tuple) -> DataFrame:
        name, function = stage
        path = f"{folder}/{name.replace(' ', '_')}"
        function(spark, docs, tables_dir).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(apply, STAGES, read_table(spark, tables_dir, "documents"))
