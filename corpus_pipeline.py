"""Turn raw documents into a training mix: filter, deduplicate, decontaminate and weigh them.

``STAGES`` are applied in order; each one's result is written and read again as the next one's
documents. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.decontamination import decontaminate
from lotline.llm.line_dedup import dedup_lines
from lotline.llm.mixing import mix_documents
from lotline.llm.quality_rules import keep_good_documents
from lotline.llm.simhash import drop_near_duplicates
from lotline.sources.storage import stored
from lotline.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and are usual for their language and source."""
    return keep_good_documents(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return dedup_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: four-word shingles, four bits."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of ``benchmark`` items that contaminate them.

    In a long document a whole item may be a small part; a passage of over 50 words counts anyway.
    """
    return decontaminate(docs, read_table(spark, tables_dir, "benchmark"), max_words=50)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: a row for each time a document is read."""
    mixed = mix_documents(docs).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_passages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
