"""Turns raw documents into token files for training, in five stages.

Each stage gets the documents that the one before it kept, and all but the last return documents in
their own columns. ``run`` writes every stage's result to the session's shared folder and reads it back,
so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm.common import RunTables, read_table
from fleetlake.llm.contamination import without_contaminated
from fleetlake.llm.language import fit_language_model, with_language
from fleetlake.llm.mixing import mixed_documents
from fleetlake.llm.near_duplicates import without_near_duplicates
from fleetlake.llm.token_files import TOKENIZER_FILE, token_files


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are in no language the labelled ones teach."""
    return with_language(docs, fit_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near duplicates: texts that share 80 % of their runs of five words."""
    return without_near_duplicates(docs, shingle_words=5)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a question of the benchmark."""
    return without_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Chooses the documents that bring the corpus to its target weights."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the documents as token files and lists where each one stands."""
    return token_files(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_questions),
    ("mixing", mix_to_targets),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over the documents in ``folder`` and returns the places of the token files."""
    docs, tables = read_table(spark, folder, "documents"), RunTables(spark, "corpus_pipeline")
    for _, stage in STAGES:
        docs = tables.keep(stage(spark, docs, folder))
    return docs
