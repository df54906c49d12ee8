"""Prepare a documents table for training a language model, stage by stage.

Each stage is a function of (spark, docs, tables_dir). All but the last return
the documents that they keep, with their columns; the last returns training
sequences. ``run`` writes the result of each stage as Parquet and hands it to
the next one, so a lost executor costs one stage at most. Rejected documents
leave by an anti join with their ids: a document that a stage cannot judge,
such as one without an id, stays.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricebars.llm import cuckoo, language, minhash, packing, toxicity
from pricebars.sources.workspace import stage


Step = Callable[[SparkSession, DataFrame, str], DataFrame]
#: The setting for the size of batches, and Spark's default for it.
BATCH_LIMIT, UNSET = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def small_batches(step: Step) -> Step:
    """Hand texts to Python workers 4 MB at a time from this step on, unless the session sets a limit of its own.

    All stages run in the same workers, whose memory is what the largest batch took.
    """

    @functools.wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_LIMIT, UNSET) == UNSET:
            spark.conf.set(BATCH_LIMIT, "4m")
        return step(spark, docs, tables_dir)

    return run_step


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids, which are written first so that Spark knows their size."""
    return docs.join(stage(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(*docs.columns)


@small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the labels table, does not find toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return _without(docs, toxicity.score_toxicity(docs, labels).where("toxic"))


@small_batches
def drop_without_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are written in some language."""
    return _without(docs, language.identify(docs).where(f"lang_pred = '{language.NONE}'"))


@small_batches
def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts, the one with the smallest doc_id."""
    return _without(docs, cuckoo.exact_duplicates(docs).where("not kept"))


@small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id."""
    return _without(docs, minhash.near_duplicates(docs).where("not kept"))


@small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences, encoded with the tokenizer in the folder TOKENIZER_DIR."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("exact_copies", drop_copies),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the training sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name)
    return docs
