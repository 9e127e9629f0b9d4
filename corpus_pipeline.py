"""From raw documents to training sequences: without toxic texts, junk and near copies, packed to 1024 tokens.

Each stage takes (spark, docs, tables), where ``docs`` holds what the stage before kept and ``tables`` is the folder of the
stored tables. All stages but the last return rows of ``documents`` with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.llm.near_duplicates import near_duplicates
from eventloom.llm.packing import pack_documents
from eventloom.llm.quality_rules import passing_documents
from eventloom.llm.scratch import stored
from eventloom.llm.tokens import default_tokenizer_file
from eventloom.llm.toxicity import clean_documents, train_toxicity
from eventloom.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a model trained on the stored labels does not find toxic."""
    return clean_documents(docs, train_toxicity(docs, read_table(spark, tables, "labels")))


def drop_junk(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return passing_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near copies."""
    copies = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token ids in sequences of 1024."""
    return pack_documents(docs, default_tokenizer_file("byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("quality rules", drop_junk), ("near duplicates", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the stored documents, each reading what the one before wrote."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
