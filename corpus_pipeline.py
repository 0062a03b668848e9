"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before has written, so a stopped run loses one
stage at most. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.exact_dedup import mark_duplicates, text_digest
from tidepool.llm.labelled import labelled_sample, remainder
from tidepool.llm.mixing import copies_by_source, document_size
from tidepool.llm.ngram_join import ngram_components
from tidepool.llm.packing import pack_documents
from tidepool.llm.toxicity import train, without_toxic
from tidepool.runtime import new_run_dir
from tidepool.sources.tables import read_input

LABELLED_DOCUMENTS = 20_000


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that are predicted to be toxic."""
    labels = read_input(spark, tables_dir, "labels")
    model = train(labelled_sample(docs, labels, "toxic", remainder("doc_id", 5) != 0, LABELLED_DOCUMENTS))
    return without_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id, and one row of it if its row is repeated."""
    same = ["doc_id", "text_sha256"]
    kept = mark_duplicates(docs).where("kept").select(*same).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("text_sha256"))
    return rows.join(kept, same, "left_semi").groupBy(*same).agg(F.min("row").alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    groups = ngram_components(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    Rows that share an id are told apart by source and size, in the same order
    on both sides, so each row gets the copies that were dealt to it.
    """
    dealt = F.sort_array(F.collect_list(F.struct("source", "size", "copies")))["copies"]
    taken = copies_by_source(docs).groupBy("doc_id").agg(dealt.alias("_copies"))
    order = Window.partitionBy("doc_id").orderBy(F.col("source").cast("string"), document_size(F.col("text").cast("string")))
    each = docs.join(taken, "doc_id").withColumn("_nth", F.row_number().over(order))
    each = each.withColumn("_copies", F.element_at("_copies", F.col("_nth"))).where("_copies > 0")
    return each.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all that is left into training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path, "before spaces")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_input(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
