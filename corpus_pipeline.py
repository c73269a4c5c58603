"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame. Its result is written as
Parquet and read again as the documents of the next stage, so a lost executor costs part
of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.llm.mixing import mix_sources
from pitwall.llm.near_lines import drop_near_lines
from pitwall.llm.near_texts import near_duplicates
from pitwall.llm.packing import pack_documents
from pitwall.llm.queries import tokenizer_path
from pitwall.llm.toxicity import fit_toxicity, score_toxicity


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name in docs.columns:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from the folder's labels does not call toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = _unused(docs, "score")
    return score_toxicity(docs, model, out=score).where(F.col(score) < 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later near copies of lines; those left without text go."""
    cleaned = drop_near_lines(docs).where("n_removed = 0 or text rlike '[^ \\\\t-\\\\r]'")
    changed = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed.cast("long")).select(*docs.columns)


def _numbered(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` with a written number of its own for every row: ids may repeat or be null."""
    return materialize(docs.withColumn(row, F.monotonically_increasing_id()))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of every group of near duplicates, and every
    document in no group."""
    row = _unused(docs, "row")
    rows = _numbered(docs, row)
    groups = near_duplicates(rows, width=5, per_cent=80, id_col=row).join(rows.select(row, "doc_id"), row)
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("kept")))
    kept = groups.groupBy("component_id").agg(least.alias("least")).select(F.col("least.kept").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix of sources in the ratio 1 : 2 : 3 takes them."""
    row = _unused(docs, "row")
    rows, copies = _numbered(docs, row), _unused(docs, "times")
    taken = mix_sources(rows, carry=[row]).where("copies > 0").select(row, F.col("copies").cast("int").alias(copies))
    return rows.join(taken, row).select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col(copies))).alias(copies)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens, with their ids."""
    return pack_documents(docs, tokenizer_path(), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
