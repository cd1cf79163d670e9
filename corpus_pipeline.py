"""From raw documents to token ids: the corpus operators applied one after another.

Every stage takes the documents that the one before it kept. Its result is
written as Parquet, so a run that failed can go on from its last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, jobs, lines, simhash, tokens, toxicity
from eventide.sources.storage import list_names, shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those scored as toxic."""
    model = jobs.toxicity_model(docs, jobs.read(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, out="toxicity_").where(F.col("toxicity_") < jobs.TOXIC_SCORE).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others share; ``n_chars`` follows the text. No document goes."""
    found = lines.drop_repeated_lines(docs, out="deduped_")
    text = F.col("deduped_.text")
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return found.select(*[new[name].alias(name) if name in new else F.col(name) for name in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows without an id or with a repeated one are judged by their text like others.
    """
    # Row numbers can differ when they are computed again, so they are stored with the rows.
    numbered = docs.withColumn("row_", F.monotonically_increasing_id())
    path = f"{shared_dir(spark)}/eventide/corpus/{uuid.uuid4().hex}/numbered"
    numbered.write.parquet(path)
    rows = spark.read.schema(numbered.schema).parquet(path)
    found = simhash.near_duplicates(rows, "row_", shingle=jobs.SHINGLE, max_distance=jobs.DISTANCE)
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_")
    first = (
        rows.select("row_", "doc_id").join(found.select(F.col("id").alias("row_"), "component"), "row_")
        .groupBy("component").agg(F.min(order).alias("first")).select("first.row_")
    )
    return rows.join(first, "row_", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that hold a benchmark passage."""
    found = decontamination.find_contamination(
        docs, jobs.read(spark, sf_dir, "benchmark"), window=jobs.BENCHMARK_WINDOW, out="contamination_"
    )
    return found.where(F.col("contamination_.n_hit") == 0).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, packed as little-endian unsigned 32-bit integers."""
    return tokens.encode(docs.select("doc_id", "text"), jobs.default_tokenizer()).select(
        "doc_id", "encoded.n_tokens", "encoded.tokens"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored in ``folder``, by default a new shared one.

    Given the folder of a run that failed, stages that finished there are not run again.
    """
    folder = folder or f"{shared_dir(spark)}/eventide/corpus/{uuid.uuid4().hex}"
    docs = jobs.read(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        tries = f"{folder}/stage={place}"
        finished = [name for name in list_names(spark, tries) if "_SUCCESS" in list_names(spark, f"{tries}/{name}")]
        path = f"{tries}/{min(finished, default=uuid.uuid4().hex)}"
        if not finished:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
