"""The corpus operators applied to a folder of tables.

Each job takes a ``SparkSession`` and the folder holding ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet``, ``pages.parquet`` and
``embeddings.parquet``, and returns one row for each row of its table, unless it
says otherwise.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    decontamination, licenses, lines, manifest, nearest, pages, quality, sharding, simhash, spelling, tokens, toxicity, warc,
)
from eventide.sources.storage import shared_dir

#: Texts with this toxicity or more count as toxic, and texts with this quality or more as good.
TOXIC_SCORE = 0.7
GOOD_SCORE = 0.5
#: Words in a shingle and most differing bits of near duplicates.
SHINGLE, DISTANCE = 4, 4
BENCHMARK_WINDOW = 10
#: One in so many distinct words of a document is misspelt on purpose, to have variants whose form is known.
MISSPELT = 31
SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def is_held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, by their ids: their labels are left for measuring and never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Classifier:
    """The classifier learned from labelled toxic and unlabelled documents that aren't held out."""
    known = labels.where(F.col("toxic").isNotNull() & ~is_held_out()).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    learnable = documents.where(~is_held_out())
    ids = learnable.select("doc_id")
    toxic = ids.join(known.where("toxic = 1").select("doc_id"), "doc_id", "left_semi")
    unlabelled = ids.join(labels.where("toxic is not null").select("doc_id"), "doc_id", "left_anti")
    return toxicity.train(toxic, unlabelled, prior, texts=learnable)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, to keep abusive text out of the corpus."""
    documents = read(spark, data_dir, "documents")
    model = toxicity_model(documents, read(spark, data_dir, "labels"))
    scored = toxicity.score(documents.select("doc_id", "text"), model, out="score")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well written each document is, learned without labels, to drop boilerplate and noise."""
    scored = quality.score_quality(read(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.select(
        "doc_id", "quality.votes", "quality.chance", "quality.score",
        (F.col("quality.score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are licence texts and which carry licence notices, to settle what may be used."""
    return licenses.find_licenses(read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of each document with digests of its ids and of the text they decode to, to compare encoders."""
    tokenizer = tokenizer or default_tokenizer()
    encoded = tokens.encode(read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    ids = encoded.select("doc_id", "encoded.n_tokens", "encoded.tokens")
    return tokens.decode(ids, tokenizer, "tokens").select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, so that evaluation stays honest."""
    found = decontamination.find_contamination(
        read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"), window=BENCHMARK_WINDOW
    )
    result = F.col("contamination")
    return found.select(
        "doc_id",
        result["n_words"].alias("n_words"),
        result["n_hit"].alias("n_hit"),
        F.size(result["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(result["items"], ","), 256).alias("items_sha256"),
        (result["n_hit"] > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, named by its smallest id."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=SHINGLE, max_distance=DISTANCE)
    return found.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS, maps: str | None = None) -> DataFrame:
    """The training shard of each document and its place there; shards have near-equal bytes.

    The map of slots to shards is kept in the folder ``maps``, by default one for each ``data_dir``
    in the shared folder. Later runs edit it, so documents move only as far as the sizes ask for it.
    """
    maps = maps or f"{shared_dir(spark)}/eventide/shard_maps/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    text = F.coalesce(F.col("text"), F.lit(""))
    records = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    totals = sharding.slot_totals(records, "size", "doc_id")
    slot_map = sharding.update_map(spark, totals, shards, maps)
    placed = sharding.assign_shards(records, slot_map, "doc_id", ["text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "placed.shard", F.col("placed.place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page, without menus, adverts and other parts beside it."""
    found = pages.extract_main_text(read(spark, data_dir, "pages"), out="main_text")
    return found.select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because others share them, with a digest of the text that is left."""
    found = lines.drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "deduped.n_lines", "deduped.n_dropped", F.sha2("deduped.text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, by inner product; one row for each pair."""
    found = nearest.nearest_by_product(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def tampered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs from a manifest of all documents, and what they say about copies of which half lost their line breaks."""
    documents = read(spark, data_dir, "documents")
    text = F.col("text")
    spoilt = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))

    def digest(text: Column) -> Column:
        return manifest.record_digest(*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars")], text)

    records = documents.select(
        "doc_id", "source", digest(text).alias("leaf"),
        digest(F.when(spoilt, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)).alias("copy"),
    )
    proofs = manifest.prove(manifest.build_manifest(records, "leaf", "source", "doc_id"))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof.siblings", ""), 256).alias("proof_sha256"),
        manifest.fold(F.col("copy"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all pages hold for each: its payload's length and digest, and the page with the same payload."""
    pages = read(spark, data_dir, "pages")
    archives = warc.write_archives(pages, f"{shared_dir(spark)}/eventide/archives/{uuid.uuid4().hex}")
    ids = pages.schema["page_id"].dataType
    return warc.read_pages(archives).select(
        F.col("id").cast(ids).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(ids).alias("refers_to")
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the documents that are found twice or more, each with the more frequent spelling it stems from."""
    words = spelling.count_words(read(spark, data_dir, "documents"), noise=MISSPELT).where("n >= 2")
    return spelling.group_variants(words)
