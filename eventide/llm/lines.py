"""Removal of lines that many documents share (menus, footers, disclaimers)."""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.columns import free_name

_BLANKS = " \t\n\x0b\x0c\r"


def _line_hash(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer blanks and with A-Z lower-cased; None if it is short."""
    key = line.strip(_BLANKS)
    if len(key) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key.encode("utf-8").lower())


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 3,
    min_chars: int = 20,
    out: str = "deduped",
) -> DataFrame:
    """``docs`` with a struct column ``out`` of ``text``, ``n_lines`` and ``n_dropped``.

    Lines are told apart without outer blanks and without the case of A-Z. A
    line of at least ``min_chars`` characters found in ``min_docs`` documents
    or more stays only in the document with the largest id. ``n_lines`` counts
    the lines before dropping.

    Only 16-byte hashes are exploded and counted. A line shared by a third of
    all documents is spread by (hash, document) before it is counted, and each
    document gets back the hashes it loses; its own lines then keep their order.

    A null or empty text is one empty line. Rows with the same id are one
    document; rows without an id are one too, and sort before all others. A
    column already named ``out`` is replaced.
    """

    @F.pandas_udf("array<binary>")
    def hashes(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: list({_line_hash(x, min_chars) for x in (text or "").split("\n")} - {None})
        )

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, dropped):
            lines = (text or "").split("\n")
            left = lines
            if gone is not None:
                gone = set(gone)
                left = [x for x in lines if _line_hash(x, min_chars) not in gone]
            rows.append(("\n".join(left), len(lines), len(lines) - len(left)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    found = (
        docs.select(F.struct(F.col(id_col).alias("id")).alias("doc"), F.explode(hashes(F.col(text_col))).alias("hash"))
        .distinct()
    )
    shared = (
        found.groupBy("hash")
        .agg(F.count("*").alias("n_docs"), F.max("doc").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    doc, gone = free_name(docs, "loser"), free_name(docs, "lost_hashes")
    losers = (
        found.join(shared, "hash")
        .where(F.col("doc") != F.col("keeper"))
        .groupBy(F.col("doc.id").alias(doc))
        .agg(F.collect_list("hash").alias(gone))
    )
    joined = docs.join(losers, docs[id_col].eqNullSafe(losers[doc]), "left")
    return joined.withColumn(out, kept(docs[text_col], F.col(gone))).select(
        *[docs[c] for c in docs.columns if c.lower() != out.lower()], out
    )
