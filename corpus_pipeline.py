"""Turns a table of raw documents into packed training sequences.

``run(spark, tables_dir)`` applies ``STAGES`` in order to ``documents``:
rejects low-quality documents, removes repeated lines, keeps one document of
each group of near duplicates, drops documents with benchmark passages, and
packs what is left into sequences of 2,048 tokens.  Each stage's result is
written as Parquet and read again, so that a later stage never repeats an
earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.decontamination import find_contamination
from cardlens.llm.line_dedup import MIN_CHARS, deduplicate_lines
from cardlens.llm.near_dedup import near_duplicates
from cardlens.llm.packing import pack_documents
from cardlens.llm.quality_rules import good_documents
from cardlens.llm.storage import stage


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the cutoffs are proven on the ``labels`` table."""
    return good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; those of which only a fragment is left go.

    A fragment has nothing but lines too short to be compared, and less text than was removed.  A text made mostly of
    short lines, such as a poem, therefore stays when its one long line is a repeat.
    """
    # The documents' own columns travel in one, so that none can clash with those of the operator.
    found = deduplicate_lines(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    only_short = ~F.col("text").rlike(rf"[^\n]{{{MIN_CHARS}}}")
    fragment = (F.col("n_removed_lines") > 0) & only_short & (2 * F.char_length(F.trim("text")) < F.char_length("row.text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return found.where(~F.coalesce(fragment, F.lit(False))).select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80% of its five-word shingles."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than 5% lies in passages of the ``benchmark`` table."""
    marked = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(marked.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 2,048 ids, one row for each piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line deduplication", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
