"""A document table made into training tokens, in five stages.

``STAGES`` names them in order. Each takes the session, the documents that its predecessor left, and the folder of
the input tables; all but the last return documents with the same columns. ``run`` writes every stage's result as
Parquet in the session's checkpoint folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import mixing, tables
from ledgerline.llm.exact_dedup import exact_duplicates
from ledgerline.llm.language import UNKNOWN, fit_language, predict_language
from ledgerline.llm.near_dedup import near_duplicates
from ledgerline.llm.pieces import encode_documents
from ledgerline.plans.month import materialize

LEAST_CERTAIN = 0.4


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the network knows; those without letters or a likely language go."""
    found = predict_language(docs, fit_language(docs), keep=tuple(docs.columns))
    lang, score = map(F.col, found.columns[len(docs.columns) :])
    return found.where((lang != UNKNOWN) & (score >= LEAST_CERTAIN)).select(*[f"`{c}`" for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id; of rows repeated whole, one."""
    # Rows are told apart by text and id in one column, so that the join and the removal of repeats share one shuffle.
    def key(sha: Column) -> Column:
        return F.concat(sha, F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))).alias("key")

    kept = exact_duplicates(docs).where("kept").select(key(F.col("text_sha256")))
    rows = docs.select(tables.together(docs.columns), key(F.sha2(tables.lower_ascii(F.col("text")), 256)))
    return tables.apart(rows.join(kept, "key", "left_semi").dropDuplicates(["key"]), docs.columns, ())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; documents without an id stay.

    Rows are compared and dropped by a key of their own, as one id may stand on several texts.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
    rows = materialize(spark, docs.select(tables.together(docs.columns), key.alias("_row")), "corpus_rows")
    texts = rows.select("_row", "kept.text", "kept.doc_id")
    groups = near_duplicates(texts, ident="_row").select("_row", "component_id").join(texts.select("_row", "doc_id"), "_row")
    groups = materialize(spark, groups, "corpus_groups")
    kept = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row"))["_row"].alias("_row"))
    dropped = groups.join(kept, "_row", "left_anti").select("_row")
    return tables.apart(rows.join(dropped, "_row", "left_anti"), docs.columns, ())


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents thinned out so that junk and toxic texts have no more than their share of the tokens."""
    return mixing.mix(docs, mixing.labelled_domains(tables.read(spark, sf_dir, "labels")))


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The subword ids of each document that is left."""
    return encode_documents(docs)


STAGES = [
    ("language", keep_clear_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_to_weights),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
