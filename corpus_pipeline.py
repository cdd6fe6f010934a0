"""Prepares a corpus of documents for training in five stages.

Documents without a recognised language or with toxic text go, one of each
group of near duplicates stays, personal data is replaced, and what is left is
packed into token sequences.  Each stage takes ``(spark, docs, data_dir)`` and
returns a DataFrame; all but the last keep the columns of ``docs`` as they are,
whatever their names.  ``docs`` needs ``doc_id`` and ``text``; a null text counts
as empty.  Models are learned from the tables of ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import new_work_dir, text_batches
from tidewater.llm.bpe import default_tokenizer
from tidewater.llm.language import UNKNOWN, default_vocabulary, fit_languages, identify_languages
from tidewater.llm.packing import pack_documents
from tidewater.llm.privacy import pseudonymise
from tidewater.llm.queries import SURROGATE_KEY, TOXIC_FROM
from tidewater.llm.sampling import held_out
from tidewater.llm.simhash import drop_near_duplicates
from tidewater.llm.toxicity import fit_lexicon, score_toxicity
from tidewater.sources.tables import read_table

# A text whose best language is less likely than this has no clear language.
CLEAR_LANGUAGE = 0.5


def _with_own_columns(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with the columns of ``docs`` alone, none of them replaced by one that ``change`` adds."""
    names = [c if c in ("doc_id", "text") else f"column {i}" for i, c in enumerate(docs.columns)]
    return change(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters or without a clear language."""
    model = fit_languages(read_table(spark, data_dir, "documents").filter(~held_out()), default_vocabulary())
    clear = (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= CLEAR_LANGUAGE)
    return _with_own_columns(docs, lambda rows: identify_languages(rows, model).filter(clear))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are toxic by a lexicon learned from the table ``labels``."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    lexicon = fit_lexicon(texts.join(labels, "doc_id").filter(~held_out()))
    return _with_own_columns(docs, lambda rows: score_toxicity(rows, lexicon).filter(F.col("toxicity") < TOXIC_FROM))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return _with_own_columns(docs, drop_near_duplicates)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by surrogates; ``n_chars``, if there, follows the new text."""
    replaced = _with_own_columns(docs, lambda rows: pseudonymise(rows, SURROGATE_KEY))
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return replaced


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``, each written and read again."""
    docs = read_table(spark, data_dir, "documents")
    work = new_work_dir(spark, "corpus")
    with text_batches(spark):
        for i, (_, stage) in enumerate(STAGES):
            path = f"{work}/stage-{i}"
            stage(spark, docs, data_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
