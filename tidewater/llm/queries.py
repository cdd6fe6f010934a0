"""Each operator applied to its whole table, reduced to comparable columns.

Every function takes ``(spark, data_dir)`` and reads the Parquet tables of that
folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.config import new_work_dir
from tidewater.llm.bpe import decode_ids, default_tokenizer, encode_texts
from tidewater.llm.impact_search import quantised, top_k_search
from tidewater.llm.language import default_vocabulary, fit_languages, identify_languages
from tidewater.llm.licenses import rank_templates, scan_licenses
from tidewater.llm.packing import pack_documents
from tidewater.llm.privacy import pseudonymise
from tidewater.llm.sampling import held_out
from tidewater.llm.simhash import near_duplicate_groups
from tidewater.llm.source_divergence import source_divergence
from tidewater.llm.source_mixing import mix_sources
from tidewater.llm.toxicity import fit_lexicon, score_toxicity
from tidewater.llm.vector_codes import compress_vectors
from tidewater.llm.vector_dedup import near_duplicate_vectors
from tidewater.llm.warc import read_archives, resolve_revisits, with_original_sizes, write_archives
from tidewater.sources.tables import read_table

# A text counts as toxic from this probability on.
TOXIC_FROM = 0.3
# Surrogates are only as private as their key: set the variable for real data.
SURROGATE_KEY = os.environ.get("TIDEWATER_SURROGATE_KEY", "not a secret").encode()


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: ``(doc_id, fingerprint, component_id)``."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", _hex64(F.col("simhash")).alias("fingerprint"), "component_id")


def _hex64(value: Column) -> Column:
    """A 64-bit integer as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of their decoding."""
    path = default_tokenizer()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, path).select("doc_id", "ids"), path)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    lexicon = fit_lexicon(docs.join(labels, "doc_id").filter(~held_out()))
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model learned outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(~held_out()), default_vocabulary())
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as written to WARC archives and read back: payload, type and original."""
    pages = read_table(spark, data_dir, "pages")
    records = pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload"))
    path = new_work_dir(spark, "archives")
    write_archives(resolve_revisits(records), path)
    return with_original_sizes(read_archives(spark, path)).select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and matched notices of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_licenses(docs, rank_templates(docs))
    starts, phrases = F.col("license_phrases.word"), F.col("license_phrases.label")
    closest = F.filter("license_blocks", lambda block: block["closest"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _joined(phrases).alias("base_labels"),
        _joined(F.concat(phrases, closest["label"])).alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce(F.array_max("license_blocks.share"), F.lit(0.0))).alias("score"),
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("embedding"))
    return top_k_search(vectors, F.col("vec_id") % 20 == 0, k=20)


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding; the smallest id of a component is kept."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced: ``(doc_id, text, n_entities)``."""
    return pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"), SURROGATE_KEY)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes: ``(doc_id, size, source_size, target, taken)``."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", words.alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four one-byte codes, with its error and that of its label: ``(vec_id, code, error, label_error, codebooks_sha256)``."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()).alias("codebooks_sha256"),
    )


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which other sources and which terms set each source of a language apart: ``(lang, source, part, item, value, rank)``."""
    return source_divergence(read_table(spark, data_dir, "documents"))
