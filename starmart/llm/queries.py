"""Queries that run each operator with its production settings on the tables of a corpus folder.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Held-out documents are excluded
from training, so the rows marked ``held_out`` can be used to evaluate model accuracy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination,
    language,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
)
from starmart.llm.corpus import is_held_out, read_table, utf8
from starmart.llm.token_store import read_tokens, write_tokens
from starmart.llm.tokens import Vocabulary
from starmart.llm.warc import reader, records, writer
from starmart.scratch import materialize, scratch_folder

NUM_SHARDS = 24
# Bytes a record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 8
EOS_TOKEN_ID = 2


def read_training_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the training split of ``documents`` or ``labels``."""
    return read_table(spark, folder, table).filter(~is_held_out())


def fit_quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    documents = read_table(spark, folder, "documents")
    return quality.QualityModel.fit(
        documents, read_training_rows(spark, folder, "labels")
    )


def fit_language_model(spark: SparkSession, folder: str) -> language.LanguageModel:
    return language.LanguageModel.fit(read_training_rows(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's per-category toxicity probabilities and whether it is toxic."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.ToxicityModel.fit(
        documents, read_training_rows(spark, folder, "labels")
    )
    return toxicity.score_toxicity(_select_texts(documents), model).drop("text")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and component (Hamming distance <= 4)."""
    return simhash.find_near_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is at least 0.7."""
    texts = _select_texts(read_table(spark, folder, "documents"))
    return quality.score_quality(texts, fit_quality_model(spark, folder)).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with substituted values."""
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.flag_contaminated(texts, benchmark).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of every document piece in 2,048-token training sequences."""
    return packing.pack_documents(
        read_table(spark, folder, "documents"), Vocabulary.from_file()
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's most likely language and its score."""
    texts = _select_texts(read_table(spark, folder, "documents"))
    return language.identify_language(texts, fit_language_model(spark, folder)).drop(
        "text"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip pages through ZIP packages and return each record's size, digest and type."""
    pages = read_table(spark, folder, "pages")
    packages = writer.write_packages(pages, scratch_folder(spark, "packages"))
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": records.payload_digest(F.col("payload")),
    }
    warc_records = reader.read_records(reader.read_index(packages)).withColumns(
        payload_cols
    )
    resolved = reader.resolve_revisits(
        materialize(warc_records.drop("payload")), list(payload_cols)
    )
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


ARCHIVED_PAGES_SQL = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['{records.BASE32_DIGITS}'[('0b' || bits[n:n + 4])::INT + 1]
                        FOR n IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id IS DISTINCT FROM response, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM response, response, NULL) AS refers_to
FROM payloads"""


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after scaling to 25."""
    sizes = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(utf8()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(utf8()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(
        materialize(sizes), "doc_id", sharding.equal_shards(NUM_SHARDS)
    )
    new_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.equal_shards(NUM_SHARDS + 1)
    )
    return sharded.select(
        *sizes.columns, "shard", "slot", new_shard.alias("grown_shard")
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip documents through token files and return each one's offset, length and CRC-32."""
    token_dir = scratch_folder(spark, "tokens")
    write_tokens(
        read_table(spark, folder, "documents"),
        token_dir,
        Vocabulary.from_file(),
        EOS_TOKEN_ID,
    )
    return (
        read_tokens(spark, token_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", is_held_out().alias("held_out"), "text")
