"""Jobs that run each operator on its full input table with production settings."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
)

from titlemill.llm import sharding
from titlemill.llm.embedding_dedup import find_similar_vectors
from titlemill.llm.exact_dedup import find_exact_duplicates
from titlemill.llm.html_examples import generate_example_pages
from titlemill.llm.html_extraction import MainTextExtractor
from titlemill.llm.lm_scoring import score_texts
from titlemill.llm.packing import assemble_sequences, pack_pieces
from titlemill.llm.pii import pseudonymise_column
from titlemill.llm.sentence_pieces import SentencePieceTokenizer
from titlemill.llm.simhash import find_near_duplicates
from titlemill.llm.token_pieces import token_pieces
from titlemill.llm.toxicity import ToxicityModel, fit_toxicity
from titlemill.runtime import resolve_output_folder, repartition_across_cores
from titlemill.sources.tables import read_with_inferred_schema

__all__ = [
    "pseudonymised_documents",
    "toxicity_scores",
    "near_copies",
    "exact_copies",
    "packed_sequences",
    "main_texts",
    "sentence_piece_ids",
    "similar_embeddings",
    "document_shards",
    "language_model_scores",
]

SECRET_CONFIG_KEY = "spark.titlemill.pseudonym.secret"
DEMO_KEY = "titlemill trial key"
PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0

# (number of folds, holdout fold). Documents are assigned to folds by the checksum of their id.
_TOXICITY_HOLDOUT_FOLD = (5, 0)
_LANGUAGE_MODEL_HOLDOUT_FOLD = (7, 2)

_log = logging.getLogger(__name__)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(
        read_with_inferred_schema(spark, data_dir, "documents").select("doc_id", "text")
    )


def _resolve_tokenizer_path(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is held out from training. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key, or a public demo key (unsafe for production)."""
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", SECRET_CONFIG_KEY
        )
    return key or DEMO_KEY


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with keyed, format-preserving pseudonyms.

    Returns each document's pseudonymised text, pseudonym spans and span count. The key is read
    from the session config ``spark.titlemill.pseudonym.secret``.
    """
    result = pseudonymise_column(col("text"), get_pseudonym_key(spark)).alias("result")
    pseudonymised = (
        _texts(spark, data_dir).select("doc_id", result).select("doc_id", "result.*")
    )
    return pseudonymised.withColumn("n_spans", array_size("spans"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the 20% holdout set."""
    labels = read_with_inferred_schema(spark, data_dir, "labels").filter(
        ~_is_held_out(*_TOXICITY_HOLDOUT_FOLD)
    )
    return fit_toxicity(read_with_inferred_schema(spark, data_dir, "documents"), labels)


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every document for toxicity with a model trained on the labelled documents.

    Returns each document's holdout flag, score from 0 to 1, and predicted label. If ``output_dir``
    is set, the model is saved to a new ``model`` subdirectory. Pass that directory as ``model_dir``
    to score new documents without labels.
    """
    model = (
        ToxicityModel.load(spark, model_dir)
        if model_dir
        else train_toxicity_model(spark, data_dir)
    )
    if output_dir:
        model.save(spark, f"{output_dir}/model")
    scored = model.score(_texts(spark, data_dir))
    held_out = _is_held_out(*_TOXICITY_HOLDOUT_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by transitively linking SimHashes within Hamming distance 2.

    Returns each document's hexadecimal fingerprint and the smallest id in its cluster.
    """
    groups = find_near_duplicates(_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are exact duplicates after whitespace normalisation.

    Returns each document's canonical id, group size, whether it is kept, and text digest.
    """
    return find_exact_duplicates(
        read_with_inferred_schema(spark, data_dir, "documents")
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, *, with_ids: bool
) -> DataFrame:
    """Tokenise documents into pieces and pack the pieces into sequences.

    Returns each piece's placement and token id checksum, plus the ids if ``with_ids`` is set.
    """
    tokenizer_path = _resolve_tokenizer_path(tokenizer_path, PACKING_TOKENIZER)
    pieces = token_pieces(docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(pieces if with_ids else pieces.drop("ids"), SEQUENCE_LENGTH)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack the tokenised documents into as few sequences of 2,048 tokens as possible.

    Returns each document piece with its token id checksum, sequence id and offset. If
    ``output_dir`` is set, the assembled sequences are written to a new ``sequences`` subdirectory.
    """
    packed = pack_documents(
        _texts(spark, data_dir), tokenizer_path, with_ids=bool(output_dir)
    )
    if output_dir:
        assemble_sequences(packed).write.parquet(f"{output_dir}/sequences")
    return packed.drop("ids")


def main_texts(
    spark: SparkSession, data_dir: str, labelled_pages: str | None = None
) -> DataFrame:
    """Extract each web page's main text, removing menus, adverts, comments and other boilerplate.

    ``labelled_pages`` is the path to a Parquet table of ``html`` and ``main_text`` to train on
    instead of the built-in examples.
    """
    examples = (
        spark.read.parquet(labelled_pages)
        if labelled_pages
        else generate_example_pages(spark)
    )
    pages = repartition_across_cores(
        read_with_inferred_schema(spark, data_dir, "pages").select(
            "page_id", "url", "html"
        )
    )
    texts = MainTextExtractor.fit(examples).extract(pages)
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model and check the round trip.

    Returns the token ids, their count, and whether decoding reproduces the text exactly.
    """
    tokenizer = SentencePieceTokenizer(
        spark, _resolve_tokenizer_path(model_path, SENTENCE_PIECE_MODEL)
    )
    encoded = _texts(spark, data_dir).withColumn(
        "coded", tokenizer.round_trip(col("text"))
    )
    return encoded.select(
        "doc_id",
        "coded.ids",
        array_size("coded.ids").alias("n_ids"),
        col("coded.decoded").eqNullSafe(col("text")).alias("round_trips"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings by transitively linking pairs with cosine similarity of at least 0.9.

    Returns each vector's neighbour count, the smallest id in its cluster, and whether that id is
    its own.
    """
    return find_similar_vectors(
        read_with_inferred_schema(spark, data_dir, "embeddings")
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 16,
    write_files: bool = False,
) -> DataFrame:
    """Distribute documents across shards of roughly equal byte size.

    Returns each document's size, checksum, shard and position in that shard (``slot``). The slot
    map is persisted under ``slot_map`` in the output directory, and later runs there update it.
    ``grown_shard`` is null because, when shards are added, placement is determined by that update.
    ``write_files`` also writes the documents, to a new directory for each map version.
    """
    output_path = resolve_output_folder(spark, output_dir, "document_shards")
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    slot_map = sharding.rebalance(docs, f"{output_path}/slot_map", n_shards)
    sharded_docs = slot_map.place(docs)
    if write_files:
        sharding.write_shards(
            sharded_docs, f"{output_path}/shards/version={slot_map.version}"
        )
    records = sharded_docs.select(
        "doc_id",
        sharding.record_size(col("text")).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return sharding.with_positions(records).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus.

    Returns each document's token counts and its unigram and trigram log10 probabilities.
    """
    scores = score_texts(
        _texts(spark, data_dir), ~_is_held_out(*_LANGUAGE_MODEL_HOLDOUT_FOLD)
    )
    held_out = (~col("learned")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
