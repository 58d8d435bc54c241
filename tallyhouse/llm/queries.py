"""Named queries that run each corpus operator on its full table, given ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import recipes
from tallyhouse.llm.bpe import encode_texts
from tallyhouse.llm.chat import render_speaker_perspectives
from tallyhouse.llm.corpus import is_held_out, read_corpus
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard import cluster_near_duplicates
from tallyhouse.llm.licences import load_builtin_licences, scan_licences
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.toxicity import score_toxicity

_NUM_SHARDS = 40
_RECORD_OVERHEAD_BYTES = 16
_NUM_NEIGHBOURS = 20
_QUERY_STRIDE = 20


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_template_blocks"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, offending sentences and holdout flag."""
    scored = score_toxicity(
        _texts(spark, data_dir), recipes.train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, recipes.TOXICITY_THRESHOLD, "offending")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    texts = _texts(spark, data_dir)
    return encode_texts(
        texts, recipes.get_word_tokenizer_path(), packed=True, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences in each document, either as full text or as a notice."""
    return scan_licences(_texts(spark, data_dir), load_builtin_licences(spark))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated quality score and holdout flag."""
    scored = score_quality(
        _texts(spark, data_dir), recipes.train_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, recipes.QUALITY_THRESHOLD)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents: five-word shingles, Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(_texts(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item, position and similarity."""
    return find_contamination(
        _texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    is_query = F.col("vec_id") % _QUERY_STRIDE == 0
    return find_nearest_neighbours(
        read_corpus(spark, data_dir, "embeddings"), is_query, _NUM_NEIGHBOURS
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, in id order, to 40 shards of roughly equal byte size."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = _texts(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(
        records, _NUM_SHARDS, F.col("size"), order=records.columns
    ).selectExpr(
        *records.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text with a loss mask, once per participant."""
    return render_speaker_perspectives(read_corpus(spark, data_dir, "conversations"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
