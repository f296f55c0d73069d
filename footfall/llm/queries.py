"""Queries that run each corpus operator with its production settings on a full table in a data directory.

Large outputs, such as token ids and deduplicated bytes, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import DOCUMENTS, PAGES, read_benchmark, read_labels
from footfall.llm.decontamination import find_leaks
from footfall.llm.html_text import extract_articles
from footfall.llm.jaccard_join import SimilarityConfig, group_similar
from footfall.llm.language_model import score_documents
from footfall.llm.packing import tokenize_and_chunk, pack_pieces
from footfall.llm.quality_classifier import classify_quality
from footfall.llm.quality_rules import evaluate_documents
from footfall.llm.secret_scan import PATTERN_KINDS, SecretScanner, find_secrets
from footfall.llm.suffix_dedup import remove_duplicate_substrings
from footfall.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from footfall.llm.vocabularies import vocabulary_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, and return each chunk's position in a packed 2,048-token sequence."""
    chunks_df = tokenize_and_chunk(
        DOCUMENTS.load(spark, data_dir),
        vocabulary_path(TOKENIZER_FILE),
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        chunks_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being good from its text, source and language within that source."""
    return classify_quality(
        DOCUMENTS.load(spark, data_dir),
        read_labels(spark, data_dir),
        host="source",
        path="lang",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of those detected by regex."""
    secrets_df = find_secrets(
        DOCUMENTS.load(spark, data_dir), SecretScanner(vocabulary_path(RANKS_FILE))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secrets_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained with one seventh of the documents held out."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(DOCUMENTS.load(spark, data_dir), is_held_out)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its lexical features."""
    return classify_urls(PAGES.load(spark, data_dir), URL_RULES)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_articles(PAGES.load(spark, data_dir)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and most similar item."""
    leaks_df = find_leaks(
        DOCUMENTS.load(spark, data_dir), read_benchmark(spark, data_dir)
    )
    max_similarity = F.array_max("leaks.similarity")
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.get(F.filter("leaks", lambda leak: leak["similarity"] == max_similarity), 0)[
            "item_id"
        ].alias("closest_item"),
        F.coalesce(max_similarity, F.lit(0.0)).alias("similarity"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the document-level and source-level rules."""
    evaluated_df = evaluate_documents(DOCUMENTS.load(spark, data_dir))
    base_failed = F.exists(
        "broken_rules", lambda rule: rule.isin("too_short", "repetitive")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    reasons = F.array_join("broken_rules", ",").alias("broken_rules")
    return evaluated_df.select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        "kept",
        reasons,
        "host_failure_rate",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return group_similar(
        DOCUMENTS.load(spark, data_dir),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and report removal statistics per document."""
    deduplicated_df = remove_duplicate_substrings(
        DOCUMENTS.load(spark, data_dir), min_length=50
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
