"""Predefined queries that run the operators on the Parquet tables in a corpus directory.

Most return one row per input row, with digests in place of large values. Tokenizer files are
loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    transform,
)

from wordtide.llm.chat_format import ChatTemplate, format_chats
from wordtide.llm.conversations import collect_turns
from wordtide.llm.decontamination import find_benchmark_items, is_contaminated
from wordtide.llm.digests import digest_ids
from wordtide.llm.filter_audit import (
    ExactDuplicateFilter,
    Filters,
    audit_filters,
    compute_failure_masks,
)
from wordtide.llm.frames import as_utf8_bytes
from wordtide.llm.language import LanguageModel, identify_language
from wordtide.llm.pieces import encode_pieces
from wordtide.llm.pii import find_personal_data
from wordtide.llm.prefix_trie import build_prefix_trie
from wordtide.llm.quality import judge_quality
from wordtide.llm.simhash import near_duplicate_groups
from wordtide.llm.substring_dedup import remove_repeated_words
from wordtide.llm.suffix_dedup import remove_repeated_bytes
from wordtide.llm.token_counts import count_tokens
from wordtide.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    infer_links_from_duplicates,
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's well-formed personal data, counted and digested, and all spans found."""
    base_spans = F.filter("pii_spans", lambda span: span["base"])

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of at least 400 bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rule, falling back to its host's links and duplicate content."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = filter_urls(pages, URL_RULES, links=infer_links_from_duplicates(pages))
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its group (Hamming distance <= 3)."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sampled subword segmentation of each document and whether it round-trips."""
    encoded = encode_pieces(
        read_table(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "n_pieces", "piece_ids", "round_trip")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        read_table(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        length(as_utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched items and minimum edit distance."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_items(read_table(spark, data_dir), benchmark).select(
        "doc_id",
        is_contaminated().alias("contaminated"),
        size("quoted_items").cast("long").alias("n_items"),
        array_join(col("quoted_items.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
        array_min("quoted_items.edits").alias("fewest_edits"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality results; ``base_failed`` flags short or repetitive text."""
    base_rules = lit(["length", "repeated_words"])
    return judge_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicate 35-word sequences."""
    return remove_repeated_words(read_table(spark, data_dir), window_words=35).select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = read_table(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = LanguageModel.fit(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def cleaning_filters() -> Filters:
    """Return five common filters: too short, repetitive, excess uppercase, markup and duplicate."""
    n_words = size("words").cast("long")
    n_chars = length("text").cast("long")
    return {
        "A": n_words < 200,
        "B": 100 * size(array_distinct("words")).cast("long") < 50 * n_words,
        "C": 100 * regexp_count("text", lit("[A-Z]")).cast("long") > 2 * n_chars,
        "D": col("text").rlike("[#$%&*|]"),
        "E": ExactDuplicateFilter(),
    }


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals by source and filter order, including counts of good and toxic documents."""
    filters = cleaning_filters()
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id",
        (col("quality") == 1).alias("good"),
        (col("toxic") == 1).alias("toxic"),
    )
    return audit_filters(
        compute_failure_masks(read_table(spark, data_dir), filters), [*filters], labels
    )


def prefix_report(conversations: DataFrame) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the conversation ids that end there."""
    nodes, ends = build_prefix_trie(conversations)
    with_digests = nodes.join(
        digest_ids(ends, "node", "conv_id", "ends_sha256"), "node", "left"
    )
    return with_digests.select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        col("saved_chars").alias("saved_tokens"),
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Format turns as chats, then digest the turns parsed back and the text under the loss mask."""
    template = ChatTemplate()
    formatted = col("formatted")
    parsed = format_chats(collect_turns(turns), template).select(
        "conv_id",
        template.parse(formatted).alias("turns"),
        array_join(template.masked_texts(formatted, col("loss_spans")), "").alias(
            "masked"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )
