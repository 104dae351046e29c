"""Individual steps of an index build, run in isolation to inspect their intermediate output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from wordtide.fields import Field
from wordtide.functions import dates, tokens
from wordtide.operators import catalog, categories, documents, vocabulary
from wordtide.operators.ngrams import ngrams as adjacent_runs
from wordtide.plans.layout import REGISTRY_TABLE, SCHEMAS
from wordtide.queries.archive import FIELDS, GENRE, SPEAKER, Archive
from wordtide.runtime import new_scratch_folder
from wordtide.sources import catalog as json_catalog
from wordtide.sources import tsv


def read_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the speaker TSV files, resolving columns by header name rather than position."""
    records = Archive(spark, data_dir).tsv_records("speakers")
    fields = [Field(name) for name in ("speaker", "hometown", "birth_year")]
    return catalog.project_catalog(records, fields, "line_no", "source_file")


def write_catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid catalog lines as clean JSON Lines, and read their fields back."""
    lines = json_catalog.read_catalog(
        spark, Archive(spark, data_dir).path("catalog_lines")
    )
    folder = new_scratch_folder(spark, "catalog")
    json_catalog.write_catalog_json(lines.rows, folder)
    source_fields = [replace(field, derived=None) for field in FIELDS]
    reloaded = json_catalog.read_catalog(spark, folder)
    return catalog.project_catalog(reloaded.rows, source_fields, "filename")


def exchange_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the id registry as headerless TSV, and read it back."""
    folder = new_scratch_folder(spark, "registry")
    tsv.write_headerless_tsv(Archive(spark, data_dir).table("id_registry"), folder)
    return tsv.read_headerless_tsv(spark, folder, SCHEMAS[REGISTRY_TABLE])


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw line and file to a single line of text, or to BADDATA for invalid UTF-8."""

    def clean_table(table: str, key_column: str, raw_column: str) -> DataFrame:
        return spark.read.parquet(Archive(spark, data_dir).path(table)).select(
            lit(table).alias("source"),
            col(key_column).cast("string").alias("key"),
            tokens.clean_text(col(raw_column)).alias("text"),
        )

    lines = clean_table("text_lines", "line_no", "line")
    return lines.union(clean_table("text_files", "file_path", "file_bytes"))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by filename, returning the line numbers of the last text and first catalog row."""
    archive = Archive(spark, data_dir)
    texts = archive.texts().select("filename", col("line_no").alias("text_line_no"))
    records = catalog.deduplicate_records(archive.table("catalog_records"))
    records = records.select("filename", col("line_no").alias("record_line_no"))
    return texts.join(records, "filename", "full")


def attach_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each document's id. Unregistered documents get null and cannot be encoded."""
    archive = Archive(spark, data_dir)
    with_ids = documents.attach_doc_ids(archive.texts(), archive.table("id_registry"))
    return with_ids.select("filename", "line_no", "doc_id")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token across all documents, before ranking or limiting the vocabulary."""
    return vocabulary.word_counts(Archive(spark, data_dir).documents())


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every trigram in every document, before aggregation."""
    return adjacent_runs(Archive(spark, data_dir).documents(), 3)


def doc_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each registered document that appear in the precomputed word list."""
    archive = Archive(spark, data_dir)
    registered = archive.documents().join(archive.table("id_registry"), "filename")
    encoded = vocabulary.encode_tokens(
        registered, archive.table("word_list"), key="doc_id"
    )
    return documents.doc_lengths(encoded)


def parse_partial_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each catalog row's air date into year, month and day, where present."""
    records = Archive(spark, data_dir).table("catalog_records")
    parsed = records.withColumn("parts", dates.parse_partial_date(col("air_date")))
    date_parts = [
        get("parts", index).alias(name)
        for index, name in enumerate(("year", "month", "day"))
    ]
    return parsed.select("line_no", "air_date", *date_parts)


def project_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each record's single-valued fields as stored, replacing its date with buckets."""
    records = catalog.deduplicate_records(
        Archive(spark, data_dir).table("catalog_records")
    )
    return catalog.project_catalog(
        records, [field for field in FIELDS if field.unique], "filename"
    )


def explode_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's genre array into rows, preserving positions and duplicates."""
    return catalog.explode_field(
        Archive(spark, data_dir).records("genre"), GENRE, "filename"
    )


def decode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recordings by speaker id, decoding the ids to labels only after aggregation."""
    records = Archive(spark, data_dir).records("speaker", "duration")
    dictionary = categories.build_category_dictionary(
        categories.category_counts(records, [SPEAKER])
    )
    totals = (
        categories.encode_catalog(records, [SPEAKER], dictionary)
        .groupBy(SPEAKER.id_name)
        .agg(
            count("*").alias("texts"), F.sum("duration").cast("double").alias("seconds")
        )
    )
    return categories.decode_category(totals, SPEAKER, dictionary)
