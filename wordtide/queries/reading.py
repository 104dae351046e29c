"""Queries that ingest the archive's raw files: text lines, directory trees, JSON Lines and TSV."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, lit

from wordtide.functions import json_values
from wordtide.operators.catalog import project_catalog
from wordtide.plans.layout import to_report_tables
from wordtide.queries.archive import FIELDS, Archive
from wordtide.runtime import new_scratch_folder
from wordtide.sources import catalog, texts


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into filename, text and status, writing malformed lines to a report."""
    archive = Archive(spark, data_dir)
    lines = texts.read_text_lines(spark, archive.path("text_lines"))
    archive.new_store().replace(to_report_tables(bad_texts=lines.faults))
    rejected = lines.faults.where(col("status") != "bad_text").drop("line")
    return lines.rows.unionByName(rejected, allowMissingColumns=True)


def read_text_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a packed directory tree as one row per ``.txt`` file, reporting invalid UTF-8 files."""
    archive = Archive(spark, data_dir)
    files = texts.read_text_directory(spark, archive.path("text_files"))
    archive.new_store().replace(to_report_tables(bad_texts=files.faults))
    return files.rows.select("filename", "text")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON Lines into typed columns and a status, writing malformed lines to a report."""
    archive = Archive(spark, data_dir)
    lines = catalog.read_catalog(spark, archive.path("catalog_lines"))
    archive.new_store().replace(to_report_tables(bad_catalog_lines=lines.faults))
    source_fields = [replace(field, derived=None) for field in FIELDS]
    accepted = lines.rows.withColumn("status", lit("ok"))
    typed = project_catalog(accepted, source_fields, "line_no", "status", "filename")
    return typed.unionByName(lines.faults.drop("line"), allowMissingColumns=True)


def convert_tsv_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each TSV supplement to its own JSON Lines directory, and list every record's fields."""
    records = Archive(spark, data_dir).all_tsv_records
    catalog.write_catalog_json(
        records, new_scratch_folder(spark, "json"), folder_by="supplement"
    )
    exploded = records.select("*", explode("record").alias("field_name", "cell"))
    return exploded.select(
        "line_no",
        "supplement",
        "field_name",
        json_values.extract_string(col("cell")).alias("field_value"),
        (col("field_name") == get("header", 0)).alias("is_anchor"),
    )
