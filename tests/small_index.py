"""A file-backed collection of five documents for testing stored indexes."""

import json

from tests.helpers import rows_of
from wordtide.plans import maintenance
from wordtide.plans.index import Collection

TEXTS = [
    "d1\tThe cat sat. The cat ran.",
    "d2\tthe cat's hat",
    "d3\t",
    "d4\tcat",
    "notab",
]
RECORDS = [
    '{"filename":"d1","date":"2000-02-29","author":"Ada","genre":["poem","pets","pets"],'
    '"price":1.5}',
    '{"filename":"d2","date":1970,"author":"Ada","genre":"pets","extra":{"kept":[1.50]}}',
    '{"filename":"d3","date":"","author":"Bo","genre":null}',
    "{bad",
    '{"filename":"d5"}',
    '{"filename":"d1","author":"ignored"}',
]
RESOLUTIONS = [{"resolution": "year"}, {"resolution": "month", "aggregate": "year"}]
FIELD_DESCRIPTIONS = [
    {
        "field": "date",
        "datatype": "time",
        "derived": [*RESOLUTIONS, {"resolution": "hour"}],
    },
    {"field": "author", "datatype": "categorical", "type": "character", "unique": True},
    {"field": "genre", "datatype": "categorical", "type": "character", "unique": False},
    {"field": "price", "datatype": "etc", "type": "decimal", "unique": True},
]


def write_lines(path, lines):
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def collection(spark, data_dir, texts=TEXTS, records=RECORDS):
    return Collection.from_files(
        spark,
        write_lines(data_dir / "catalog.jsonl", records),
        write_lines(data_dir / "fields.json", [json.dumps(FIELD_DESCRIPTIONS)]),
        write_lines(data_dir / "texts.txt", texts),
    )


def collect_tables(store):
    return {table: rows_of(store.read(table)) for table in store.tables}


def violations(store):
    results = maintenance.verify_index(store).collect()
    return {row.rule: row.violations for row in results if row.violations}
