"""Python reference implementations of the queries that cannot be expressed in SQL.

Each query takes the path of an archive folder.
"""

import datetime
import json
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import regex

from tests.helpers import run_sql
from wordtide.functions.stems import (
    DERIVATIONAL_SUFFIXES,
    DOUBLE_SUFFIXES,
    FINAL_SUFFIXES,
    PLURAL_SUFFIXES,
)
from wordtide.functions.tokens import WORD_RULES
from wordtide.queries import sql

_TOKEN = regex.compile("|".join(WORD_RULES.values()), regex.IGNORECASE)
_CATALOG_TYPES = {
    **dict.fromkeys(["air_date", "series", "speaker", "genre"], "character"),
    **{"reel": "integer", "duration": "decimal", "searchstring": "text"},
}


def select(folder, statement):
    return run_sql(folder, sql.with_shared_ctes(statement))[1]


def tokens_of(text):
    return _TOKEN.findall(text)


def count_ngrams(tokens, n):
    return Counter(
        ngram for ngram in zip(*(tokens[i:] for i in range(n))) if None not in ngram
    )


def stem_of(word):
    word = word.replace("'s", "")
    if not re.fullmatch("[A-Za-z]+", word):
        return None
    word = word.lower()
    if len(word) <= 2:
        return word

    def cv_pattern(letters):
        pattern = ""
        for letter in letters:
            pattern += (
                "v"
                if letter in "aeiou" or (letter == "y" and pattern[-1:] == "c")
                else "c"
            )
        return pattern

    def measure(letters):
        return cv_pattern(letters).count("vc")

    def is_short(letters):
        return (
            measure(letters) == 1
            and cv_pattern(letters)[-3:] == "cvc"
            and letters[-1] not in "wxy"
        )

    def replace_suffix(rules, condition):
        suffix = max(
            (suffix for suffix in rules if word.endswith(suffix)), key=len, default=""
        )
        base = word.removesuffix(suffix)
        return base + rules[suffix] if suffix and condition(base, suffix) else word

    word = replace_suffix(PLURAL_SUFFIXES, lambda *_: True)
    if word.endswith("eed"):
        word = replace_suffix({"eed": "ee"}, lambda base, _: measure(base) > 0)
    elif (
        base := replace_suffix(
            {"ed": "", "ing": ""}, lambda base, _: "v" in cv_pattern(base)
        )
    ) != word:
        word = base
        if word[-2:] == word[-1] * 2 and cv_pattern(word)[-1] == "c":
            word = word if word[-1] in "lsz" else word[:-1]
        elif word.endswith(("at", "bl", "iz")) or is_short(word):
            word += "e"
    word = replace_suffix({"y": "i"}, lambda base, _: "v" in cv_pattern(base))
    word = replace_suffix(DOUBLE_SUFFIXES, lambda base, _: measure(base) > 0)
    word = replace_suffix(DERIVATIONAL_SUFFIXES, lambda base, _: measure(base) > 0)
    word = replace_suffix(
        dict.fromkeys(FINAL_SUFFIXES.replace("(?<=[st])", "").split("|"), ""),
        lambda base, suffix: measure(base) > 1
        and (suffix != "ion" or base[-1] in "st"),
    )
    word = replace_suffix(
        {"e": ""}, lambda base, _: measure(base) > 0 and not is_short(base)
    )
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def date_buckets(value):
    """Return the time buckets of a date string or integer year, keyed by field name suffix."""
    if isinstance(value, JsonInteger):
        parts = [] if convert(value, "integer") is None else [int(value.spelling)]
    elif isinstance(value, str) and re.fullmatch(r"(- *[0-9]{1,18} *)+", "-" + value):
        parts = [int(part) for part in value.split("-")]
    else:
        parts = []

    def try_make_date(*components):
        try:
            return datetime.date(*components)
        except (TypeError, ValueError, OverflowError):
            return None

    buckets = dict(zip(["year", "month_year", "day_month"], parts))
    if month := try_make_date(*parts[:2], 1):
        buckets["month"] = month.toordinal() + 366
    if day := try_make_date(*parts[:3]):
        day_number = day.toordinal() - 1
        day_of_year = day.timetuple().tm_yday
        buckets |= {"day": day_number, "week": day_number // 7 * 7}
        buckets |= {"day_year": day_of_year, "week_year": day_of_year // 7}
    return buckets


class JsonNumber(Decimal):
    """A JSON number that preserves its original literal text."""

    def __init__(self, literal):
        self.spelling = literal


class JsonInteger(JsonNumber):
    """A JSON number without a fraction or exponent."""


def parse_line(line):
    """Parse a catalog line into ``(status, record)``. The record is None if the line is invalid."""
    try:
        record = json.loads(
            line.replace("\t", ""),
            parse_int=JsonInteger,
            parse_float=JsonNumber,
            parse_constant=int,
        )
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "bad_json", None
    return (
        ("ok", record)
        if isinstance(record.get("filename"), str)
        else ("no_filename", None)
    )


def convert(value, value_type):
    if value_type == "integer":
        is_valid = isinstance(value, JsonInteger) or _matches_pattern(
            value, "[+-]?[0-9]+"
        )
        return int(value) if is_valid and -(2**63) <= int(value) < 2**63 else None
    if value_type == "decimal":
        is_valid = isinstance(value, Decimal) or _matches_pattern(
            value, r"[+-]?[0-9]+(\.[0-9]+)?"
        )
        if is_valid and abs(Decimal(value)) < Decimal("99999.99995"):
            return Decimal(value).quantize(Decimal("0.0001"), ROUND_HALF_UP) + 0
        return None
    use_literal = isinstance(
        value, JsonNumber if value_type == "any number" else JsonInteger
    )
    return value if isinstance(value, str) else value.spelling if use_literal else None


def convert_list(value, value_type):
    elements = [value] if isinstance(value, str) else value
    return (
        [convert(item, value_type) for item in elements]
        if isinstance(elements, list)
        else None
    )


def read_catalog(folder):
    for line_no, line in select(folder, "FROM catalog_lines"):
        status, record = parse_line(line)
        record = record or {}
        values = [
            (convert_list if name == "genre" else convert)(record.get(name), value_type)
            for name, value_type in _CATALOG_TYPES.items()
        ]
        yield line_no, status, record.get("filename"), *values


def write_catalog_json(folder):
    return [row[2:] for row in read_catalog(folder) if row[1] == "ok"]


def derive_catalog(folder):
    fields = _read_field_descriptions(folder)
    for line_no, record in _parse_valid_records(folder):
        for field in fields:
            for name, bucket in _derive_time_buckets(field, record).items():
                yield line_no, record["filename"], name, bucket


def prepare_metadata(folder):
    fields = _read_field_descriptions(folder)
    for doc_id, record in enumerate(_deduplicated_records(folder), 1):
        for field in fields:
            name = field["field_name"]
            value_type = (
                None if field["datatype"] == "categorical" else field["value_type"]
            )
            if field["datatype"] == "time" and field["derived"] is not None:
                entries = [
                    (name, 1, bucket)
                    for name, bucket in _derive_time_buckets(field, record).items()
                ]
            elif field["is_unique"] is False:
                values = convert_list(record.get(name), value_type) or []
                entries = [(name, pos, value) for pos, value in enumerate(values, 1)]
            else:
                entries = [(name, 1, convert(record.get(name), value_type))]
            for name, pos, value in entries:
                if value is not None:
                    yield doc_id, record["filename"], name, pos, str(value)


def guess_field_descriptions(folder):
    def to_hashable(value):
        if isinstance(value, dict):
            return frozenset((key, to_hashable(item)) for key, item in value.items())
        if isinstance(value, list):
            return tuple(map(to_hashable, value))
        return isinstance(value, bool), value

    values_by_key = defaultdict(list)
    array_keys = set()
    for _, record in _parse_valid_records(folder):
        for key, value in record.items():
            elements = value if isinstance(value, list) else [value]
            values_by_key[key] += [
                element for element in elements if element is not None
            ]
            array_keys |= {key} if isinstance(value, list) else set()
    values_by_key.pop("filename", None)
    for key, values in values_by_key.items():
        counts = len(values), len(set(map(to_hashable, values)))
        is_time_field = ("date" in key or "time" in key) and counts[0] < 3 * counts[1]
        all_integers = values and all(
            isinstance(value, JsonInteger) for value in values
        )
        if key == "searchstring":
            yield key, "searchstring", "text", True, *counts
        else:
            role = "time" if is_time_field else "categorical"
            value_type = "integer" if all_integers else "character"
            yield key, role, value_type, key not in array_keys, *counts


def import_undescribed_catalog(folder):
    records = list(_deduplicated_records(folder))
    for (
        key,
        role,
        value_type,
        is_unique,
        n_values,
        n_distinct,
    ) in guess_field_descriptions(folder):
        if key != "searchstring":
            fallback_role = "time" if "date" in key or "time" in key else "etc"
            role = "categorical" if n_values >= 3 * n_distinct > 0 else fallback_role
        value_type = value_type.replace("character", "text")
        cast_type = (
            "integer"
            if value_type == "integer" and role != "categorical"
            else "any number"
        )
        doc_values = [
            (
                [convert(value, cast_type)]
                if is_unique
                else convert_list(value, cast_type) or []
            )
            for value in (record.get(key) for record in records)
        ]
        counts = Counter(
            value
            for values in doc_values
            for value in values
            if is_unique or value is not None
        )
        ranking = sorted(
            counts, key=lambda value: (-counts[value], value is None, value)
        )
        category_ids = {
            value: rank
            for rank, value in enumerate(ranking, 1)
            if role == "categorical"
        }
        for doc_id, (record, values) in enumerate(zip(records, doc_values), 1):
            for pos, value in enumerate(values, 1):
                if value is not None:
                    entry = (
                        key,
                        pos,
                        str(value),
                        role,
                        value_type,
                        category_ids.get(value),
                    )
                    yield doc_id, record["filename"], *entry


def supplement_from_json(folder):
    ids = dict(select(folder, "SELECT filename, doc_id FROM id_registry"))
    source = "supplement_lines WHERE supplement = 'credits'"
    matched = {
        ids[r["filename"]]: r
        for r in _deduplicated_records(folder, source)
        if r["filename"] in ids
    }
    producers = {
        doc_id: convert_list(r.get("producer"), None) or []
        for doc_id, r in matched.items()
    }
    counts = Counter(
        name for names in producers.values() for name in names if name is not None
    )
    ranking = sorted(counts, key=lambda name: (-counts[name], name))
    for doc_id, record in matched.items():
        credit_rows = [
            (pos, name, ranking.index(name) + 1)
            for pos, name in enumerate(producers[doc_id], 1)
            if name is not None
        ]
        for credit in credit_rows or [(0, None, None)]:
            yield doc_id, *credit, convert(record.get("stars"), "integer")


def build_index_from_files(folder):
    texts = dict(text_lines(folder))
    [air_date] = [
        field
        for field in _read_field_descriptions(folder)
        if field["field_name"] == "air_date"
    ]
    for doc_id, record, token_ids, ngram_counts in _index(folder, texts):
        year = _derive_time_buckets(air_date, record).get("air_date_year")
        for ngram, count in ngram_counts.items():
            padded_ngram = ngram + (None,) * (6 - len(ngram))
            yield doc_id, record["filename"], len(ngram), *padded_ngram, count, len(
                token_ids
            ), year


def withdraw_documents(folder):
    withdrawn = {
        record["filename"]
        for _, record in _parse_valid_records(folder)
        if record.get("rights") == "closed"
    }
    vocab = _rank_words_by_frequency(dict(text_lines(folder)))
    removed = Counter()
    remaining = defaultdict(list)
    for doc_id, filename, n, w1, *_, count, _, _ in build_index_from_files(folder):
        removed[n, w1] += count * (filename in withdrawn)
        remaining[n, w1] += [] if filename in withdrawn else [(doc_id, count)]
    for (n, w1), rows in remaining.items():
        word, vocab_count = vocab[w1 - 1]
        stats = len(rows), sum(count for _, count in rows), len(dict(rows))
        yield n, w1, word, *stats, removed[n, w1], vocab_count - removed[1, w1]


def merge_indexes(folder):
    def extend_id_map(statement, names):
        ids = dict(select(folder, statement))
        new_names = [name for name in names if name not in ids]
        return ids | {
            name: n
            for n, name in enumerate(new_names, max(ids.values(), default=0) + 1)
        }

    yield from select(
        folder,
        "SELECT doc_id, filename, n, w1, w2, w3, w4, w5, w6, uses, "
        "sum(uses * (n = 1)::INT) OVER (PARTITION BY doc_id), air_date_year FROM coded_counts "
        "JOIN latest_texts USING (line_no) JOIN records USING (filename) "
        "JOIN doc_ids USING (filename)",
    )
    words = [word for word, _ in _rank_words_by_frequency(dict(text_lines(folder)))]
    filenames = [record["filename"] for record in _deduplicated_records(folder)]
    word_ids = extend_id_map("SELECT word, word_id FROM word_list", words)
    doc_ids = extend_id_map("SELECT filename, doc_id FROM doc_ids", filenames)
    existing_filenames = {
        filename for (filename,) in select(folder, "SELECT filename FROM records")
    }
    for _, filename, n, *ngram, count, nwords, year in build_index_from_files(folder):
        if filename not in existing_filenames:
            ngram = [old_id and word_ids[words[old_id - 1]] for old_id in ngram]
            yield doc_ids[filename], filename, n, *ngram, count, nwords, year


def build_index_from_directory(folder):
    texts = dict(
        run_sql(folder, sql.load_statements(sql.SQL_FOLDER)["read_text_directory"])[1]
    )
    for doc_id, record, token_ids, ngram_counts in _index(folder, texts):
        top_word_id = min(
            ((-ngram_counts[word_id,], word_id) for word_id in token_ids),
            default=(0, None),
        )[1]
        yield doc_id, record["filename"], len(token_ids) or None, len(
            ngram_counts
        ), top_word_id


def stem_vocabulary(folder):
    return [
        (word_id, word, stem_of(word))
        for word_id, word, _ in select(folder, "FROM word_list")
    ]


def collated_trend(folder):
    documents = select(
        folder, "SELECT air_date_year, tokens FROM records NATURAL LEFT JOIN docs"
    )
    for collation, normalize in {
        "exact": str,
        "lowercase": str.lower,
        "stem": stem_of,
    }.items():
        normalized = [
            (year, [normalize(token) for token in tokens or []])
            for year, tokens in documents
        ]
        for phrase in ("Tests", "the tests"):
            query_ngram = tuple(map(normalize, phrase.split()))
            nwords = Counter()
            hits = Counter()
            for year, tokens in normalized:
                nwords[year] += len(tokens)
                hits[year] += count_ngrams(tokens, len(query_ngram))[query_ngram]
            for year, total in nwords.items():
                yield phrase, collation, year, total, hits[year], (
                    1e6 * hits[year] / total if total else None
                )


def composition_adjusted_trend(folder):
    rows = select(
        folder,
        "SELECT word, air_date_year, series, uses FROM doc_words JOIN records USING (filename) "
        "WHERE air_date_year BETWEEN 1900 AND 2100",
    )
    cell_totals = Counter()
    by_year = defaultdict(Counter)
    by_series = defaultdict(Counter)
    for word, year, series, count in rows:
        cell_totals[year, series] += count
        by_year[word][year] += count
        by_series[word][series] += count

    def marginal_totals(axis, effects):
        sums = Counter()
        for cell, total in cell_totals.items():
            sums[cell[axis]] += total * effects.get(cell[1 - axis], 1)
        return sums

    for word in (word for word, counts in by_year.items() if counts.total() >= 100):
        series_effects = {}
        for _ in range(20):
            year_effects = {
                y: expected and by_year[word][y] / expected
                for y, expected in marginal_totals(0, series_effects).items()
            }
            series_effects = {
                s: expected and by_series[word][s] / expected
                for s, expected in marginal_totals(1, year_effects).items()
            }
        mean_effect = marginal_totals(0, series_effects).total() / cell_totals.total()
        for year, total in marginal_totals(0, {}).items():
            yield word, year, 1e6 * by_year[word][year] / total, 1e6 * year_effects[
                year
            ] * mean_effect


def word_network_rank(folder):
    words = [word for (word,) in select(folder, "SELECT DISTINCT word FROM doc_words")]
    node_ids = {word: i for i, word in enumerate(words)}
    edges = select(folder, "SELECT word1, word2, uses FROM pair_totals")
    if not words:
        return []
    src, dst, weights = np.array(
        [(node_ids[a], node_ids[b], count) for a, b, count in edges]
    ).T
    transition_probs = weights / np.bincount(src, weights)[src]
    ranks = np.full(len(words), 1 / len(words))
    for _ in range(300):
        ranks = 0.85 * np.bincount(dst, ranks[src] * transition_probs, len(words))
        ranks += (1 - ranks.sum()) / len(words)
    return zip(words, np.bincount(src, minlength=len(words)).tolist(), ranks.tolist())


def find_similar_words(terms, words):
    """Match terms against ``(word_id, word, uses)`` rows by exhaustive Levenshtein distance."""
    candidates = [row for row in words if len(row[1]) <= 30 and row[0] <= 1_500_000]
    forms = [word.lower() for _, word, _ in candidates]
    lengths = np.array([len(form) for form in forms], int)
    codepoints = np.full((lengths.max(initial=0), len(forms)), -1)
    for column, form in enumerate(forms):
        codepoints[: len(form), column] = [ord(letter) for letter in form]
    for term in {*terms} - {word for _, word, _ in words}:
        costs = np.tile(
            np.arange(len(codepoints) + 1, dtype=np.int16)[:, None], len(forms)
        )
        for letter in term.lower():
            costs[1:] = np.minimum(
                costs[:-1] + (codepoints != ord(letter)), costs[1:] + 1
            )
            costs[0] += 1
            for row in range(len(codepoints)):
                np.minimum(costs[row + 1], costs[row] + 1, out=costs[row + 1])
        distances = costs[lengths, np.arange(len(forms))]
        matches = [
            (int(distances[i]), *candidates[i]) for i in np.flatnonzero(distances <= 2)
        ]
        matches.sort(key=lambda row: (row[0], -row[3], row[1]))
        for rank, (distance, word_id, word, _) in enumerate(matches, 1):
            yield term, word_id, word, distance, rank


def suggest_spellings(folder):
    word_counts = dict(select(folder, "SELECT word, uses FROM word_totals"))
    phrases = select(folder, "SELECT phrase FROM saved_searches")
    search_terms = {token for (phrase,) in phrases for token in tokens_of(phrase or "")}
    words = select(folder, "SELECT word_id, word, uses FROM word_list")
    for row in find_similar_words({*word_counts, *search_terms}, words):
        yield *row, word_counts.get(row[0], 0), row[0] in search_terms


def merge_category_spellings(folder):
    """Merge category values that differ only in case, diacritics or trailing spaces.

    Case folding and stripping diacritics matches the collation for the characters used in tests.
    """
    values = select(
        folder,
        """SELECT doc_id, field_name, pos, field_value FROM doc_ids JOIN (
            SELECT *, 1 AS pos FROM category_values WHERE field_name <> 'genre'
            UNION ALL SELECT filename, 'genre', genre, pos FROM genre_rows
        ) USING (filename)""",
    )
    groups = defaultdict(list)
    for row in values:
        decomposed = unicodedata.normalize(
            "NFKD", (row[3] or "").rstrip(" ").casefold()
        )
        normalized = "".join(
            char for char in decomposed if not unicodedata.combining(char)
        )
        groups[row[1], row[3] is None, normalized].append(row)
    ranked, ids = [], Counter()
    for (field, is_null, _), rows in groups.items():
        counts = Counter(row[3] for row in rows)
        label = min(counts, key=lambda spelling: (-counts[spelling], spelling))
        ranked.append((field, -len(rows), is_null, label, rows))
    for field, _, _, label, rows in sorted(ranked):
        ids[field] += 1
        yield from ((*row, ids[field], label, len(rows)) for row in rows)


def load_sparse_catalog(folder):
    public_fields = {
        f["field_name"]
        for f in _read_field_descriptions(folder)
        if f["datatype"] in ("time", "categorical")
    }
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    records = list(_deduplicated_records(folder))
    key_counts = Counter(key for record in records for key in record)
    for doc_id, record in enumerate(records, 1):
        for key in record.keys() - public_fields - {"filename"}:
            value = record[key]
            json_type = json_types.get(type(value), "number")
            text = {"string": value, "boolean": str(value).lower()}.get(json_type)
            number = float(value) if json_type == "number" else None
            size = len(value) if json_type in ("array", "object") else None
            yield doc_id, record[
                "filename"
            ], key, json_type, text, number, size, key_counts[key]


def text_lines(folder):
    """Return ``(filename, text)`` for each valid raw line, in input order."""
    lines = sorted(
        run_sql(folder, sql.load_statements(sql.SQL_FOLDER)["read_text_lines"])[1]
    )
    return [(filename, text) for _, _, filename, text in lines if filename is not None]


def _rank_words_by_frequency(texts):
    counts = Counter(token for text in texts.values() for token in tokens_of(text))
    return sorted(counts.items(), key=lambda entry: entry[::-1], reverse=True)


def _matches_pattern(value, pattern):
    return isinstance(value, str) and re.fullmatch(pattern, value)


def _read_field_descriptions(folder):
    return pq.read_table(f"{folder}/field_descriptions.parquet").to_pylist()


def _parse_valid_records(folder, source="catalog_lines"):
    rows = sorted(select(folder, f"SELECT line_no, line FROM {source}"))
    return [
        (line_no, record) for line_no, line in rows if (record := parse_line(line)[1])
    ]


def _deduplicated_records(folder, source="catalog_lines"):
    first_by_filename = {}
    for _, record in _parse_valid_records(folder, source):
        first_by_filename.setdefault(record["filename"], record)
    return first_by_filename.values()


def _derive_time_buckets(field, record):
    specs = field["derived"] if field["datatype"] == "time" else None
    suffixes = {"_".join(filter(None, spec.values())) for spec in specs or [] if spec}
    buckets = date_buckets(record.get(field["field_name"]))
    return {
        f"{field['field_name']}_{name}": buckets[name]
        for name in suffixes & buckets.keys()
    }


def _index(folder, texts):
    doc_tokens = {filename: tokens_of(text) for filename, text in texts.items()}
    word_ids = {
        word: word_id
        for word_id, (word, _) in enumerate(_rank_words_by_frequency(texts), 1)
    }
    for doc_id, record in enumerate(_deduplicated_records(folder), 1):
        token_ids = [
            word_ids[token] for token in doc_tokens.get(record["filename"], [])
        ]
        yield doc_id, record, token_ids, sum(
            (count_ngrams(token_ids, n) for n in range(1, 7)), Counter()
        )
