"""A small test archive of edge-case rows. All data, including the corrupt bytes, is synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

_LINE_FIELDS = [("line_no", pa.int64())]
_DELIVERY_FIELDS = [
    *_LINE_FIELDS,
    ("load_no", pa.int32()),
    ("sent_at", pa.timestamp("us")),
]


def _string_fields(*names):
    return [(name, pa.string()) for name in names]


TABLE_SCHEMAS = {
    "transcripts": _DELIVERY_FIELDS + _string_fields("feed", "filename", "text"),
    "phone_transcripts": _LINE_FIELDS + _string_fields("filename", "text"),
    "catalog_records": [
        *_DELIVERY_FIELDS,
        *_string_fields("filename", "air_date", "series", "speaker"),
        ("genre", pa.list_(pa.string())),
        ("reel", pa.int64()),
        ("duration", pa.decimal128(9, 4)),
        *_string_fields("searchstring"),
    ],
    "text_lines": [*_LINE_FIELDS, ("line", pa.binary())],
    "text_files": [*_string_fields("file_path"), ("file_bytes", pa.binary())],
    "catalog_lines": _LINE_FIELDS + _string_fields("line"),
    "field_descriptions": [
        *_string_fields("field_name", "datatype", "value_type"),
        ("is_unique", pa.bool_()),
        ("derived", pa.list_(pa.struct(_string_fields("resolution", "aggregate_by")))),
    ],
    "supplement_lines": _LINE_FIELDS
    + _string_fields("supplement", "source_file", "line"),
    "id_registry": [("doc_id", pa.int64()), *_string_fields("filename")],
    "completed_keys": _string_fields("filename", "batch_id"),
    "word_list": [
        ("word_id", pa.int64()),
        *_string_fields("word"),
        ("uses", pa.int64()),
    ],
    "saved_searches": [
        ("search_id", pa.int64()),
        *_string_fields("phrase", "series", "genre", "time_measure", "words_collation"),
        ("smoothing_span", pa.int32()),
    ],
    "saved_patterns": [
        ("pattern_id", pa.int64()),
        *_string_fields("pattern", "series", "genre", "words_collation"),
    ],
    "stored_counts": [
        *_string_fields("batch_id"),
        ("n", pa.int32()),
        *(
            (name, pa.int64())
            for name in "ngram_rows doc_id w1 w2 w3 w4 w5 w6 uses".split()
        ),
    ],
    "stored_documents": [
        *_LINE_FIELDS,
        ("doc_id", pa.int64()),
        *_string_fields("filename"),
        ("nwords", pa.int64()),
    ],
    "stored_words": [*_LINE_FIELDS, ("word_id", pa.int64()), *_string_fields("word")],
}

WORDS = "the the the test test Test tests Tests tested snow of end a . , fair The day".split()

EDGE_CASE_NAMES = [
    "",
    " ",
    "D0",
    "d0 ",
    "null",
    "tab\tbed",
    "line\nfeed",
    "back\\n",
    '"q"',
    "𠮟",
    "Ａ",
]

EDGE_CASE_TEXTS = [
    "",
    " \u00a0\u2028\r\n",
    "test",
    "Mr. O'Shea's test cost $3.50, etc. C# h# 1.2.3 I don't\r\nknow",
    'tab\there "quoted" back\\slash \\t null \x00 \ufeff',
    "café cafe\u0301 ΝΕΡΌ νερό 中文 ٣٤ 😀 𠮟 Ａ Ａ 𠮟",
    "no " * 40 + "the test the test test test",
    "at the end of the day put to the test a fair test, the, test",
    " ".join(["alpha beta gamma delta epsilon zeta eta theta"] * 6),
]

EDGE_CASE_DATES = [
    *(
        None,
        "",
        "0",
        "0000-00-00",
        "1582-10-10",
        "0001-01-01",
        "9999-12-31",
        "10000-01-01",
    ),
    *(
        "2011-02-30",
        "2011-13",
        " 2004 - 2 - 29 ",
        "2004-",
        "-2004",
        "c. 1900",
        "2004-01-01T10",
    ),
    *(
        "2004-01-02-03",
        "9" * 18,
        "9" * 19,
        "2004-99999999999",
        "٢٠٠٤",
        "2004\n",
        "1900",
        "2100",
    ),
]

EDGE_CASE_GENRES = [
    None,
    [],
    [None],
    ["news", "news", None, "News", ""],
    ["science", "interview"],
]

CATALOG_LINES = [
    '{"filename":"k1","air_date":"2000-02-29","genre":["a",7,null,1.5,"a",["b"]],'
    '"duration":1.00005}',
    '{"filename": "k1", "air_date": 1970, "genre": "bare", "reel": "+007", "duration": "-0.00005"}',
    '{"filename":"k2","air_date":-44,"genre":5,"reel":1.0,"duration":99999.99995,"series":-0}',
    '{"filename":"k3","reel":9223372036854775808,"duration":1e2,"series":1e2,"speaker":true}',
    '{"filename":"k4","air_date":9223372036854775808,"reel":" 1","duration":"1e2","Series":"x"}',
    '{"filename":"k5","series":"first","series":"last","speaker":"x","speaker":null}',
    '\t{"filename":"k\t6","series":"\\u00e9 \\"12\\": \\\\","speaker":"12:",'
    '"searchstring":"[1]"}\r',
    '{"filename":"k7","series":123456789012345678901234567890123456789012345,"duration":1e-999999}',
    '{"filename":"k8","duration":0.123449999999999999999,"tape_date":"1999-5","archive_year":"12"}',
    '{"filename":"","n":[1,1.0,10e-1,"1",0,-0.0,100,1e2],"deep":{"a":1,"b":[2,"x"]},"none":null}',
    '{"filename":"f/a b+%20é","n":true,"deep":{"b":[2.0,"x"],"a":1},"update_time":"a","empty":[]}',
    '{"filename":"empty","":1,"a.b`c":"dots","searchstring":["list"]}',
    '{"filename":"twice.txt"}',
    *(
        '{"filename":"d5","rights":["closed"]}',
        '{"filename":"retired","rights":"Closed"}',
    ),
    *('{"filename":"k3","rights":"closed"}', '{"filename":"closed","rights":"closed"}'),
    *('{"filename":7}', '{"filename":null}', '{"Filename":"k9"}', "{}"),
    *(
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[1, 2]",
        '[{"filename":"k9"}]',
        '{"filename":"k9"',
    ),
    *(
        '{"filename":"k9"} x',
        '{"filename":"k9"}{}',
        '{"filename":"k9"},{"end":0}]',
        '{"a":1}]',
    ),
    *(
        "{'filename':'k9'}",
        '{"filename":"k9",}',
        '{"filename":"k9","x":NaN}',
        '{filename:"k9"}',
    ),
    *('{"filename":"k9","x":01}', '{"filename":"k9",1:2}', '{"filename":"k9","x":1.}'),
    *('{"filename":"k9","x":"\\1}', '{"filename":"k\r9"}', '{"filename":"k9","x":-}'),
]

TEXT_LINES = [
    *(
        b"k1\told text",
        b"k1\tThe cat\tsat.\rThe cat ran.",
        b"k2\t",
        b"\tno key",
        b"",
        b"no tab",
    ),
    *(
        b"k3\tbad \xff\xfe",
        b"bad\xc3\ttext",
        b"k4\t\xed\xa0\x80",
        b"k5\t\xc0\xaf",
        b"\xf0\tx\ty",
    ),
    *(b"stray\tcat cat", "\ufeffk6\tcafé".encode(), b"\xff"),
    *(b"d5\tthe test", b"retired\tthe cat test", b"closed\tThe cat hid"),
]

TEXT_FILES = {
    "k1.txt": b"one\r\ntwo two",
    "k2.txt": b"\xef\xbb\xbfmarked",
    "k3.txt": b"\xff",
    "k4.TXT": b"upper",
    "k5.txt.bak": b"backup",
    "twice.txt.txt": b"twice",
    "empty.txt": b"",
    "f/a b+%20é.txt": b"two odd",
    "stray.txt": b"one",
    "_b.txt": b"underscore",
    ".c.txt": b"dot",
    "_d/.e/folder.txt/f.txt": b"deep",
}

SUPPLEMENTS = {
    ("shelving", "a.tsv"): [
        *(
            "filename\tshelf\tplays",
            "d1\tA\t1",
            "d1\tB\t2",
            "d2\t\t",
            "d3",
            "",
            "\tnameless",
        ),
        *('d4\t"A" \t3\textra', "nobody\tZ\t9"),
    ],
    ("shelving", "b.tsv"): [
        "filename\tplays\tshelf\tshelf",
        "d5\t5\tlost\tA",
        "d6\t6\tkept",
    ],
    ("shelving", "c.tsv"): ["filename\tshelf"],
    ("speakers", "d.tsv"): [
        "speaker\thometown\tbirth_year",
        *("Ada\tYork\t1815", "Ada\tBath\t1", "ada\tHull", "\tVoid"),
        *("Bo\t\tx", "Cy\tNowhere", "Unknown\tYork"),
    ],
    ("towns", "e.tsv"): [
        "hometown\tdialect_area",
        "York\tNorth",
        "York\tSouth",
        "Bath\tWest",
    ],
    ("reels", "f.tsv"): [
        "reel\tvault",
        "01\tpadded",
        "1\tone",
        "-1\tminus",
        "+2\tplus",
        "x\tjunk",
    ],
    ("tags", "g.tsv"): [
        *(
            "doc_id\ttag",
            "3\tlive",
            "3\tlive",
            "3\trerun",
            "6\tLive",
            "06\tlive",
            "9\t",
            "x\tlive",
        ),
        *("4\tlive", "doc_id\ttag", *(f"{3 * i}\taward" for i in range(4, 40))),
    ],
    ("credits", "h.json"): [
        '{"filename":"d1","producer":["P",null,"Q","P",7],"stars":"04"}',
        *(
            '{"filename":"d1","producer":"late"}',
            '{"filename":"d2","producer":"Q","stars":1.5}',
        ),
        *(
            '{"filename":"d3","producer":[null]}',
            '{"filename":"nobody","producer":"R"}',
            '{"file',
        ),
    ],
}


def _count(batch_id, doc_id, word_ids, uses, n=None):
    return (
        batch_id,
        n or len(word_ids),
        None,
        doc_id,
        *word_ids,
        *[None] * (6 - len(word_ids)),
        uses,
    )


def _total_row(batch_id, n, ngram_rows, uses):
    return batch_id, n, ngram_rows, *[None] * 7, uses


# Batches a and b are complete; batch c is missing a row. Each filename describes its test case.
STORED_DOCUMENTS = [
    *(
        (1, "kept", 3),
        (1, "second line", 9),
        (2, "kept", 1),
        (3, "empty", None),
        (4, "lost", 2),
    ),
    *((5, "wrong length", 2), (6, "repeated phrase", 3), (7, "ambiguous word", 1)),
    *((8, "unknown word", 1), (9, "in a cut batch", 1)),
]
STORED_WORDS = [(1, "a"), (1, "a"), (2, "b"), (3, "x"), (3, "y"), (4, "a")]
STORED_COUNTS = [
    *[_count("a", 1, [1], 2)] * 2,
    *(_count("a", 1, [4], 1), _count("a", 1, [1, 4], 1), _count("a", 2, [1], 1)),
    *(_count("a", 5, [1], 1), _count("a", 6, [2], 1), _count("a", 6, [2], 2)),
    *(_count("a", 7, [3], 1), _count("a", 8, [77], 1), _count("a", 99, [1], 1)),
    *(
        _count("a", 1, [2], 0),
        _count("a", None, [2], 1),
        _count("a", 1, [2, 2], 1, n=1),
    ),
    _count("a", 1, [2] * 6, 1, n=7),
    *(
        _total_row("a", 1, 4, 5),
        _total_row("a", 1, 5, 6),
        _total_row("a", 2, 1, 1),
        _total_row("a", 3, 0, None),
    ),
    *(
        _count("b", 1, [2], 3),
        _total_row("b", 1, 1, 3),
        _count("c", 9, [1], 1),
        _total_row("c", 1, 2, 2),
    ),
]


def make_edge_case_tables():
    """Return rows by table name: handwritten edge cases plus enough filler to meet thresholds."""
    rng = random.Random(7)
    filenames = [f"d{i}" for i in range(90)] + EDGE_CASE_NAMES

    def random_text():
        return " ".join(rng.choices(WORDS, k=rng.randint(1, 60)))

    def random_phones():
        phone_fragments = [
            "T EH1 S T",
            "T EH S T EH0 S T",
            "{SP}",
            "{LG}",
            "AE1,",
            "AE1é",
            "t eh1",
            "--",
            "ʃə",
        ]
        return " ".join(rng.choices(phone_fragments, k=rng.randint(0, 9)))

    def add_delivery_fields(rows):
        timestamps = [None, datetime(2024, 3, 1, 23, 59, 59), datetime(2024, 3, 2)]
        return _add_line_numbers(
            (rng.randint(1, 2), rng.choice(timestamps), *row) for row in rows
        )

    def make_catalog_record(filename, air_date):
        return (
            *(
                filename,
                air_date,
                rng.choice(["Hour", "Hour", "hour", "", None, "Talk"]),
            ),
            rng.choice(["Ada", "Ada", "Bo", "Cy", "Ada ", "", None, "𠮟" * 300]),
            *(rng.choice(EDGE_CASE_GENRES), rng.choice([None, -1, 1, 2])),
            rng.choice(
                [None, Decimal(0), Decimal(-1), Decimal("12.5"), Decimal("99999.9999")]
            ),
            rng.choice([None, "<a>link</a>"]),
        )

    texts = [
        (name, random_text())
        for name in filenames[:-2] + filenames[:12] + ["uncatalogued", None]
    ]
    texts += [*zip(filenames[30:], EDGE_CASE_TEXTS), ("d1", None), ("no text", None)]
    texts += [(f"burst{i}", "flood flood flood") for i in range(6)]
    dates = [
        f"{rng.choice([2001, 2009, 2010, 2020])}-{rng.randint(1, 12)}-9"
        for _ in filenames
    ]
    dates[60 : 60 + len(EDGE_CASE_DATES)] = EDGE_CASE_DATES
    records = [
        *zip(filenames, dates),
        ("d0", "1999"),
        (None, "2001"),
        ("only a record", "1950-6"),
    ]
    records += zip((f"burst{i}" for i in range(6)), ["2014-12", "2015-1", "2015-3"] * 2)
    vocabulary = sorted(
        {*WORDS, "\t", '"', "\\", "null", "ΝΕΡΌ", "x" * 30, "x" * 31} - {"fair", "The"}
    )
    time_buckets = [
        ("year", None),
        ("year", None),
        ("month", None),
        ("week", "year"),
        ("hour", None),
    ]
    return {
        "transcripts": add_delivery_fields(
            (rng.choice(["a", "A", None]), *text) for text in texts
        ),
        "phone_transcripts": _add_line_numbers(
            [(name, random_phones()) for name in filenames[::2] + ["d0", "stray", None]]
            + [("d2", None)]
        ),
        "catalog_records": add_delivery_fields(
            make_catalog_record(*entry) for entry in records
        ),
        "text_lines": _add_line_numbers((line,) for line in TEXT_LINES),
        "text_files": list(TEXT_FILES.items()),
        "catalog_lines": _add_line_numbers((line,) for line in CATALOG_LINES),
        "field_descriptions": [
            ("air_date", "time", "character", True, time_buckets),
            (
                "tape_date",
                "time",
                "character",
                True,
                [("day", "month"), ("month", "year"), None],
            ),
            ("archive_year", "time", "integer", True, None),
            ("series", "categorical", "integer", True, None),
            ("speaker", "categorical", None, None, None),
            ("genre", "categorical", "character", False, None),
            ("n", "etc", "decimal", False, None),
            ("a.b`c", "categorical", "character", True, None),
            ("reel", "etc", "integer", True, None),
            ("duration", "etc", "decimal", True, None),
            ("searchstring", "searchstring", "text", True, None),
        ],
        "supplement_lines": _add_line_numbers(
            (*file, line) for file, lines in SUPPLEMENTS.items() for line in lines
        ),
        "id_registry": [
            *(
                (3 * i, name)
                for i, name in enumerate(filenames[:70] + EDGE_CASE_NAMES[:9])
            ),
            (2**40, "retired"),
        ],
        "completed_keys": [
            ("d3", "a"),
            ("d3", "a"),
            ("d3", "b"),
            ("", "a"),
            ("forgotten", "b"),
        ],
        "word_list": [
            *((2 * i + 2, word, 100 - i) for i, word in enumerate(vocabulary)),
            *((1_500_000, "no", 1), (2**33, "alpha", 1)),
        ],
        "stored_counts": STORED_COUNTS,
        "stored_documents": _add_line_numbers(STORED_DOCUMENTS),
        "stored_words": _add_line_numbers(STORED_WORDS),
        "saved_patterns": _add_line_numbers(
            [
                *[("the *", None, None, "Case_Sensitive")] * 2,
                (" *  TEST ", "Hour", None, "Case_Insensitive"),
                ("* TEST", None, None, "case_insensitive"),
                ("no * no **", None, None, None),
                ("*", None, "news", None),
                ("* *", "", None, None),
                ("the test", None, None, "Case_Insensitive"),
                ("the *", "No Such Hour", None, None),
                ("unheard *", None, None, None),
                ("* * * * * * *", None, None, None),
                (" ", None, None, None),
                (None, None, None, None),
            ]
        ),
        "saved_searches": _add_line_numbers(
            [
                ("test", None, None, "air_date_year", "Case_Sensitive", 0),
                ("test", None, None, "air_date_year", "Case_Sensitive", 0),
                (" THE  test ", "Hour", None, "air_date_month", "Case_Insensitive", 2),
                ("I don't know", None, None, "air_date_week", None, 31),
                ("the", "", "", "air_date_day_year", "case_insensitive", -1),
                (
                    "ΝΕΡΌ",
                    None,
                    "news",
                    "air_date_month_year",
                    "Case_Insensitive",
                    2**31 - 1,
                ),
                ("no no no no no no", None, None, "air_date_day", None, None),
                ("unheard", "Talk", "science", "air_date_day_month", None, 1),
                ("test", "nothing", None, "air_date_week_year", None, 1),
                *(
                    (text, None, None, "air_date_year", None, 0)
                    for text in (None, " ", "a " * 7)
                ),
                *(
                    ("test", None, None, measure, None, 0)
                    for measure in (None, "AIR_DATE_YEAR")
                ),
            ]
        ),
    }


def write_archive(output_dir, tables):
    """Write each table as Parquet in shuffled row order and return the directory path."""
    for name, rows in tables.items():
        schema = pa.schema(TABLE_SCHEMAS[name])
        shuffled = random.Random(name).sample(rows, len(rows))
        records = [dict(zip(schema.names, row, strict=True)) for row in shuffled]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _add_line_numbers(rows):
    """Prepend line numbers to rows, with gaps large enough to exceed the 32-bit range."""
    return [(i * 1_000_000_007, *row) for i, row in enumerate(rows)]
