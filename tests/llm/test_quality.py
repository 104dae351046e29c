"""Test quality counts against a pure-Python reference, and rules at thresholds and on labeled texts."""

import re

from tests.helpers import get_physical_plan
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    find_duplicate_spans,
    documents,
    random_text,
    read_table_rows,
)
from wordtide.llm import queries
from wordtide.llm.quality import Threshold, judge_quality

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_counts(text):
    words = tuple(WORD_PATTERN.findall(text))
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    [(_, unrepeated_words)] = find_duplicate_spans([words], 3)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(words) - len(unrepeated_words),
    )


def make_sentences(seed, count):
    return [f"the {random_text(100 * seed + i, 9)}" for i in range(count)]


def test_counts_match_reference(spark, corpus_dir):
    texts = [row["text"] for row in read_table_rows(corpus_dir)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x y " * 50_000,
    ]
    actual = collect_by_id(judge_quality(documents(spark, texts)), *COUNT_COLUMNS)
    assert actual == [reference_counts(text or "") for text in texts]


def test_each_rule_flags_only_its_own_violation(spark):
    lines = make_sentences(0, 10)
    clean_text = "\n".join(lines)
    cases = {
        clean_text: [],
        " ".join(clean_text.split()[:50]): [],
        " ".join(clean_text.split()[:49]): ["length"],
        None: ["length"],
        f"{clean_text} {'x' * 2000}": ["word_length"],
        clean_text + "#" * 10: [],
        clean_text + "#" * 11: ["symbols"],
        clean_text.upper().replace("THE ", "The "): ["capitals"],
        random_text(0, 100): ["stop_words"],
        " ".join(lines + lines[:4]): ["repeated_words"],
        clean_text
        + "".join(f"\nmenu\nhome\nw{n}" for n in range(20)): ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}... " for line in lines): ["ellipsis_lines"],
    }
    actual = collect_by_id(
        judge_quality(documents(spark, cases)), "failed_rules", "kept"
    )
    assert actual == [
        (failed_rules, not failed_rules) for failed_rules in cases.values()
    ]


def test_thresholds_are_configurable(spark):
    docs = documents(spark, ["og og x", "x y z"])
    rules = [Threshold("nordic", "n_stop_words", "n_words", least=0.5)]
    assert collect_by_id(
        judge_quality(docs, thresholds=rules, stop_words=["og"]), "kept"
    ) == [True, False]
    assert collect_by_id(judge_quality(docs, thresholds=[]), "kept") == [True, True]


def test_rules_match_labels_in_single_pass_without_python_udfs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = queries.quality_verdicts(spark, data_dir)
    plan = get_physical_plan(result)
    assert not re.search("Exchange|Python|Generate", plan)
    assert plan.count("xxhash64") == 1
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for row in rows_by_id.values():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    labeled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in read_table_rows(data_dir, "labels")
    ]
    correct = [
        row.kept == bool(is_good)
        for row, is_good in labeled_rows
        if not row.base_failed
    ]
    assert sum(correct) > 0.95 * len(correct)
