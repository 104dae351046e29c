"""Test language identification against a pure-Python reference and on held-out documents."""

import math
import random
import string
import zlib
from collections import Counter

import pytest
import regex

from tests.llm.plain import collect_by_id, documents, read_table_rows
from wordtide.functions.expressions import create_local_df
from wordtide.llm import queries
from wordtide.llm.language import LanguageModel, identify_language, keep_languages

TRAINING_SAMPLES = [
    ("en", "The cat was thinking, and the dog was walking with the children."),
    ("de", "Die Katze und der Hund suchen die Wohnung, die Zeitung und das Mädchen."),
    ("fr", "Le château et les chevaux étaient vraiment beaux."),
    ("en", None),
    (None, "Это русский текст"),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        create_local_df(spark, TRAINING_SAMPLES, "lang string, text string")
    )


def reference_prediction(text):
    def extract_ngrams(word, size):
        padded = f" {word} " if size > 1 else word
        return (
            [padded[i : i + size] for i in range(len(padded) - size + 1)]
            if size
            else [word]
        )

    def tokenize(text):
        return regex.findall(r"\p{L}+", text.lower())

    scores = dict.fromkeys(["de", "en", "fr"], 0.0)
    for word in tokenize(text):
        for size in (0, 5, 4, 3, 2, 1):
            counts = {
                lang: Counter(
                    ngram
                    for token in tokenize(sample)
                    for ngram in extract_ngrams(token, size)
                )
                for lang, sample in TRAINING_SAMPLES[:3]
            }
            unseen_prob = 0.1 / max(
                lang_counts.total() for lang_counts in counts.values()
            )
            known_ngrams = [
                ngram
                for ngram in extract_ngrams(word, size)
                if any(c[ngram] for c in counts.values())
            ]
            for lang, lang_counts in counts.items():
                probs = [
                    lang_counts[ngram] / lang_counts.total() or unseen_prob
                    for ngram in known_ngrams
                ]
                scores[lang] += sum(
                    math.log(prob) / len(known_ngrams) for prob in probs
                )
            if known_ngrams:
                break
    best_lang = max(scores, key=scores.get)
    scale = math.sqrt(len(tokenize(text)))
    return best_lang, 1 / sum(
        math.exp((score - scores[best_lang]) / scale) for score in scores.values()
    )


def test_scores_whole_words_and_backs_off_to_ngrams(spark, model):
    texts = [
        "THE dog",
        "Rechnung",
        "singing",
        "bateaux",
        "ä",
        "die cat, 42 zq",
        "Это",
        "the und",
    ]
    predictions = collect_by_id(
        identify_language(documents(spark, texts), model), "lang_pred", "score"
    )
    assert [lang for lang, _ in predictions[:5]] == ["en", "de", "en", "fr", "de"]
    for text, (lang, score) in zip(texts, predictions):
        assert (lang, pytest.approx(score, abs=1e-6)) == reference_prediction(text)


def test_rejects_texts_without_letters_or_known_ngrams(spark, model):
    docs = documents(
        spark, [None, "", "12 ½ 😀 \u0301", "Это", "the cat " * 100_000, "die Katze"]
    )
    predictions = collect_by_id(identify_language(docs, model), "lang_pred", "score")
    assert predictions[:5] == [("und", 0)] * 3 + [("de", 1 / 3), ("en", 1)]
    assert collect_by_id(keep_languages(docs, model), "doc_id") == [4, 5]
    assert collect_by_id(keep_languages(docs, model, ["de"]), "doc_id") == [5]


@pytest.mark.parametrize("taught", ["lang = 'en'", "true"])
def test_drops_gibberish_and_unknown_languages_even_with_monolingual_model(
    spark, data_root, taught
):
    docs = queries.read_table(spark, str(data_root / "sf0.01")).where(taught)
    trained_model = LanguageModel.fit(docs.where("doc_id % 2 = 0"))
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(50)
    )
    unknown_texts = [
        gibberish,
        "Это русский текст",
        "Wszyscy ludzie rodzą się wolni i równi w godności",
    ]
    assert keep_languages(documents(spark, unknown_texts), trained_model).isEmpty()
    held_out = docs.where("doc_id % 2 = 1")
    assert keep_languages(held_out, trained_model).count() >= 0.99 * held_out.count()


def test_model_without_labeled_text_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(
        create_local_df(spark, TRAINING_SAMPLES[3:], "lang string, text string")
    )
    assert collect_by_id(
        identify_language(documents(spark, ["the"]), empty_model), "lang_pred"
    ) == ["und"]


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    rows = read_table_rows(corpus_dir)
    predictions = collect_by_id(
        queries.predicted_languages(spark, corpus_dir), "held_out", "lang_pred"
    )
    assert [held_out for held_out, _ in predictions] == [
        zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1 for r in rows
    ]
    correct = [
        lang == row["lang"]
        for row, (held_out, lang) in zip(rows, predictions)
        if held_out
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_small_training_sample_covers_all_languages(spark, corpus_dir):
    docs = queries.read_table(spark, corpus_dir)
    small_model = LanguageModel.fit(docs, training_bytes=40_000)
    assert small_model.languages == ["de", "en", "es", "fr"]
    assert (
        identify_language(docs, small_model).where("lang = lang_pred").count()
        >= 0.9 * docs.count()
    )
