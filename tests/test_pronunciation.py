"""Tests for transcript alignment, using brute force and synthetic speech with known boundaries."""

import random
from collections import Counter
from itertools import accumulate, product

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, get_physical_plan, make_texts_df
from wordtide.functions.expressions import create_local_df
from wordtide.models import alignment, anchors, pronunciation

CONSONANTS = {letter.upper(): letter for letter in "bdfgklmnprstvz"}
VOWELS = {"a": ("AE", "AA"), "e": ("EH", "IY"), "i": ("IH", "AY"), "o": ("OW", "AO")}


def make_synthetic_recordings(rng, lengths):
    """Generate recordings as lists of ``(word, phones, paused)``. Some words have a silent letter."""
    lexicon = []
    for _ in range(400):
        word, phones = "", []
        for stress in "100"[: rng.randint(1, 3)]:
            (onset, coda), vowel = rng.sample([*CONSONANTS], 2), rng.choice([*VOWELS])
            word += onset + vowel + "g" * (rng.random() < 0.05) + coda
            phones += [onset, rng.choice(VOWELS[vowel]) + stress, coda]
        lexicon.append((word.lower(), phones))
    weights = [1 / rank for rank in range(1, len(lexicon) + 1)]
    return [
        [
            (*entry, rng.random() < 0.1)
            for entry in rng.choices(lexicon, weights, k=length)
        ]
        for length in lengths
    ]


def transcripts(recording, pause_token="SP}"):
    tokens = [
        token
        for _, phones, paused in recording
        for token in phones + [pause_token] * paused
    ]
    return [word for word, _, _ in recording], tokens


def make_recordings_df(spark, rows):
    return create_local_df(
        spark, rows, "filename string, words array<string>, tokens array<string>"
    )


def make_affinity_table(affinities):
    columns = dict(zip(("end", "letter", "sound"), map(list, zip(*affinities))))
    return pa.table({**columns, "affinity": list(affinities.values())})


@pytest.mark.parametrize("allowance", [0, 30, 1000])
def test_alignment_is_optimal_for_any_allowance(allowance):
    rng = random.Random(3)
    phones = ["K", "AE1", "T", "IY0", "SP}"]
    phones_per_letter = 0.8
    affinities = {key: rng.uniform(-2, 2) for key in product((1, -1), "aé", phones[:3])}

    def enumerate_alignments(words, tokens, offset=0):
        if not words:
            yield 0.0, ()
            return
        start = next(
            (i for i in range(offset, len(tokens)) if tokens[i] != "SP}"), len(tokens)
        )
        candidates = [(alignment.SILENT_WORD_PENALTY, offset)]
        expected_len = phones_per_letter * len(words[0])
        for end in range(start + 1, len(tokens) + 1):
            if "SP}" not in (span := tokens[start:end]):
                boundary_keys = (1, words[0][0], span[0]), (-1, words[0][-1], span[-1])
                word_score = sum(
                    affinities.get(key, alignment.UNSEEN_PAIRING_PENALTY)
                    for key in boundary_keys
                )
                word_score += alignment.PRIMARY_STRESS_PENALTY * (
                    span.count("AE1") != 1
                )
                candidates.append(
                    (
                        word_score - 2 * (len(span) - expected_len) ** 2 / expected_len,
                        end,
                    )
                )
        for word_score, end in candidates:
            yield from (
                (word_score + s, (end, *rest))
                for s, rest in enumerate_alignments(words[1:], tokens, end)
            )

    spellings = ["a", "éa", "aéz", "zaé"]
    words = [rng.choices(spellings, k=rng.randint(0, 4)) for _ in range(160)]
    tokens = [rng.choices(phones, k=rng.randint(0, 9)) for _ in words]
    segments = pa.table(
        {"words": words, "tokens": tokens, "anchored": [False, True] * 80}
    )
    aligned = alignment.align_word_ends(
        segments, make_affinity_table(affinities), phones_per_letter, allowance
    )
    assert sorted(
        zip(aligned["words"].to_pylist(), aligned["tokens"].to_pylist())
    ) == sorted(zip(words, tokens))
    for segment_words, segment_tokens, anchored, ends in zip(
        *aligned.to_pydict().values()
    ):
        scores = {}
        for score, candidate in enumerate_alignments(segment_words, segment_tokens):
            num_unused = sum(
                token != "SP}" for token in segment_tokens[max(candidate, default=0) :]
            )
            scores[candidate] = (
                score + alignment.UNUSED_PHONE_PENALTY * num_unused * anchored
            )
        assert scores[tuple(ends)] == pytest.approx(max(scores.values()))


def test_word_can_align_to_many_more_phones_than_letters():
    # Synthetic affinities, high enough to outweigh the length penalty.
    affinities = dict.fromkeys(
        [(1, "w", "D"), (-1, "w", "UW0"), (1, "c", "K"), (-1, "t", "T")], 40.0
    )
    tokens = "D AH1 B AH0 L Y UW0 K AE1 T".split()
    segment = pa.table(
        {"words": [["w", "cat"]], "tokens": [tokens], "anchored": [False]}
    )
    assert alignment.align_word_ends(segment, make_affinity_table(affinities), 1.0)[
        "ends"
    ].to_pylist() == [[7, 10]]


def test_anchors_match_word_boundaries_despite_missing_passage(spark):
    [recording] = make_synthetic_recordings(random.Random(1), [3000])
    recording[1000:1200] = [(word, [], False) for word, _, _ in recording[1000:1200]]
    boundaries = [
        *accumulate(
            (len(phones) + paused for _, phones, paused in recording), initial=0
        )
    ]
    recordings_df = make_recordings_df(spark, [("talk", *transcripts(recording))])
    anchor_rows = sorted(
        anchors.find_anchors(recordings_df, CONSONANTS)
        .select("word", "token")
        .collect()
    )
    assert all(list(offsets) == sorted(set(offsets)) for offsets in zip(*anchor_rows))
    assert (
        sum(boundaries[word] == token for word, token in anchor_rows)
        >= 0.995 * len(anchor_rows)
        > 500
    )


def test_segments_cover_input_exactly_once_and_stay_bounded_without_anchors(spark):
    [recording] = make_synthetic_recordings(random.Random(2), [300])
    inputs = {
        "talk": transcripts(recording),
        "chant": (["la"] * 500, ["L", "AA1"] * 500),
        "mute": (["unsaid"], []),
        "wordless": ([], ["T"]),
        "blank": ([], []),
    }
    recordings_df = make_recordings_df(
        spark, [(name, *pair) for name, pair in inputs.items()]
    )
    anchors_df = anchors.find_anchors(recordings_df, CONSONANTS)
    segments = sorted(
        anchors.cut_into_pieces(recordings_df, anchors_df, max_cells=5000).collect()
    )
    assert max(len(segment.words) * len(segment.tokens) for segment in segments) <= 5500
    for name, pair in inputs.items():
        file_segments = [segment for segment in segments if segment.filename == name]
        assert (
            tuple(
                sum((s[col] for s in file_segments), []) for col in ("words", "tokens")
            )
            == pair
        )


def test_long_recording_is_aligned_in_short_segments(spark, monkeypatch):
    segment_dfs = []

    def capture_segments(*args):
        segment_dfs.append(anchors.cut_into_pieces(*args))
        return segment_dfs[-1]

    monkeypatch.setattr(pronunciation, "cut_into_pieces", capture_segments)
    recordings = make_synthetic_recordings(random.Random(4), [20_000] + [12] * 200)
    texts_df, phones_df = (
        make_texts_df(
            spark, *((f"d{i}", " ".join(tokens)) for i, tokens in enumerate(sequences))
        )
        for sequences in zip(
            *(transcripts(recording, "{SP}") for recording in recordings)
        )
    )
    pronunciations_df = pronunciation.word_pronunciation_table(texts_df, phones_df)
    actual = Counter(
        {(row.word, row.pronunciation): row.uses for row in pronunciations_df.collect()}
    )
    expected = Counter(
        (word, " ".join(phones))
        for recording in recordings
        for word, phones, _ in recording
    )
    assert actual.total() == expected.total()
    assert (actual & expected).total() >= 0.999 * expected.total()
    [(num_cells,)] = (
        segment_dfs[0].selectExpr("sum(size(words) * size(tokens))").collect()
    )
    assert num_cells < 200 * expected.total()


def test_recovers_known_pronunciations_and_pauses(spark):
    lexicon = [
        *(
            ("the", "DH AH0"),
            ("the", "DH IY1"),
            ("test", "T EH1 S T"),
            ("don't", "D OW1 N T"),
        ),
        *(
            ("tomato", "T AH0 M EY1 T OW2"),
            ("tomato", "T AH0 M AA1 T OW2"),
            ("a", "EY1"),
        ),
        *(("through", "TH R UW1"), ("six", "S IH1 K S"), ("knights", "N AY1 T S")),
    ]
    rng = random.Random(8)
    entry_counts = Counter()
    pause_counts = Counter()
    text_rows = []
    phone_rows = []
    for i in range(150):
        recording = [
            (entry, rng.random() < 0.2) for entry in rng.choices(lexicon, k=12)
        ]
        entry_counts.update(entry for entry, _ in recording)
        pause_counts.update(entry for entry, paused in recording if paused)
        text_rows.append(
            (f"d{i}", ", ".join(word.title() for (word, _), _ in recording) + " 42.")
        )
        phone_text = " ".join(
            phones + " {SP}" * paused for (_, phones), paused in recording
        )
        phone_rows.append((f"d{i}", f"{{LG}} {phone_text} {{NS}}"))
    text_rows += [("mute", "unsaid"), ("wordless", "")]
    phone_rows += [("mute", ""), ("wordless", "T")]

    pronunciations_df = pronunciation.word_pronunciation_table(
        make_texts_df(spark, *text_rows), make_texts_df(spark, *phone_rows)
    )
    expected = [
        (*entry, entry_counts[entry], pause_counts[entry]) for entry in lexicon
    ] + [("unsaid", None, 1, 0)]
    assert_same_rows(pronunciations_df.drop("share").collect(), expected)


def test_find_anchors_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(anchors, "_WORDS_PER_TASK", 50)
    recordings = make_synthetic_recordings(random.Random(5), [50] * 10)
    rows = [
        (f"d{i}", *transcripts(recording)) for i, recording in enumerate(recordings)
    ]
    plan = get_physical_plan(
        anchors.find_anchors(make_recordings_df(spark, rows), CONSONANTS)
    )
    assert plan.count("hashpartitioning") == 1
    assert (
        "[filename, words, tokens]\nArguments: hashpartitioning(filename, 11)" in plan
    )
