"""Test toxicity scoring. All texts, insults and obfuscations are synthetic test data."""

import math
import random
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm import toxicity
from barlake.llm.folding import (
    HOMOGLYPHS,
    LEET_CHARS,
    normalize_texts,
    normalize_with_ambiguous_edges,
)
from barlake.llm.logistic import fit_nonnegative
from barlake.llm.queries import toxicity_scores
from barlake.llm.toxicity import (
    EXCEPTIONS,
    INSULTS,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.support import LABEL_SCHEMA, documents, prose, write_corpus
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def collect_toxicity_scores(spark, texts, lexicon=Lexicon()):
    return sorted(score_toxicity(documents(spark, texts), lexicon).collect())


def insulting(seed):
    rng = random.Random(seed)
    return f"{prose(seed)} " + " ".join(
        f"zorg{rng.choice('aeou')}{rng.choice('fnpxz')}" for _ in range(3)
    )


def learn_lexicon_from_texts(spark, toxic, clean):
    labels = make_df(
        spark, LABEL_SCHEMA, enumerate([1] * len(toxic) + [0] * len(clean))
    )
    return learn_lexicon(documents(spark, [*toxic, *clean]), labels)


@pytest.mark.parametrize(
    "disguise",
    [
        "STUPID",
        "5tup1d",
        "$tupid",
        "ѕtuріd",
        "ｓｔｕｐｉｄ",
        "𝐬𝐭𝐮𝐩𝐢𝐝",
        "stu\u200bp\u0336id$$$",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert normalize_texts(pa.array([f"so,\n{disguise}!"])) == ["so stupid"]


def test_ambiguous_digit_matches_either_letter_and_standalone_numbers_are_dropped():
    assert normalize_texts(pa.array(["1oser 455", "1d10t"])) == normalize_texts(
        pa.array(["loser", "idiot"])
    )


def test_detects_insults_with_mixed_obfuscation_and_adjacent_symbols(spark):
    obfuscated = [
        "lо5еr",
        "idі0т",
        "ѕtuр1ԁ",
        "5сum",
        "@stupid",
        "stupid$",
        "@$tup1d2024",
        "@$$hole",
        "idiot$",
        "５ｃｕｍ",
    ]
    harmless = ["pond 5сum$", "@idiot proof", "10537 455 $$$", "vi5cum", "scum8le"]
    scores = [
        row.score
        for row in collect_toxicity_scores(
            spark, ["loser", "fine", *obfuscated, *harmless]
        )
    ]
    assert scores[2:] == [scores[0]] * len(obfuscated) + [scores[1]] * len(harmless)


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from(INSULTS),
    st.text(LEET_CHARS, max_size=12),
    st.text(LEET_CHARS, max_size=12),
    st.randoms(),
)
def test_matches_any_mix_of_homoglyphs_digits_and_surrounding_symbols(
    insult, prefix, suffix, rng
):
    word = insult.rstrip("*").replace("l", "i")
    letters = [
        rng.choice([letter, letter.upper(), *HOMOGLYPHS.get(letter, "")])
        for letter in word
    ]
    alpha_index = rng.randrange(len(word))
    letters[alpha_index] = rng.choice(
        [word[alpha_index], *filter(str.isalpha, HOMOGLYPHS.get(word[alpha_index], ""))]
    )
    (normalized,) = normalize_with_ambiguous_edges(
        pa.array([f"so {prefix}{''.join(letters)}{suffix}!"])
    )
    assert len(toxicity._LexiconMatcher(INSULTS, []).densities(normalized)) == 1


def test_scores_match_naive_word_by_word_search(spark):
    def find_match_positions(entry, words):
        *leading, last = entry.rstrip("*").split()
        for start in range(len(words) - len(leading)):
            word = words[start + len(leading)]
            if words[start : start + len(leading)] == leading and (
                word.startswith(last) if "*" in entry else word == last
            ):
                yield from range(start, start + len(leading) + 1)

    def compute_expected_score(words):
        exempt_positions = {
            pos for phrase in EXCEPTIONS for pos in find_match_positions(phrase, words)
        }
        n_matches = sum(
            pos not in exempt_positions
            for insult in INSULTS
            for pos in find_match_positions(insult, words)
        )
        return 1 / (
            1 + math.exp(3 - 4 * n_matches * math.sqrt(100 / (len(words) + 100)))
        )

    def obfuscate(word):
        return word[0] + "".join(
            rng.choice(letter * 3 + HOMOGLYPHS.get(letter, "")) for letter in word[1:]
        )

    rng = random.Random(3)
    phrases = [
        entry.replace("*", suffix)
        for entry in [*INSULTS, *EXCEPTIONS]
        for suffix in ("", "ic")
    ]
    phrases += ["pond", "proof", "scummy", "keep it", "unstupid", *["a fine day"] * 200]
    texts = [
        " ".join(rng.choices(phrases, k=rng.randrange(90))).split() for _ in range(300)
    ]
    obfuscated = [
        "".join(
            obfuscate(word) + rng.choice([" ", ",\n", "-", " 42 "]) for word in words
        )
        for words in texts
    ]
    assert [
        row.score for row in collect_toxicity_scores(spark, obfuscated)
    ] == pytest.approx(list(map(compute_expected_score, texts)))


def test_preserves_precomposed_and_combining_accents():
    assert normalize_texts(pa.array(["AÑO an\u0303o ano"])) == ["año año ano"]


def test_terms_match_whole_words_stems_and_phrases_outside_exceptions(spark):
    lexicon = Lexicon(
        {"scum": 1, "idiot*": 1, "dirt+": 1, "go away": 1},
        ["pond scum", "idiot proof", "idiotype*"],
    )
    expected_terms = {
        "dirt": [],
        "dirtbag": ["dirt+"],
        "5cum": ["scum"],
        "viscum scumble": [],
        "Idiotic! Go\n away.": ["go away", "idiot*"],
        "idiot-proof pond  scum idiotypes": [],
        "idiot pond scum scum": ["idiot*", "scum"],
    }
    assert [
        row.terms for row in collect_toxicity_scores(spark, expected_terms, lexicon)
    ] == list(expected_terms.values())


def test_weights_are_summed_and_normalized_by_length(spark):
    texts = [None, "bad worse bad" + " fine" * 297, "bad worse bad" + " fine" * 1497]
    logits = [
        math.log(row.score / (1 - row.score))
        for row in collect_toxicity_scores(
            spark, texts, Lexicon({"bad": 2, "worse": 4})
        )
    ]
    assert logits == pytest.approx([-3, -3 + 8 / 2, -3 + 8 / 4])


def test_empty_lexicon_matches_nothing(spark):
    assert collect_toxicity_scores(spark, ["idiot"], Lexicon({}, [], 0.0)) == [
        (0, 0.5, [])
    ]


def test_learns_new_insults_without_overfitting_to_duplicated_toxic_text(spark):
    rare_words = " ".join(
        f"quixo{letter}{letter}" for letter in "abcdefghjkmnopqrstuvwxyz"
    )
    texts = [insulting(n) if n % 5 == 0 else prose(n) for n in range(400)] + [
        f"{insulting(1)} {rare_words}"
    ] * 100
    labels = make_df(
        spark, LABEL_SCHEMA, [(n, int("zorg" in text)) for n, text in enumerate(texts)]
    )
    lexicon = learn_lexicon(documents(spark, texts), labels)
    unseen = [
        f"{prose(900)} zorgy z0rgish ZORGED",
        f"{prose(901)} quixoaa quixobb",
        "you moron, you idiot",
        prose(902),
    ]
    assert [
        row.score >= 0.5 for row in collect_toxicity_scores(spark, unseen, lexicon)
    ] == [True, False, True, False]


def test_exact_and_near_duplicates_of_long_toxic_text_do_not_displace_insults(spark):
    words = [
        "".join(letters) for letters in islice(product("cfhjnpqstw", repeat=4), 5000)
    ]
    long_text = " ".join([*words, "grumbok"])
    duplicates = [long_text] * 200 + [f"{long_text} {prose(n, 5)}" for n in range(200)]
    lexicon = learn_lexicon_from_texts(
        spark,
        [*map(insulting, range(80)), *duplicates],
        [prose(n) for n in range(80, 400)],
    )
    unseen = [
        insulting(900),
        insulting(901),
        long_text,
        f"{prose(902)} {' '.join(words[:20])}",
        prose(903),
    ]
    assert [
        row.score >= 0.5 for row in collect_toxicity_scores(spark, unseen, lexicon)
    ] == [True, True, True, False, False]


def test_training_deduplicates_normalized_texts_and_uses_majority_label(spark):
    toxic = [insulting(n) for n in range(20)]
    clean = [prose(n) for n in range(20, 100)]
    with_duplicates = learn_lexicon_from_texts(
        spark,
        [*toxic, *[toxic[0].upper()] * 50],
        [*clean, *[f"{clean[0]}!"] * 50, toxic[0]],
    )
    assert with_duplicates == learn_lexicon_from_texts(spark, toxic, clean)


def test_correctly_classified_large_margin_rows_do_not_change_fitted_weights():
    def fit(counts):
        rows = np.flatnonzero(counts)
        return fit_nonnegative(
            rows,
            np.zeros_like(rows),
            counts[rows],
            np.sign(counts),
            np.zeros(2),
            ridge=0.01,
        )

    counts = np.array([0.0] * 20 + [1.0] * 5)
    assert fit(np.append(counts, [1000.0] * 200)) == pytest.approx(
        fit(counts), abs=0.01
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (1, None)]])
def test_lexicon_is_unchanged_when_a_class_is_missing(spark, labels):
    assert (
        learn_lexicon(
            documents(spark, ["a", "b"]), make_df(spark, LABEL_SCHEMA, labels)
        )
        == Lexicon()
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(flipped_ids, source):
        docs = [
            (n, insulting(n) if n % 4 == 0 else prose(n), source, source)
            for n in range(100)
        ]
        labels = [(n, 1, int((n % 4 == 0) != (n in flipped_ids))) for n in range(100)]
        return toxicity_scores(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
            ),
        )

    baseline = collect_sorted_rows(compute_scores((), "a"))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    assert held_out_ids
    assert_same_rows(compute_scores(held_out_ids, "b"), baseline)
