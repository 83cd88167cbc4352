"""Dense text features for the toxicity classifier."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tidetable.llm.batches import (
    TokenizedTexts,
    to_python_strings,
    expand_segments,
    lengths_to_offsets,
    split_words,
)

# Common English insults and obscenities. Terms in other languages are learned from the labels.
SEED_LEXICON = (
    """arsehole asshole bastard bitch bullshit clown coward crap cretin cunt dickhead
    dimwit disgusting douchebag dumb dumbass filth fool fuck fucker fucking garbage idiot idiotic
    imbecile jackass jerk liar loser moron moronic motherfucker pathetic prick scum scumbag shit
    slut stupid trash twat ugly useless vermin wanker whore worthless""".split()
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """you you're your yours yourself yourselves u ur
    du dich dir dein deine euch
    tu te toi ton ta tes vous votre
    tú ti tus usted ustedes vosotros""".split()

_SURROUNDING_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»‘’“”„…"

# Matches digits or symbols that replace or separate letters, and elongated vowels.
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*._]+\pL|^[0-9@$]\pL{3}|aaa|eee|iii|ooo|uuu"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*._")
_REPEATED_CHAR_PATTERN = regex.compile(r"(.)\1{2,}")

# The lexicon also includes prefixes of these lengths, to match inflected forms of a word.
_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_TERM_LENGTH = 40
_MAX_TERM_FREQUENCY = 3

# Window sizes, in words, for detecting lexicon matches near a pronoun and bursts of matches.
_PROXIMITY_WINDOW_WORDS = 5
_BURST_WINDOW_WORDS = 100


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation and deobfuscate. Return the words and an is-obfuscated mask."""
    normalized = pc.utf8_ltrim(pc.utf8_lower(words), _SURROUNDING_PUNCTUATION)
    normalized = pc.utf8_rtrim(normalized, _SURROUNDING_PUNCTUATION + "@$")
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    obfuscated = to_python_strings(normalized.filter(is_obfuscated))
    deobfuscated = [
        _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_LEETSPEAK_TABLE))
        for word in obfuscated
    ]
    normalized = pc.replace_with_mask(
        normalized, is_obfuscated, pa.array(deobfuscated, normalized.type)
    )
    return normalized, np.asarray(is_obfuscated)


def extract_terms(normalized_words: pa.Array) -> list[pa.Array]:
    """Return each word's candidate lexicon terms: its stems and the space-terminated word."""
    terminated = pc.binary_join_element_wise(
        normalized_words.cast(pa.string()), "", " "
    )
    return [
        pc.utf8_slice_codeunits(terminated, 0, n)
        for n in (*_STEM_LENGTHS, _MAX_TERM_LENGTH)
    ]


def count_terms(
    texts: pa.Array, class_ids: np.ndarray, n_classes: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms and a matrix of term counts with one row per class.

    Within a text, a term counts once per distinct matching word, up to ``_MAX_TERM_FREQUENCY``.
    """
    words = split_words(texts)
    normalized = normalize_words(words.distinct)[0].dictionary_encode()
    # Each pair packs a text index into the high 32 bits and a word or term id into the low 32 bits.
    rows, _ = expand_segments(np.diff(words.offsets))
    pairs, _ = np.unique(
        (rows << 32) + normalized.indices.to_numpy()[words.codes], return_counts=True
    )

    terms = extract_terms(normalized.dictionary)
    encoded_terms = pa.concat_arrays(terms).dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy().reshape(len(terms), -1).T[pairs % 2**32]
    # The longer stems of a short word all equal the word itself, so deduplicate them.
    is_distinct = np.diff(term_ids, prepend=-1) != 0
    pairs, frequencies = np.unique(
        (term_ids + (pairs >> 32 << 32)[:, None])[is_distinct], return_counts=True
    )
    counts = np.zeros((n_classes, len(encoded_terms.dictionary)), np.int32)
    frequencies = np.minimum(frequencies, _MAX_TERM_FREQUENCY, dtype=np.int32)
    np.add.at(counts, (class_ids[pairs >> 32], pairs % 2**32), frequencies)
    return encoded_terms.dictionary, counts


@dataclass(frozen=True)
class Lexicon:
    """Learned ``terms``, with rows of ``weights`` giving each one's probability of being abusive."""

    terms: tuple[str, ...]
    weights: np.ndarray


def extract_text_features(
    texts: pa.Array, lexicon: Lexicon, weight_rows: np.ndarray
) -> dict[str, np.ndarray]:
    """Return document-level features by name. ``weight_rows`` picks each text's lexicon weights."""
    words = split_words(texts)
    normalized, is_obfuscated = normalize_words(words.distinct)
    n_words = np.diff(words.offsets)

    def count_per_text(
        row_indices: np.ndarray, match_weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, match_weights, len(texts))

    def density(
        row_indices: np.ndarray, match_weights: np.ndarray | None = None
    ) -> np.ndarray:
        return count_per_text(row_indices, match_weights) / np.maximum(n_words, 1)

    def word_fraction(mask: pa.Array | np.ndarray) -> np.ndarray:
        cumulative_counts = lengths_to_offsets(np.asarray(mask)[words.codes])
        return np.diff(cumulative_counts[words.offsets]) / np.maximum(n_words, 1)

    is_seed = (
        _lookup_word_indices(
            normalized, [*SEED_LEXICON, *[f"{word}s" for word in SEED_LEXICON]]
        )
        >= 0
    )
    terms = extract_terms(normalized)
    terms = _lookup_word_indices(pa.concat_arrays(terms), lexicon.terms).reshape(
        len(terms), -1
    )
    match_rows, match_positions, match_codes = _find_occurrences(
        words, is_seed | (terms >= 0).any(axis=0)
    )
    # Append a column of zeros so that index -1 (term not in the lexicon) has weight 0.
    weights = np.pad(lexicon.weights, [(0, 0), (0, 1)])
    abuse_probs = np.maximum(
        weights[weight_rows[match_rows], terms[:, match_codes]].max(axis=0),
        is_seed[match_codes],
    )
    is_abusive = abuse_probs >= 0.5
    rows = match_rows[is_abusive]
    positions = match_positions[is_abusive]

    pronoun_rows, pronoun_positions, _ = _find_occurrences(
        words, _lookup_word_indices(normalized, SECOND_PERSON_PRONOUNS) >= 0
    )
    is_near_pronoun = (
        _count_between(
            pronoun_positions,
            positions - _PROXIMITY_WINDOW_WORDS,
            positions + _PROXIMITY_WINDOW_WORDS,
        )
        > 0
    )
    max_burst = np.zeros(len(texts))
    np.maximum.at(
        max_burst,
        rows,
        _count_between(positions, positions, positions + _BURST_WINDOW_WORDS),
    )
    return {
        "lexicon_density": density(rows),
        "weighted_density": density(match_rows, abuse_probs),
        "seed_density": density(match_rows, is_seed[match_codes]),
        "lexicon_words": count_per_text(rows),
        "largest_burst": max_burst,
        "aimed_density": density(rows, is_near_pronoun),
        "second_person_density": density(pronoun_rows),
        "capitalized_share": word_fraction(pc.utf8_is_title(words.distinct)),
        "shouted_share": word_fraction(pc.utf8_is_upper(words.distinct)),
        "exclamation_rate": word_fraction(pc.ends_with(words.distinct, "!")),
        "punctuation_rate": word_fraction(pc.invert(pc.utf8_is_alnum(words.distinct))),
        "disguise_rate": word_fraction(is_obfuscated),
        "disguised_lexicon_density": density(
            rows, is_obfuscated[match_codes[is_abusive]]
        ),
        "words": n_words,
    }


def _lookup_word_indices(words: pa.Array, vocabulary: Iterable[str]) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is absent."""
    return pc.index_in(words, pa.array(vocabulary, words.type)).fill_null(-1).to_numpy()


def _find_occurrences(
    words: TokenizedTexts, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, position and dictionary code of each word selected by ``word_mask``.

    Positions include a gap between texts, so that no window spans two texts.
    """
    positions = np.flatnonzero(word_mask[words.codes])
    rows = np.searchsorted(words.offsets, positions, "right") - 1
    return rows, positions + rows * (_BURST_WINDOW_WORDS + 1), words.codes[positions]


def _count_between(
    sorted_values: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    return np.searchsorted(sorted_values, upper_bounds, "right") - np.searchsorted(
        sorted_values, lower_bounds
    )
