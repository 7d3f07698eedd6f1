"""Normalise texts to templates: lowercase tokens with placeholders for numbers, names and units."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import PrefixHashes, lengths_to_offsets, mix64
from riskloom.llm.characters import (
    BREAK,
    CAPITAL,
    DIGIT,
    IDEOGRAPH,
    SMALL,
    UNIT_SIGN,
    CharacterTables,
    decode,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# English numbers that are usually spelled out.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion"""
# Units of length, mass, volume, time, currency and a few other quantities. Classified as units only after a number.
UNIT_WORDS = """mm cm m km ft mi inch inches foot feet yard yards mile miles meter meters metre metres centimeters
    centimetres kilometer kilometers kilometre kilometres mg g kg lb lbs oz gram grams kilogram kilograms ounce ounces
    pound pounds ton tons ml l liter liters litre litres cup cups gallon gallons ms s sec min h hr second seconds
    minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros usd eur
    percent degree degrees mph kph watts volts calories"""
# Words that often start a sentence and are never names.
OPENING_WORDS = """a an the this that these those each every there he she it they we you his her their if when after
    before then so and but in on at for how what which who why where is are does do find calculate compute solve"""

# A window with fewer literal words is too generic as a template, so it must match on its actual token values.
_MIN_LITERALS = 3
_LOW_32_BITS = np.uint64(2**32 - 1)


class Lexicon(NamedTuple):
    """Lookup tables for token classification. ``common_words`` is a Bloom filter of words that are not names."""

    tables: CharacterTables
    number_words: np.ndarray
    unit_words: np.ndarray
    common_words: np.ndarray


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts: each token's lowercase hash and the classes of its first two characters.

    ``adjoins`` is true when exactly one character, such as a space or hyphen, separates a token from the previous
    token in the same text.
    """

    values: np.ndarray
    first: np.ndarray
    second: np.ndarray
    adjoins: np.ndarray
    offsets: np.ndarray


class TemplateSequence(NamedTuple):
    """Flattened placeholders and literals for a batch of texts. Each spans the tokens between two ``token_bounds``."""

    values: np.ndarray
    types: np.ndarray
    token_bounds: np.ndarray
    offsets: np.ndarray


def tokenize(texts: pa.Array, tables: CharacterTables) -> Tokens:
    """Split texts into words, numbers (with decimal separators), ideographs and unit signs, discarding the rest."""
    char_classes, code_points, text_bounds = decode(texts, tables)
    groups = char_classes - (char_classes == CAPITAL).view(np.uint8) * (CAPITAL - SMALL)
    between_digits = 1 + np.flatnonzero(
        (char_classes[:-2] == DIGIT) & (char_classes[2:] == DIGIT)
    )
    groups[
        between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
    ] = DIGIT
    boundaries = 1 + np.flatnonzero(
        (groups[1:] != groups[:-1]) | (groups[1:] == IDEOGRAPH)
    )
    is_token = groups[boundaries[:-1]] != BREAK
    starts = boundaries[:-1][is_token]
    stops = boundaries[1:][is_token]
    values = mix64(PrefixHashes(code_points).between(starts, stops))
    offsets = np.searchsorted(starts, text_bounds)
    adjoins = np.zeros(len(starts) + 1, bool)
    adjoins[1:-1] = starts[1:] - stops[:-1] == 1
    adjoins[offsets] = False
    return Tokens(
        values, char_classes[starts], char_classes[starts + 1], adjoins[:-1], offsets
    )


def hash_tokens(words: str, tables: CharacterTables) -> np.ndarray:
    """Return the hash of each token in ``words``."""
    return tokenize(pa.array([words]), tables).values


def classify_tokens(tokens: Tokens, lexicon: Lexicon) -> np.ndarray:
    """Classify each token as ``NUMBER``, ``NAME``, ``UNIT`` or ``LITERAL``."""
    types = np.full(len(tokens.values), LITERAL, np.uint8)
    title_case = np.flatnonzero((tokens.first == CAPITAL) & (tokens.second == SMALL))
    types[title_case[~may_contain(lexicon.common_words, tokens.values[title_case])]] = (
        NAME
    )
    number_indices = np.flatnonzero(
        (tokens.first == DIGIT) | _fast_isin(tokens.values, lexicon.number_words)
    )
    types[number_indices] = NUMBER
    next_indices = number_indices[~np.isin(number_indices + 1, tokens.offsets)] + 1
    types[next_indices[_fast_isin(tokens.values[next_indices], lexicon.unit_words)]] = (
        UNIT
    )
    types[tokens.first == UNIT_SIGN] = UNIT
    return types


def build_template_sequences(
    texts: pa.Array, lexicon: Lexicon
) -> tuple[TemplateSequence, TemplateSequence]:
    """Build token-level and phrase-level sequences. The latter treats "Mary Ann" or "twenty-five" as one placeholder.

    The phrase-level sequence matches values with different token counts. The token-level one is still needed because
    a capitalised word next to a name may not be part of it. Their values are hashed differently, so the two
    sequences never match each other.
    """
    tokens = tokenize(texts, lexicon.tables)
    types = classify_tokens(tokens, lexicon)
    is_mergeable = (types == NAME) | ((types == NUMBER) & (tokens.first != DIGIT))
    is_continuation = tokens.adjoins & is_mergeable & (types == np.roll(types, 1))
    bounds = np.flatnonzero(np.append(~is_continuation, True))
    phrase_hashes = PrefixHashes(tokens.values).between(bounds[:-1], bounds[1:])
    return (
        TemplateSequence(
            tokens.values, types, np.arange(len(types) + 1), tokens.offsets
        ),
        TemplateSequence(
            phrase_hashes,
            types[bounds[:-1]],
            bounds,
            np.searchsorted(bounds, tokens.offsets),
        ),
    )


class WindowHasher:
    """Computes template hashes for sliding windows of tokens."""

    def __init__(self, values: np.ndarray, types: np.ndarray):
        is_literal = types == LITERAL
        self._verbatim = PrefixHashes(values)
        self._template = PrefixHashes(
            np.where(is_literal, values, mix64(np.arange(4))[types])
        )
        self._literals = lengths_to_offsets(is_literal)

    def sliding(self, width: int) -> np.ndarray:
        has_enough_literals = (
            self._literals[width:] - self._literals[:-width] >= _MIN_LITERALS
        )
        return np.where(
            has_enough_literals,
            self._template.sliding(width),
            self._verbatim.sliding(width),
        )


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Probe a Bloom filter whose size is a power of two. Each 32-bit half of a key selects one bit."""

    def is_bit_set(hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes.view(np.int64) & (64 * len(bitmap) - 1)
        return (bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1

    is_match = is_bit_set(keys >> 32)
    is_match[is_match] = is_bit_set(keys[is_match] & _LOW_32_BITS)
    return is_match


def _fast_isin(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    """Compute ``np.isin`` for a small lookup set, prefiltering on the top 16 bits to rule out most values."""
    prefilter = np.zeros(2**16, bool)
    prefilter[lookup_values >> 48] = True
    is_match = prefilter[(values >> 48).view(np.int64)]
    is_match[is_match] = np.isin(values[is_match], lookup_values)
    return is_match
