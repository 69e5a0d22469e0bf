"""Homoglyph and leetspeak normalization, so that obfuscated words match their plain spelling."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from string import ascii_uppercase

import pyarrow as pa

from barlake.llm.batches import as_list

# Maps each Latin letter to the digits, symbols and Cyrillic or Greek letters substituted for it. The digit 1 can mean
# either i or l, so both letters normalize to i.
HOMOGLYPHS = {
    "a": "4@АаΑα",
    "b": "8ВвΒβ",
    "c": "Сс",
    "d": "ԁ",
    "e": "3€ЕеΕε",
    "g": "69ɡ",
    "h": "НнһΗ",
    "i": "1lıІіΙιӏ",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "0ОоΟο",
    "p": "РрΡρ",
    "s": "5$Ѕѕ",
    "t": "7ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "2Ζ",
}
# Non-letter homoglyphs. They are treated as letters only in words that also contain a real letter.
LEET_CHARS = "0123456789@$€"
# Maximum number of leet characters interpreted as letters at each end of a word.
MAX_EDGE_CHARS = 8

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TRANSLATION_TABLE = str.maketrans(
    {char: _HOMOGLYPH_TO_LETTER[char] for char in LEET_CHARS}
)
_REPEATED_SYMBOL_PATTERN = re.compile(r"([@$€])\1{2,}")
_REPEATED_EDGE_PATTERN = re.compile(r"([A-Z])\1{2,}")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __init__(self):
        super().__init__(
            {
                ord(glyph): glyph if glyph in LEET_CHARS else letter
                for glyph, letter in _HOMOGLYPH_TO_LETTER.items()
            }
        )

    def __missing__(self, codepoint: int) -> str:
        character = chr(codepoint)
        normalized = unicodedata.normalize("NFKC", character)
        if normalized == character:
            normalized = character.lower()
        if normalized != character:
            self[codepoint] = normalized.translate(self)
        elif unicodedata.category(character) in ("Mn", "Me", "Cf"):
            self[codepoint] = ""
        else:
            self[codepoint] = (
                character
                if character.isalnum() or unicodedata.category(character) == "Mc"
                else " "
            )
        return self[codepoint]


def normalize_texts(texts: pa.Array) -> list[str]:
    """Normalize each text to lowercase words separated by single spaces.

    Removes invisible characters and leftover combining marks, converts full-width and styled letters to plain ones, and
    maps homoglyphs to Latin letters. Numbers and runs of a repeated symbol are not leetspeak and are also removed.
    Accented letters are preserved, since in many languages an accent distinguishes an insult from a harmless word.
    """
    return list(map(plain_reading, normalize_with_ambiguous_edges(texts)))


def normalize_with_ambiguous_edges(texts: pa.Array) -> list[str]:
    """Like :func:`normalize_texts`, but map a word's leading and trailing leet characters to uppercase letters.

    Uppercase marks them as ambiguous: they may be part of the word (``$tupid``) or just adjacent to it (``@stupid``).
    """
    table = _LazyTranslationTable()
    tokenized = (
        unicodedata.normalize("NFC", text).translate(table).split()
        for text in as_list(texts)
    )
    return [
        " ".join(
            filter(None, [w if w.isalpha() else _normalize_leetspeak(w) for w in words])
        )
        for words in tokenized
    ]


def plain_reading(open_edged: str) -> str:
    return (
        open_edged
        if open_edged.islower()
        else _REPEATED_EDGE_PATTERN.sub("", open_edged).lower()
    )


def iter_word_variants(word: str) -> Iterator[str]:
    """Yield lowercase variants of a word, progressively trimming its ambiguous leading and trailing characters."""
    core_start = len(word) - len(word.lstrip(ascii_uppercase))
    core_end = len(word.rstrip(ascii_uppercase))
    for start in range(max(0, core_start - MAX_EDGE_CHARS), core_start + 1):
        for end in range(min(len(word), core_end + MAX_EDGE_CHARS), core_end - 1, -1):
            yield word[start:end].lower()


def _normalize_leetspeak(word: str) -> str:
    if not (core := word.strip(LEET_CHARS)):
        return ""
    prefix, _, suffix = (
        part.translate(_LEET_TRANSLATION_TABLE).upper() for part in word.partition(core)
    )
    return (
        prefix
        + " ".join(_REPEATED_SYMBOL_PATTERN.sub(" ", core).split()).translate(
            _LEET_TRANSLATION_TABLE
        )
        + suffix
    )
