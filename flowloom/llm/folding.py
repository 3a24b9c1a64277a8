"""Normalize homoglyphs and leetspeak so that obfuscated words can be matched against a word list."""

from __future__ import annotations

import re
import unicodedata

import regex

from flowloom.llm.texts import WORD_BYTES, normalize_whitespace

# Maps each Latin letter to its uppercase and lowercase Cyrillic, Greek and phonetic homoglyphs.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒь",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙıӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_TO_LATIN = str.maketrans(
    {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
)

# Maps leetspeak digits to letters. "1" can mean "i" or "l", so both letters normalize to "i".
_DIGITS_AS_LETTERS = WORD_BYTES.translate(bytes.maketrans(b"0134578l", b"oieastbi"))
_SYMBOLS_AS_LETTERS = bytes.maketrans(b"@$!", b"asi")

_NON_LATIN_CHARS = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_INVISIBLE = regex.compile(r"\p{Cf}+")
_NON_ASCII_SEPARATORS = regex.compile(r"[^\x00-\x7f\p{L}\p{M}\p{N}]+")
_SYMBOLS_IN_WORD = re.compile(
    rb"[@$!](?:(?<=[\w\x80-\xff].)|(?<=\$)(?<![@$!].))[@$!]?(?=[\w\x80-\xff])"
)
_NUMBER = re.compile(rb" [0-9]+(?= )")
_NON_LEETSPEAK_BYTES = bytes(set(range(256)) - set(b"0123456789@$!"))


def normalize_text(data: bytes) -> str:
    """Return the normalized words of a text, separated by single spaces, with a leading and trailing space.

    Normalizes case, width and homoglyphs, and strips invisible characters. Digits map to letters
    unless the whole word is numeric. ``@$!`` map to letters only inside a word, and ``$`` also at the
    start. Accents are preserved because in many languages they are all that distinguishes a harmless
    word from profanity.
    """
    if not data.isascii() and _NON_LATIN_CHARS.search(
        text := data.decode(errors="replace")
    ):
        text = unicodedata.normalize("NFKC", _INVISIBLE.sub("", text)).translate(
            _TO_LATIN
        )
        data = _NON_ASCII_SEPARATORS.sub(
            " ", text.lower().translate(_TO_LATIN)
        ).encode()
    if data.translate(None, _NON_LEETSPEAK_BYTES):
        data = _SYMBOLS_IN_WORD.sub(
            lambda match: match[0].translate(_SYMBOLS_AS_LETTERS), data
        )
        data = _NUMBER.sub(b" 2", b" %b " % data.translate(WORD_BYTES))
    return normalize_whitespace(data.translate(_DIGITS_AS_LETTERS)).lower()
