"""Normalise obfuscated contact details while keeping an offset mapping back to the source text.

Text passes through a chain of transducers: homoglyph replacement, then rewrite rules for escaped and invisible
characters, letters used as digits, spelled-out digits, spaced-out email addresses and obfuscated symbols. Each rule
records only the spans it changed. A span of the result is mapped back through all of these edits to the source
characters that produced it.
"""

from __future__ import annotations

import html
import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import ahocorasick

# Cyrillic and Greek homoglyphs, paired with their Latin equivalents.
CYRILLIC_HOMOGLYPHS = ("асԁеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУ", "acdehijopqswxyABCEHIJKMOPSTXY")
GREEK_HOMOGLYPHS = ("αικορυνΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "aikopuvABEHIKMNOPTXYZ")

# Punctuation that NFKC normalisation does not map to ASCII: ideographic full stops and the minus sign.
PUNCTUATION_HOMOGLYPHS = ("。｡−", "..-")

# The soft hyphen, zero-width spaces and joiners, direction marks, the word joiner and the byte-order mark.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
REPEAT_WORDS = {"double": 2, "triple": 3}

# Letters used in place of digits within a number, paired with those digits.
DIGIT_HOMOGLYPHS = ("OoIl", "0011")


class LanguageLexicon(NamedTuple):
    """A language's words for the digits 0 to 9, the at sign and the dot."""

    digits: str
    at: str
    dot: str


OTHER_LANGUAGES = (
    LanguageLexicon(
        "null eins zwei drei vier fünf sechs sieben acht neun", "klammeraffe", "punkt"
    ),
    LanguageLexicon(
        "zéro un deux trois quatre cinq six sept huit neuf", "arobase", "point"
    ),
    LanguageLexicon(
        "cero uno dos tres cuatro cinco seis siete ocho nueve", "arroba", "punto"
    ),
)


def _normalise_char(character: str) -> str:
    if unicodedata.category(character) == "Pd":
        return "-"
    return str(unicodedata.digit(character, unicodedata.normalize("NFKC", character)))


def _build_homoglyph_table() -> str:
    """Map each code point in the first two Unicode planes to its single-character ASCII equivalent, or else to itself."""
    overrides = {}
    for homoglyphs, ascii_chars in (
        CYRILLIC_HOMOGLYPHS,
        GREEK_HOMOGLYPHS,
        PUNCTUATION_HOMOGLYPHS,
    ):
        overrides |= dict(zip(homoglyphs, ascii_chars, strict=True))
    mappings = (
        (char, overrides.get(char) or _normalise_char(char))
        for char in map(chr, range(0x20000))
    )
    return "".join(
        normalised if len(normalised) == 1 and normalised.isascii() else char
        for char, normalised in mappings
    )


_HOMOGLYPHS = _build_homoglyph_table()

# ASCII and accented Latin-1 letters map to themselves, so they never need to start a match.
_HOMOGLYPH_CANDIDATE_PATTERN = re.compile("[^\x00-\x7fÀ-ÿ][^\x00-\x7f]*+")


class Edit(NamedTuple):
    """A span of a rule's output, and the span of its input that it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


def _get_source_span(edits: Sequence[Edit], position: int) -> tuple[int, int]:
    """Return the span of a rule's input that produced the output character at ``position``."""
    edit_index = bisect_right(edits, position, key=lambda edit: edit.start) - 1
    edit = edits[edit_index] if edit_index >= 0 else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    return (
        position - edit.end + edit.source_end,
        position - edit.end + edit.source_end + 1,
    )


class RewriteRule(NamedTuple):
    """A regex substitution. Every match contains one of the lower-case ``cues``, which serve as a cheap prefilter."""

    cues: Sequence[str]
    pattern: re.Pattern
    replacement: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def replace_and_record(match: re.Match) -> str:
            replacement = self.replacement(match)
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_record, text), edits


def _words_to_digits(match: re.Match) -> str:
    tokens = re.findall(
        rf"(?:({_REPEAT}) )?(\w+)", match[0].lower().replace("oh", "zero")
    )
    return "".join(
        str(DIGIT_WORDS.index(word)) * REPEAT_WORDS.get(repeat_word, 1)
        for repeat_word, word in tokens
    )


def _make_symbol_rule(symbol: str, cues: Sequence[str], *patterns: str) -> RewriteRule:
    return RewriteRule(cues, re.compile("|".join(patterns), re.ASCII), lambda _: symbol)


def _concat_product(*choices: Sequence[str]) -> list[str]:
    return list(map("".join, product(*choices)))


def _make_symbol_cues(*words: str) -> list[str]:
    """Build cues for each word preceded by an opening bracket or surrounded by identical separators."""
    return [
        *_concat_product("[({<", ("", " "), words),
        *(f"{sep}{word}{sep}" for sep in " _-" for word in words),
    ]


def _bracketed_pattern(word: str) -> str:
    return rf" {{0,2}}[\[({{<] ?(?i:{word}) ?[\])}}>] {{0,2}}"


_REPEAT = "|".join(REPEAT_WORDS)
_DIGIT = "|".join(DIGIT_WORDS)
_SPELLED_NUMBER_PATTERN = rf"\b(?:(?:{_REPEAT}) )?(?:{_DIGIT})(?:(?:, |[ -])(?:(?:{_REPEAT}) )?(?:{_DIGIT}|oh)\b)*+\b"
_SPELLED_DOT_PATTERN = "|".join(
    [_bracketed_pattern(r"dot|\."), r"(?<=\w)(?i: dot |_dot_|-dot-)(?=\w)"]
)
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]{1,63}+"
_PLUS_CUES = [*_concat_product(("plus", "plus "), string.digits), "[plus", "(plus"]
_ESCAPE_PATTERN = r"&(?:#\d{1,7}|#[xX][\da-fA-F]{1,6}|commat|period|plus|hyphen|nbsp|shy);|%[2-7][\da-fA-F]"
_HOMOGLYPH_NUMBER_PATTERN = r"\b(?=[{0}]*+\d)(?=\d*+[{0}])[\d{0}]++\b(?!@)".format(
    DIGIT_HOMOGLYPHS[0]
)
_DIGIT_LETTERS = DIGIT_HOMOGLYPHS[0].lower()
_SPACED_EMAIL_PATTERN = r"\b\w (?:[\w.+-] ){1,63}+@(?: (?:[.-] )?\w\b){3,}+"
_HOMOGLYPH_NUMBER_CUES = _concat_product(
    string.digits, _DIGIT_LETTERS
) + _concat_product(_DIGIT_LETTERS, string.digits)
_LETTER_TO_DIGIT_TABLE = str.maketrans(*DIGIT_HOMOGLYPHS)


def _unescape(match: re.Match) -> str:
    decoded = (
        chr(int(match[0][1:], 16))
        if match[0].startswith("%")
        else html.unescape(match[0])
    )
    return decoded.translate(_HOMOGLYPHS)


def _build_language_rules(lexicon: LanguageLexicon) -> Iterator[RewriteRule]:
    """Yield the rewrite rules for a language's spelled-out digits and symbols.

    Many of these are also common words, so digits are rewritten only in a sequence, and dots only in such a sequence
    or in an email address.
    """
    digit_words = lexicon.digits.split()
    at_word = lexicon.at
    dot_word = lexicon.dot
    word_to_symbol = {word: str(value) for value, word in enumerate(digit_words)} | {
        dot_word: "."
    }
    digit_pattern = "|".join(
        [*digit_words, *(word.upper() for word in digit_words if not word.isascii())]
    )
    number_pattern = re.compile(
        rf"\b(?:{digit_pattern})(?:(?: {dot_word} |, |[ -])(?:{digit_pattern})\b)++",
        re.IGNORECASE | re.ASCII,
    )
    number_cues = _concat_product(
        digit_words, (f" {dot_word} ", ", ", " ", "-"), digit_words
    )
    yield RewriteRule(
        number_cues,
        number_pattern,
        lambda match: "".join(
            word_to_symbol[word] for word in re.findall(r"\w+", match[0].lower())
        ),
    )

    at_pattern, dot_pattern = (
        f"(?:{_bracketed_pattern(word)}| (?i:{word}) )" for word in (at_word, dot_word)
    )
    yield _make_symbol_rule(
        ".",
        (at_word,),
        rf"(?<=\w){dot_pattern}(?=(?:{_DOMAIN_LABEL_PATTERN}{dot_pattern}){{0,8}}{_DOMAIN_LABEL_PATTERN}{at_pattern})",
    )
    domain_pattern = re.compile(
        rf"(?<=\w){at_pattern}({_DOMAIN_LABEL_PATTERN}(?:(?:{dot_pattern}|\.){_DOMAIN_LABEL_PATTERN})++)",
        re.ASCII,
    )
    yield RewriteRule(
        (at_word,),
        domain_pattern,
        lambda match: "@" + re.sub(dot_pattern, ".", match[1]),
    )


RULES = (
    RewriteRule("&%", re.compile(_ESCAPE_PATTERN, re.ASCII), _unescape),
    _make_symbol_rule("", INVISIBLE_CHARS, f"[{INVISIBLE_CHARS}]+"),
    RewriteRule(
        _HOMOGLYPH_NUMBER_CUES,
        re.compile(_HOMOGLYPH_NUMBER_PATTERN, re.ASCII),
        lambda match: match[0].translate(_LETTER_TO_DIGIT_TABLE),
    ),
    RewriteRule(
        (" @ ",),
        re.compile(_SPACED_EMAIL_PATTERN, re.ASCII),
        lambda match: match[0].replace(" ", ""),
    ),
    *(rule for language in OTHER_LANGUAGES for rule in _build_language_rules(language)),
    RewriteRule(
        DIGIT_WORDS,
        re.compile(_SPELLED_NUMBER_PATTERN, re.IGNORECASE | re.ASCII),
        _words_to_digits,
    ),
    # A bare "at" is usually an ordinary word, so rewrite it only in upper case or before a domain with an obfuscated dot.
    _make_symbol_rule(
        "@",
        _make_symbol_cues("at", "@"),
        _bracketed_pattern("at|@"),
        rf"(?<=\w)(?: @ | AT |(?i:_at_|-at-))(?={_DOMAIN_LABEL_PATTERN}(?:\.\w|{_SPELLED_DOT_PATTERN}))",
        rf"(?<=\w) at (?=(?:{_DOMAIN_LABEL_PATTERN}\.){{0,8}}{_DOMAIN_LABEL_PATTERN}(?:{_SPELLED_DOT_PATTERN}))",
    ),
    _make_symbol_rule(".", _make_symbol_cues("dot", "."), _SPELLED_DOT_PATTERN),
    _make_symbol_rule("-", ("dash", "hyphen"), r"(?<=\d) (?i:dash|hyphen) (?=\d)"),
    _make_symbol_rule(
        "+", _PLUS_CUES, r"(?:\b(?i:plus) ?|[\[(](?i:plus)[\])] ?)(?=\d)"
    ),
)


def _build_cue_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for rule_index, rule in enumerate(RULES):
        for cue in rule.cues:
            automaton.add_word(cue, {rule_index, *automaton.get(cue, ())})
    automaton.make_automaton()
    return automaton


_CUE_AUTOMATON = _build_cue_automaton()


def _find_candidate_rules(text: str) -> set[int]:
    """Return the indices of the rules that could match, using a single Aho-Corasick scan for all cues."""
    return {
        rule_index
        for _, rule_indices in _CUE_AUTOMATON.iter(text.lower())
        for rule_index in rule_indices
    }


class NormalisedText(NamedTuple):
    """Deobfuscated text and the edits made by each rule that changed it, in the order applied."""

    text: str
    history: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text back to code point offsets in the source."""
        for edits in reversed(self.history):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def normalise(source: str) -> NormalisedText:
    """Apply all transducers in linear time. Homoglyphs are replaced one-to-one, so they do not shift offsets."""
    text = (
        source
        if source.isascii()
        else _HOMOGLYPH_CANDIDATE_PATTERN.sub(
            lambda match: match[0].translate(_HOMOGLYPHS), source
        )
    )
    candidate_rules = _find_candidate_rules(text)
    history = []
    for rule_index, rule in enumerate(RULES):
        if rule_index in candidate_rules:
            text, edits = rule.apply(text)
            if edits:
                history.append(edits)
                candidate_rules = _find_candidate_rules(text)
    return NormalisedText(text, history)
