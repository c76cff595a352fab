"""Match a weighted lexicon against text that may contain obfuscated words."""

from __future__ import annotations

import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Mapping

import ahocorasick

STEM_WILDCARD = "*"
# Maps lowercase Cyrillic, Greek and Latin homoglyphs to the ASCII letters they resemble.
HOMOGLYPHS = {
    **dict(zip("авеікмнорстухѕјԁԛԝһ", "abeikmhopctyxsjdqwh")),
    **dict(zip("αβεικνορτυχ", "abeikvoptux")),
    **dict(zip("ıɑɡłøđ", "iaglod")),
}
# Leetspeak digits and symbols. Those that could mean i or l map to 1, which matches either letter.
LEET_SUBSTITUTIONS = str.maketrans("0345789@$!|", "oeastbgas11")
LEET_RUN_PATTERN = re.compile(r"[0-9@$!|][0-9@$!|]*")
MAX_EDGE_LEET_CHARS = 2
# Matches any character except ASCII and common accented letters.
SPECIAL_CHAR_PATTERN = re.compile(r"[^\x00-\x7fß-öù-ÿ]")
COMBINING_ACCENTS = range(0x300, 0x370)
ASCII_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)
SEPARATORS_TO_SPACES = bytes.maketrans(ASCII_SEPARATORS, b" " * len(ASCII_SEPARATORS))
AMBIGUOUS_LETTERS_TO_ONE = bytes.maketrans(b"il", b"11")


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, replacing homoglyphs, stripping invisible characters and decoding leetspeak.

    Accents are preserved because they distinguish words in many languages.
    """
    text = SPECIAL_CHAR_PATTERN.sub(
        _normalize_character, unicodedata.normalize("NFKC", text).lower()
    )
    return (
        LEET_RUN_PATTERN.sub(_decode_leet_run, text)
        .encode()
        .translate(SEPARATORS_TO_SPACES)
        .decode()
        .split()
    )


class LexiconMatcher:
    """Match lexicon terms and exception phrases with a single Aho-Corasick automaton.

    A term is a word or a phrase; a trailing ``*`` makes it a prefix match. Matches contained in an exception phrase
    are ignored, and only the highest-weighted match starting at each word is counted.
    """

    def __init__(
        self, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> None:
        patterns = defaultdict(list)
        for term, weight in (
            *weights.items(),
            *((phrase, None) for phrase in exceptions),
        ):
            if words := normalize_words(term):
                pattern = (
                    f" {' '.join(words)}{'' if term.endswith(STEM_WILDCARD) else ' '}"
                )
                patterns[_fold_ambiguous_letters(pattern)].append((pattern, weight))
        self._automaton = ahocorasick.Automaton()
        for key, candidates in patterns.items():
            self._automaton.add_word(key, candidates)
        self._automaton.make_automaton()

    def weights(self, words: list[str]) -> list[float]:
        """Return the weight of each match in a list of normalized words."""
        if not len(self._automaton):
            return []
        text = f" {' '.join(words)} "
        matches, exception_ends = [], {}
        for end, candidates in self._automaton.iter(_fold_ambiguous_letters(text)):
            for pattern, weight in candidates:
                start = end + 1 - len(pattern)
                matched_text = text[start : end + 1]
                if matched_text != pattern and any(
                    actual not in (expected, "1")
                    for actual, expected in zip(matched_text, pattern)
                ):
                    continue
                if weight is None:
                    exception_ends.update(dict.fromkeys(range(start, end), end))
                else:
                    matches.append((weight, start, end))
        max_weight_by_start = {
            start: weight
            for weight, start, end in sorted(matches)
            if end > exception_ends.get(start, -1)
        }
        return list(max_weight_by_start.values())


def _fold_ambiguous_letters(text: str) -> str:
    return text.encode().translate(AMBIGUOUS_LETTERS_TO_ONE).decode()


def _normalize_character(match: re.Match[str]) -> str:
    character = match[0]
    category = unicodedata.category(character)
    if category == "Cf" or ord(character) in COMBINING_ACCENTS:
        return ""
    return HOMOGLYPHS.get(character, character) if category[0] in "LMN" else " "


def _decode_leet_run(match: re.Match[str]) -> str:
    """Decode a leetspeak run inside a word, or at a word boundary if it is short and not just punctuation."""
    run, text = match[0], match.string
    num_adjacent_letters = (
        text[match.start() - 1 : match.start()].isalpha()
        + text[match.end() : match.end() + 1].isalpha()
    )
    if num_adjacent_letters == 2:
        return run.translate(LEET_SUBSTITUTIONS)
    run = run.replace("!", " ").replace("|", " ")
    return (
        run.translate(LEET_SUBSTITUTIONS)
        if num_adjacent_letters and len(run.strip()) <= MAX_EDGE_LEET_CHARS
        else run
    )
