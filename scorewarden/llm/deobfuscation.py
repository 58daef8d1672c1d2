"""Transducers that deobfuscate identifiers while tracking character offsets into the original text.

Each transducer rewrites the matches of its pattern and records the edits as an alignment. A span of
the final text is mapped back to the original by applying the cascade's alignments in reverse.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

# Cyrillic letters, Greek letters and punctuation that look like ASCII but have no ASCII decomposition.
HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈаеорсухѕіјԁһԛԝ", "ABEKMHOPCTYXSIJaeopcyxsijdhqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "ABEZHIKMNOPTYXaikvopu")),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("·。｡", "."),
}

# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# English only: 10 to 19, the tens from 20, and other words used when dictating a number.
TEEN_NAMES = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS_NAMES = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_DIGITS_BY_NAME |= {
    name: str(number) for number, name in enumerate(TEEN_NAMES, start=10)
}
_DIGITS_BY_NAME |= {
    name: str(10 * tens) for tens, name in enumerate(TENS_NAMES, start=2)
}
_DIGITS_BY_NAME |= {"hundred": "00", "oh": "0", "plus": "+"}


class Edit(NamedTuple):
    """A replacement of input span ``[source_start, source_end)`` with output span ``[start, end)``."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites every match of ``pattern``. The optional ``cue`` is a cheap prefilter: text without it is skipped."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]
    cue: re.Pattern | None = None

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that align it with the input."""
        if self.cue and not self.cue.search(text):
            return text, []
        parts = []
        edits = []
        source_offset = 0
        output_offset = 0
        for match in self.pattern.finditer(text):
            if (replacement := self.rewrite(match)) != match[0]:
                start = output_offset + match.start() - source_offset
                parts += [text[source_offset : match.start()], replacement]
                source_offset = match.end()
                output_offset = start + len(replacement)
                edits.append(Edit(start, output_offset, *match.span()))
        return "".join([*parts, text[source_offset:]]), edits


class NormalisedText(NamedTuple):
    """Deobfuscated text and the alignments of the transducers that changed it."""

    text: str
    alignments: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` back to its span in the original text."""
        for edits in reversed(self.alignments):
            start = _find_source_span(edits, start)[0]
            end = _find_source_span(edits, end - 1)[1]
        return start, end


def deobfuscate(text: str) -> NormalisedText:
    """Normalise homoglyphs, number words, spaced-out letters, and then obfuscated "." and "@"."""
    alignments = []
    for transducer in CASCADE:
        text, edits = transducer.apply(text)
        if edits:
            alignments.append(edits)
    return NormalisedText(text, alignments)


def _find_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    index = bisect_right(edits, position, key=attrgetter("start"))
    if index:
        edit = edits[index - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _normalise_character(match: re.Match) -> str:
    """Convert homoglyphs and Unicode digits to ASCII, and drop format characters and combining marks."""
    character = match[0]
    if unicodedata.category(character) in ("Cf", "Mn", "Me"):
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalised = HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalised if normalised.isascii() else character


def _number_words_to_digits(match: re.Match) -> str:
    """Convert consecutive number words to digits, merging tens with a following 1 to 9 ("twenty one" is "21")."""
    names = re.findall(r"\w+", match[0].lower())
    digits = [_DIGITS_BY_NAME.get(name, name) for name in names]
    merge_flags = (
        name in TENS_NAMES and len(following) == 1 and following > "0"
        for name, following in zip(names, [*digits[1:], ""])
    )
    return "".join(
        number[0] if should_merge else number
        for number, should_merge in zip(digits, merge_flags)
    )


def _obfuscated_symbol_pattern(word: str, symbol: str) -> str:
    """Build a regex for forms like ``[at]``, ``(at)``, ``{@}``, ``<at>`` and ``_at_``, with surrounding spaces."""
    return rf" ?(?:[\[({{<] ?(?:{word}|{symbol}) ?[\])}}>]|_{word}_) ?"


def _word_alternation_pattern(words: Iterable[str]) -> str:
    """Build a case-insensitive regex for any of ``words``, branching on the first letter to fail fast."""
    groups = groupby(sorted(words), itemgetter(0))
    branches = (
        f"[{first}{first.upper()}](?i:{'|'.join(word[1:] for word in group)})"
        for first, group in groups
    )
    return rf"(?:{'|'.join(branches)})\b"


_DIGIT_PATTERN = _word_alternation_pattern(_DIGITS_BY_NAME)
_DOT_PATTERN = rf"(?:{_obfuscated_symbol_pattern('dot', '[.]')}| dot )"
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}+"
# A bare "at" is a common word, so it only matches before a domain whose last dot is also obfuscated.
_AT_PATTERN = rf"{_obfuscated_symbol_pattern('at', '@')}| @ | at (?=(?:{_DOMAIN_LABEL_PATTERN}(?:\.|{_DOT_PATTERN})){{0,8}}{_DOMAIN_LABEL_PATTERN}{_DOT_PATTERN}[a-z]{{2,24}}\b)"

CASCADE = (
    # Everything but ASCII and the accented letters of Latin-1.
    Transducer(re.compile(r"[^\x00-\x7f\xc0-\xff]"), _normalise_character),
    Transducer(
        re.compile(
            rf"\b{_DIGIT_PATTERN}(?:[ -]{_DIGIT_PATTERN})*+(?:(?<=(?i:plus)) )?"
        ),
        _number_words_to_digits,
    ),
    # Six or more single characters separated by spaces.
    Transducer(
        re.compile(r"(?<![\w@.+-])[\w+](?: [\w@.+-](?!\w)){5,}+"),
        lambda match: match[0].replace(" ", ""),
        cue=re.compile(r" [@.] |\+ [0-9]"),
    ),
    Transducer(
        re.compile(
            rf"(?<=[a-z0-9])(?:(?P<at>{_AT_PATTERN})|{_DOT_PATTERN})(?=[a-z0-9])",
            re.IGNORECASE,
        ),
        lambda match: "@" if match["at"] else ".",
        cue=re.compile(r"[\[({<_@]|[dD][oO][tT] "),
    ),
)
