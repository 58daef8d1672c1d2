"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return; a word is a run of any other characters.
WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace NULL with the empty string."""
    return F.coalesce(text, F.lit(""))


def replace_characters(text: Column, characters: str, by: str = "") -> Column:
    """Replace or delete all ``characters``. Unlike a regular expression, this avoids UTF-8 decoding."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def extract_words(text: Column | str) -> Column:
    """Split text into an array of words. NULL returns an empty array."""
    return F.array_remove(
        F.split(replace_characters(null_to_empty(text), WHITESPACE[1:], " "), " "), ""
    )


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
