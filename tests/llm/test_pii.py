"""Test plain PII spans against reference regexes, and obfuscated spans against known offsets. All PII is synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewarden.llm.deobfuscation import deobfuscate
from scorewarden.llm.pii import find_spans, detect_pii, redact_text, redact_pii
from tests.llm.support import sort_rows, make_edge_case_rows, table

TEXT_FRAGMENTS = [
    *"a@.+- ()1",
    "255",
    "256",
    "007",
    "ex.org",
    "1.2.3",
    "4111111111111111",
    "5550100",
    "é",
    " dot ",
    "one",
    "​",
]


def is_luhn_valid(digits):
    return (
        sum(
            int(x) if i % 2 == 0 else sum(map(int, str(2 * int(x))))
            for i, x in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda x, _: True,
        ),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda x, _: max(map(int, x.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return {
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    }


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_reference_and_all_spans_are_in_bounds(text):
    spans = find_spans(text)
    assert {span[:3] for span in spans if not span.disguised} == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example (dot) com"),
        ("email", "jo DOT doe AT example DOT co DOT uk"),
        ("email", "jо＠exаmple．com"),
        ("email", "jo​@exam­ple.com"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "one nine two dot zero dot 2 dot one"),
        ("card", "４１１１ ١١١١ 1111 one one one eins"),
        ("phone", "plus one two oh two five five five zero one four three"),
        ("email", "j o @ e x a m p l e . c o m"),
        ("phone", "plus forty-four twenty seventy-nine forty six zero nine thirteen"),
    ],
)
def test_obfuscated_pii_maps_to_exact_source_offsets(kind, disguise):
    prefix = "ﬁrst 😀​ seven words: "
    suffix = "; that is all"
    assert find_spans(prefix + disguise + suffix) == [
        (kind, len(prefix), len(prefix + disguise), True)
    ]
    assert (
        redact_text(prefix + disguise + suffix) == f"{prefix}[{kind.upper()}]{suffix}"
    )


IDENTIFIERS = {
    "email": "jo.doe@example.org",
    "ip": "192.0.2.15",
    "card": "4111111111111111",
    "phone": "+12025550143",
}


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(sorted(IDENTIFIERS)), max_size=4),
    st.randoms(use_true_random=False),
)
def test_detects_pii_with_per_character_obfuscation_at_expected_offsets(kinds, rng):
    def obfuscate(character, has_next):
        substitutions = {
            ".": [" [dot] ", "(.)", " DOT "],
            "@": [" (at) ", "{@}", "_at_"],
            "a": ["а", "α"],
            "o": ["о"],
        }
        variants = [
            character,
            chr(ord(character) + 0xFEE0),
            *substitutions.get(character, []),
        ]
        return rng.choice(variants) + rng.choice(["", "\u200b"]) * has_next

    text, expected_spans = "", []
    for kind in kinds:
        plain = IDENTIFIERS[kind]
        obfuscated = "".join(
            obfuscate(x, i < len(plain) - 1) for i, x in enumerate(plain)
        )
        text += rng.choice([", ﬁne, twelve words: ", "😀\u00ad; ", ", "])
        expected_spans.append((kind, len(text), len(text := text + obfuscated)))
    assert set(expected_spans) <= {span[:3] for span in find_spans(text + "; end")}


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "meet at one, or two",
        "a dot in version 1.2.3",
        "Привет, мир",
        "x + 1 . twenty-one",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_spans(text) == []


def test_deobfuscation_tracks_source_offsets_through_all_stages():
    normalised = deobfuscate("ａ​[at]two")
    assert normalised.text == "a@2"
    assert [normalised.source_span(i, i + 1) for i in range(3)] == [
        (0, 1),
        (2, 6),
        (6, 9),
    ]


def test_long_repetitive_input_is_scanned_in_linear_time():
    start = time.process_time()
    for fragment in ("a", "1", "1.", "one ", "a at b.", "+1 "):
        find_spans(fragment * 50_000 + " @ .1 dot ")
    assert time.process_time() - start < 20


def test_column_expressions_leave_edge_case_rows_unchanged(spark):
    docs = table(spark, [(1, "call +1 202 555 0143"), *make_edge_case_rows()])
    actual = docs.select(
        "doc_id", redact_pii("text"), detect_pii("text")["kind"]
    ).collect()
    assert sort_rows(actual) == sort_rows(
        [(1, "call [PHONE]", ["phone"]), *((*row, []) for row in make_edge_case_rows())]
    )
    assert (
        table(spark, []).select(redact_pii("text"), detect_pii("text")).collect() == []
    )
