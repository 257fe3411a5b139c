import random
import re

import pytest

from arpent.errors import InvalidOptionError
from arpent.llm import queries
from arpent.llm.license_signatures import SIGNATURES, Signature
from arpent.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PLAIN_WORD,
    make_corpus,
    collect_sorted_by_id,
    random_texts,
    ascii_lower,
    write_documents,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "See the GNU Lesser General Public License for details.": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the"
    " License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1-or-later"],
    "SPDX-License-Identifier: BSD-3-Clause-Clear": ["bsd-3-clause-clear"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa-3.0"],
    "a Creative Commons Attribution-ShareAlike licence": ["cc-by-sa"],
    "Creative Commons Namensnennung - Nicht kommerziell - Keine Bearbeitungen 4.0": [
        "cc-by-nc-nd-4.0"
    ],
    "Dual: GPLv2 or MPL 1.1. Tous droits réservés.": [
        "all-rights-reserved",
        "gpl-2.0",
        "mpl-1.1",
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": [
        "mit"
    ],
    "Er kam mit dem Zug. The general public needs a license to fly an Apache.": [],
}


def test_notices_get_most_specific_label(spark):
    actual = collect_sorted_by_id(scan_licenses(make_corpus(spark, list(NOTICES))))
    assert {row.text: row.licenses for row in actual} == NOTICES
    assert all((0 < row.score <= 1) == bool(row.licenses) for row in actual)


def test_keyword_prefilter_preserves_all_matches(spark):
    text = " and ".join(NOTICES)
    words = PLAIN_WORD.findall(ascii_lower(text))
    patterns = [
        re.compile(f"(?<![^ ])(?:{signature.pattern})(?![^ ])")
        for signature in SIGNATURES
    ]
    expected = set()
    for i in range(len(words)):
        marked = " ".join([*words[:i], "@" + words[i], *words[i + 1 :]])
        for priority, pattern in enumerate(patterns):
            if match := pattern.search(marked):
                expected.add(
                    (
                        priority,
                        marked.count(" ", 0, match.start()),
                        marked.count(" ", 0, match.end()) + 1,
                    )
                )
    (row,) = scan_licenses(make_corpus(spark, [text])).collect()
    assert sorted((d.priority, d.start, d.end) for d in row.detections) == sorted(
        expected
    )
    assert len(set(SIGNATURES)) == len(SIGNATURES) > 300


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate random text matching a signature pattern, with each gap filled to its maximum length."""
    text = re.sub(
        r"\(\?: \[\^ \]\+\)\{0,(\d+)\}\??",
        lambda gap: " filler" * int(gap[1]),
        f"(?:{pattern})",
    )
    text = re.sub(
        r"\[([^]]+)\]",
        lambda char_class: rng.choice(char_class[1]),
        text.replace("[^ ]+", "filler"),
    )
    text = re.sub(
        r"([\w ])\?", lambda optional_char: rng.choice([optional_char[1], ""]), text
    )
    while group := re.search(r"\(\?:([^()]*)\)(\??)", text):
        text = (
            text[: group.start()]
            + rng.choice(group[1].split("|") + [""] * len(group[2]))
            + text[group.end() :]
        )
    return text


def test_every_signature_fully_matches_its_generated_texts(spark):
    rng = random.Random(0)
    cases = sorted(
        {
            (i, generate_matching_text(sig.pattern, rng))
            for i, sig in enumerate(SIGNATURES)
            for _ in range(40)
        }
    )
    assert [text for _, text in cases if text.count("@") != 1] == []
    actual = collect_sorted_by_id(
        scan_licenses(
            make_corpus(
                spark, [f"Notice: {text.replace('@', '')}." for _, text in cases]
            )
        )
    )
    unmatched_texts = [
        text
        for (priority, text), row in zip(cases, actual, strict=True)
        if (priority, 1, row.n_words)
        not in [(d.priority, d.start, d.end) for d in row.detections]
    ]
    assert unmatched_texts == []
    assert {label for row in actual for label in row.licenses} == {
        signature.label for signature in SIGNATURES
    }


def test_overlaps_are_resolved_by_containment_then_priority(spark):
    patterns = {
        "inner": "@b c",
        "left": "a @b c d",
        "twin": "@a b c d",
        "right": "@d e",
        "apart": "@f",
    }
    signatures = [Signature(label, pattern, 0.5) for label, pattern in patterns.items()]
    actual = collect_sorted_by_id(
        scan_licenses(make_corpus(spark, ["a b c d e f", "b c d e"]), signatures)
    )
    assert [row.licenses for row in actual] == [["apart", "left"], ["inner", "right"]]


def test_signature_requires_whole_word_keyword():
    for pattern in ("no keyword", "@licen[cs]e"):
        with pytest.raises(InvalidOptionError):
            Signature("x", pattern, 1).keywords()


def test_plain_license_names_are_counted_at_any_position(spark, data):
    tokens = [
        "MIT",
        "apache",
        "License,",
        "license",
        "general-public",
        "lesser",
        "\n",
        "émit",
        "“mit",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 100_000 + "MIT license " * 1_000,
        *random_texts(tokens, 200, 25),
    ]
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    actual = collect_sorted_by_id(
        queries.document_licenses(spark, write_documents(spark, data, texts))
    )
    for text, row in zip(texts, actual, strict=True):
        words = PLAIN_WORD.findall(ascii_lower(text))
        label_by_start = {
            start: label
            for start in range(len(words))
            for label, phrase in phrases.items()
            if words[start : start + len(phrase)] == phrase
        }
        start_bounds = min(label_by_start, default=None), max(
            label_by_start, default=None
        )
        assert row[1:6] == (
            len(words),
            len(label_by_start),
            *start_bounds,
            ",".join(sorted(set(label_by_start.values()))),
        )
        assert set(label_by_start.values()) <= set(row.labels.split(","))
    assert (actual[0].labels, actual[0].score) == ("", 0)
