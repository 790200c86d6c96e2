"""Detect license notices and SPDX tags in documents with a single Aho-Corasick automaton."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from ledgerline.llm.columns import text_bytes, with_struct_fields
from ledgerline.llm.license_expressions import (
    CATEGORY_BY_FAMILY,
    ParsedLicense,
    LicenseCategory,
    evaluate,
)
from ledgerline.llm.words import split_normalized_words

# Confidence scores by match type: license name, license grant wording, well-formed SPDX tag.
NAMED, GRANTED, TAGGED = 0.6, 0.9, 1.0


class LicenseNotice(NamedTuple):
    """A lowercase phrase, the license family it indicates, and the confidence of a match."""

    phrase: str
    label: str
    confidence: float = NAMED


BASE_NOTICES = (
    LicenseNotice("gnu general public license", "gpl"),
    LicenseNotice("apache license", "apache"),
    LicenseNotice("cc by", "cc-by"),
    LicenseNotice("mit license", "mit"),
)
# Additional license names and phrases from the standard notices.
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("gnu affero general public license", "agpl"),
    LicenseNotice("gnu lesser general public license", "lgpl"),
    LicenseNotice("gnu free documentation license", "gfdl"),
    LicenseNotice("mozilla public license", "mpl"),
    LicenseNotice("eclipse public license", "epl"),
    LicenseNotice("boost software license", "bsl"),
    LicenseNotice("open database license", "odbl"),
    LicenseNotice("bsd license", "bsd"),
    LicenseNotice("isc license", "isc"),
    LicenseNotice("cc0", "cc0"),
    LicenseNotice("cc by sa", "cc-by-sa"),
    LicenseNotice("cc by nc", "cc-by-nc"),
    LicenseNotice("cc by nd", "cc-by-nd"),
    LicenseNotice("creative commons attribution", "cc-by"),
    LicenseNotice("creative commons attribution sharealike", "cc-by-sa"),
    LicenseNotice("creative commons attribution noncommercial", "cc-by-nc"),
    LicenseNotice("creative commons attribution noderivatives", "cc-by-nd"),
    LicenseNotice("all rights reserved", "proprietary"),
    LicenseNotice("under the gnu general public license", "gpl", GRANTED),
    LicenseNotice("under the terms of the gnu general public license", "gpl", GRANTED),
    LicenseNotice("under the apache license", "apache", GRANTED),
    LicenseNotice("under the mit license", "mit", GRANTED),
    LicenseNotice("under cc by", "cc-by", GRANTED),
    LicenseNotice("permission is hereby granted free of charge", "mit", GRANTED),
    LicenseNotice("redistribution and use in source and binary forms", "bsd", GRANTED),
    LicenseNotice("released into the public domain", "public-domain", GRANTED),
)

_SPDX_NOTICE = LicenseNotice("spdx license identifier", "unknown")
_SPDX_TAG_PATTERN = re.compile("spdx-license-identifier[ \t]*:")
_MALFORMED_LICENSE = ParsedLicense(LicenseCategory.UNKNOWN, frozenset(["unknown"]))
_FINDINGS_SCHEMA = {
    "n_words": "bigint",
    "notices": "array<struct<word: bigint, phrase: string, label: string>>",
    "expressions": "array<string>",
    "labels": "array<string>",
    "terms": "string",
    "score": "double",
}


def _parse_spdx_tags(text: bytes) -> Iterator[ParsedLicense]:
    """Parse SPDX tag expressions from the raw text, since the automaton only sees words."""
    lowered = text.lower().decode("latin-1")
    for tag in _SPDX_TAG_PATTERN.finditer(lowered):
        try:
            yield evaluate(lowered, tag.end())
        except ValueError:
            yield _MALFORMED_LICENSE


def _join_with_padding(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, so that only whole words can match."""
    return f" {b' '.join(words).decode('latin-1')} "


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        self.automaton = ahocorasick.Automaton()
        for notice in (*notices, _SPDX_NOTICE):
            words = split_normalized_words(notice.phrase.encode())
            self.automaton.add_word(_join_with_padding(words), (len(words), notice))
        self.automaton.make_automaton()

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, LicenseNotice]]:
        padded_text = _join_with_padding(words)
        prev_end = 0
        word_count = 0
        for end, (length, notice) in self.automaton.iter(padded_text):
            word_count += padded_text.count(" ", prev_end, end)
            prev_end = end
            yield word_count - length, notice

    def scan(self, text: bytes) -> dict:
        words = split_normalized_words(text)
        matches = sorted(self._matches(words))
        notices = [(pos, notice) for pos, notice in matches if notice != _SPDX_NOTICE]
        spdx_tags = list(_parse_spdx_tags(text)) if len(notices) < len(matches) else []
        labels = {notice.label for _, notice in notices}
        categories = [tag.terms for tag in spdx_tags] or [
            CATEGORY_BY_FAMILY.get(label, LicenseCategory.UNKNOWN) for label in labels
        ]
        scores = [notice.confidence for _, notice in notices]
        scores += [TAGGED if tag.text else NAMED for tag in spdx_tags]
        return {
            "n_words": len(words),
            "notices": [
                {"word": pos, "phrase": n.phrase, "label": n.label}
                for pos, n in notices
            ],
            "expressions": [tag.text for tag in spdx_tags if tag.text],
            "labels": sorted(labels.union(*(tag.families for tag in spdx_tags))),
            "terms": max(categories).name.lower() if categories else None,
            "score": max(scores, default=0.0),
        }


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Add license detection columns. Each row is scanned independently, with no shuffle.

    Added columns:
    - `n_words`: the word count.
    - `notices`: every phrase match, including overlapping ones.
    - `expressions`: the expressions of well-formed SPDX tags.
    - `labels`: all detected license families.
    - `terms`: the most restrictive category among the tags, or the notices if there are no tags.
    - `score`: the highest match confidence, from 0 to 1.

    A malformed tag has the unknown category. A text with no matches, such as a null or empty one,
    has null `terms` and a `score` of 0.
    """

    @pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _FINDINGS_SCHEMA.items())
    )
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = _LicenseScanner(notices)
        for texts in batches:
            yield pd.DataFrame(
                [scanner.scan(text) for text in texts], columns=list(_FINDINGS_SCHEMA)
            )

    return with_struct_fields(docs, scan(text_bytes()))
