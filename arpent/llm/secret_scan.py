"""Secret scanning with an Aho-Corasick keyword prefilter, regexes at each hit, and checksums to drop false positives.

Scanning is map-only and requires no shuffle.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from string import ascii_uppercase, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from arpent.llm.columns import PassthroughColumns, require_positive
from arpent.llm.secret_rules import SECRET_RULES, SecretRule
from arpent.llm.tasks import map_slices, share

# Map every hex digit to "0" so that one keyword matches any long hex string, even though it has no fixed prefix.
_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + hexdigits).encode(),
    (ascii_uppercase.lower() + "0" * len(hexdigits)).encode(),
)
_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int, value_end: int, verified: boolean>>"


class Finding(NamedTuple):
    """End-exclusive character offsets of a match and its secret value. `verified` is true if it passed a check."""

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int
    verified: bool


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Add a `secrets` column with a `Finding` for each secret in `text`, sorted by start offset and then rule order.

    Each rule takes its leftmost non-overlapping matches, then drops those that are too short or fail its check.
    Findings of different kinds may overlap, and never include the secret's text. A null or empty text has
    no findings, and duplicate rows get identical findings.
    """
    passthrough = PassthroughColumns(docs, "text")
    broadcast_scanner = share(docs.sparkSession, SecretScanner(rules))

    def scan(texts: pa.Array) -> list[list[Finding]]:
        return [broadcast_scanner.value.scan(text) for text in texts.to_pylist()]

    return passthrough.restore(
        passthrough.rows.withColumn("secrets", map_slices(scan, _FINDINGS_SCHEMA)),
        "secrets",
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret that `scan_secrets` finds in `text` with `mask`, merging overlaps. Nulls are preserved."""
    passthrough = PassthroughColumns(docs, "text")
    broadcast_scanner = share(docs.sparkSession, SecretScanner(rules))

    def redact(texts: pa.Array) -> list[str]:
        return [
            _mask_findings(text, broadcast_scanner.value.scan(text), mask)
            for text in texts.to_pylist()
        ]

    redacted_df = passthrough.rows.withColumn("redacted", map_slices(redact, "string"))
    return passthrough.restore(redacted_df, text="if(text IS NULL, NULL, redacted)")


class SecretScanner:
    """Scans text with compiled rule patterns, using an Aho-Corasick automaton to find candidate offsets."""

    def __init__(self, rules: Sequence[SecretRule]):
        require_positive(rules=len(rules))
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self._automaton = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in set(map(_normalize_for_search, rule.keywords)):
                self._automaton.add_word(
                    keyword,
                    [*self._automaton.get(keyword, []), (len(keyword), rule_index)],
                )
        self._automaton.make_automaton()
        self._longest = max(len(keyword) for rule in rules for keyword in rule.keywords)

    def scan(self, text: str) -> list[Finding]:
        findings = []
        last_match_ends = [0] * len(self._rules)
        for start, rule_index in self._hits(text):
            rule, pattern = self._rules[rule_index]
            if start < last_match_ends[rule_index] or not (
                match := pattern.match(text, start)
            ):
                continue
            last_match_ends[rule_index] = match.end()
            value_group = pattern.groupindex.get("value", 0)
            if len(match[value_group]) >= rule.min_length and (
                not rule.check or rule.check(match[value_group])
            ):
                findings.append(
                    Finding(
                        rule.kind,
                        *match.span(),
                        *match.span(value_group),
                        bool(rule.check),
                    )
                )
        return findings

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield `(start, rule_index)` for each keyword hit in sorted order. Memory use doesn't grow with the hit count.

        The automaton reports hits by end offset, so each is buffered until no longer keyword can start before it.
        """
        pending_hits = []
        for end_index, keyword_entries in self._automaton.iter(
            _normalize_for_search(text)
        ):
            while pending_hits and pending_hits[0][0] <= end_index - self._longest:
                yield heappop(pending_hits)
            for length, rule_index in keyword_entries:
                heappush(pending_hits, (end_index + 1 - length, rule_index))
        yield from sorted(pending_hits)


def _normalize_for_search(text: str) -> str:
    """Normalize text for keyword search. Each character maps to one ASCII character, which preserves offsets."""
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()


def _mask_findings(text: str, findings: Iterable[Finding], mask: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.value_end) for finding in findings
    ):
        if start >= cursor:
            segments += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
