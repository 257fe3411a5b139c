"""License detection with prioritized signature rules, using built-in Spark functions and no shuffle.

A single pass over each text finds the keywords. Only the signatures for a matched keyword are evaluated, and only
on the surrounding words, so the cost per word doesn't grow with the number of signatures.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from arpent.functions.text import literal
from arpent.llm.columns import (
    TEXT,
    PassthroughColumns,
    bind,
    split_normalized_words,
    require_positive,
    struct_sql,
    with_column_once,
)
from arpent.llm.license_signatures import MAX_KEYWORD_DISTANCE, SIGNATURES, Signature

_RULES_SCHEMA = "map<string, array<struct<priority: int, label: string, confidence: double, pattern: string>>>"
_DETECTION_FIELDS = ("label", "priority", "confidence", "start", "end")


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Detect licenses named or quoted in each `text`, ignoring ASCII case, spacing and ASCII punctuation.

    Adds `n_words` and `detections`. Each detection has a `label`, its signature's `priority` (index in `signatures`)
    and `confidence`, zero-based `start` and exclusive `end` word offsets, and a `suppressed` flag. Detections
    contained in a longer one are suppressed first. Among the rest, any that overlaps one from an earlier signature
    is also suppressed. `licenses` holds the sorted, distinct labels of the unsuppressed detections, and `score`
    their highest confidence.

    Null or empty text yields no words, no licenses and a score of 0. Duplicate rows get identical results.
    """
    require_positive(signatures=len(signatures))
    is_contained = "rival.start <= it.start AND it.end <= rival.end AND rival.end - rival.start > it.end - it.start"
    overlaps = "rival.start < it.end AND it.start < rival.end"
    overlaps_higher_priority = (
        f"NOT rival.suppressed AND rival.priority < it.priority AND {overlaps}"
    )
    result = struct_sql(
        n_words="bigint(size(words))",
        detections="detections",
        licenses="sort_array(array_distinct(filter(detections, it -> NOT it.suppressed).label))",
        score="coalesce(array_max(filter(detections, it -> NOT it.suppressed).confidence), 0d)",
    )
    scan_sql = bind(
        result,
        words=split_normalized_words(TEXT),
        matched=_detections_by_keyword(signatures),
        longest=_suppress_overlaps("matched", is_contained),
        detections=f"flatten({_suppress_overlaps('longest', overlaps_higher_priority)})",
    )
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore_fields(
        with_column_once(passthrough.rows, "found", scan_sql), "found"
    )


def _detections_by_keyword(signatures: Sequence[Signature]) -> str:
    """Build SQL that returns an array of detections for each keyword occurrence in `words` that has a match."""
    rules_by_keyword = defaultdict(list)
    for priority, signature in enumerate(signatures):
        rule = signature._asdict() | {
            "priority": priority,
            "pattern": f"(?<![^ ])(?:{signature.pattern})(?![^ ])",
        }
        for keyword in signature.keywords():
            rules_by_keyword[keyword].append(rule)

    is_keyword = f"word IN ({', '.join(map(literal, rules_by_keyword))})"
    keyword_positions = (
        f"array_compact(transform(words, (word, i) -> if({is_keyword}, i, NULL)))"
    )
    context = f"array_join(transform({_neighbor_indices('words', 'place', MAX_KEYWORD_DISTANCE)}, i -> if(i = place, '@', '') || words[i]), ' ')"
    detection = struct_sql(
        **{name: f"rule.{name}" for name in _DETECTION_FIELDS[:3]},
        start="place - regexp_count(substring_index(phrase, '@', 1), ' ')",
        end="place + 1 + regexp_count(substring_index(phrase, '@', -1), ' ')",
        suppressed="false",
    )
    detection_or_null = bind(
        f"if(phrase = '', NULL, {detection})",
        phrase="regexp_extract(context, rule.pattern, 0)",
    )
    candidate_rules = f"from_json({literal(json.dumps(rules_by_keyword))}, '{_RULES_SCHEMA}')[words[place]]"
    detections = bind(
        f"array_compact(transform({candidate_rules}, rule -> {detection_or_null}))",
        context=context,
    )
    return f"filter(transform({keyword_positions}, place -> {detections}), here -> size(here) > 0)"


def _suppress_overlaps(groups: str, condition: str) -> str:
    """Build SQL that suppresses each detection (`it`) if `condition` holds against another detection (`rival`).

    Only detections from nearby keywords can overlap, so only those are compared.
    """
    is_suppressed = f"it.suppressed OR exists(rivals, rival -> {condition})"
    detection = struct_sql(
        **{name: f"it.{name}" for name in _DETECTION_FIELDS}, suppressed=is_suppressed
    )
    neighbors = f"flatten(transform({_neighbor_indices(groups, 'place', 2 * MAX_KEYWORD_DISTANCE)}, i -> {groups}[i]))"
    return f"transform({groups}, (here, place) -> {bind(f'transform(here, it -> {detection})', rivals=neighbors)})"


def _neighbor_indices(array: str, index: str, radius: int) -> str:
    return f"sequence(greatest({index} - {radius}, 0), least({index} + {radius}, size({array}) - 1))"
