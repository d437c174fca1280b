"""Licence detection using the priority-ordered signature rules in `license_rules.txt`."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from importlib import resources
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.batches import map_texts
from ratebook.llm.corpus import text_bytes

# Tier for bare licence family names. These matches are always reported, even inside a more specific statement.
BASE_TIER = "base"

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces. Non-ASCII bytes are treated as word characters.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words long, detections array<struct<first_word: long, end_word: long, priority: int, tier: string, "
    "label: string, confidence: double, start: long, end: long, suppressed: boolean>>"
)


class LicenseRule(NamedTuple):
    """A regex `pattern` over normalized words, applied only to texts that contain one of the `keywords`."""

    tier: str
    confidence: float
    label: str | None
    keywords: list[str]
    pattern: str


class RuleMatch(NamedTuple):
    """The word span matched by a rule. `priority` is the rule's index, so lower values take precedence."""

    first_word: int
    end_word: int
    priority: int


def parse_rules(rules_text: str | None = None) -> list[LicenseRule]:
    """Parse `rules_text` into rules in priority order. Defaults to `license_rules.txt`, which documents the format."""
    if rules_text is None:
        rules_text = (
            resources.files(__package__)
            .joinpath("license_rules.txt")
            .read_text(encoding="utf-8")
        )
    rules, macros, tier = [], {}, ()
    for line in map(str.strip, rules_text.splitlines()):
        if header := re.fullmatch(r"\[(\w+) ([\d.]+)]", line):
            tier = (header[1], float(header[2]))
        elif definition := re.fullmatch(r"(<\w+>) += (.+)", line):
            macros[definition[1]] = definition[2]
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = re.sub(r"<\w+>", lambda match: f"(?:{macros[match[0]]})", pattern)
            rules.append(
                LicenseRule(
                    *tier, None if label == "-" else label, keywords.split(","), pattern
                )
            )
    return rules


def detect_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return `doc_id`, `n_words`, all `detections`, their `labels` and a `score` for each row.

    Each detection has its rule, its word span (zero-based, end exclusive), its character span in the original text,
    and whether an overlapping detection `suppressed` it. `labels` holds the sorted, distinct labels of unsuppressed
    and base-tier detections. `score` is the highest confidence among unsuppressed detections, or 0 if there are none.

    A null text is treated as empty. Repeated rows and rows with a null id get no special handling. Texts are never
    truncated, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    scanner = LicenseScanner(parse_rules() if rules is None else rules)
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    reported_expr = f"filter(detections, found -> NOT found.suppressed OR found.tier = '{BASE_TIER}')"
    return map_texts(texts, partial(map, scanner.scan), _SCAN_SCHEMA).selectExpr(
        "*",
        f"array_sort(array_distinct(array_compact({reported_expr}.label))) AS labels",
        "coalesce(array_max(filter(detections, found -> NOT found.suppressed).confidence), 0) AS score",
    )


class LicenseScanner:
    """Applies only the rules whose keywords occur in a text. Most texts contain no keywords and need a single pass."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        self._gates = defaultdict(list)
        for priority, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gates[keyword.encode()].append(priority)
        self._keywords = frozenset(self._gates)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and its detections, ordered by position."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        candidate_priorities = {
            priority
            for keyword in self._keywords.intersection(words)
            for priority in self._gates[keyword]
        }
        if not (
            matches := (
                sorted(self._matches(words, candidate_priorities))
                if candidate_priorities
                else []
            )
        ):
            return len(words), []
        unsuppressed = resolve_overlapping_matches(matches)
        offsets = _compute_word_offsets(text, normalized)
        detections = []
        for match in matches:
            rule = self._rules[match.priority]
            span = (offsets[match.first_word, 0], offsets[match.end_word - 1, 1])
            detections.append(
                (
                    *match,
                    rule.tier,
                    rule.label,
                    rule.confidence,
                    *span,
                    match not in unsuppressed,
                )
            )
        return len(words), detections

    def _matches(
        self, words: list[bytes], priorities: Iterable[int]
    ) -> Iterator[RuleMatch]:
        padded_text = b" %b " % b" ".join(words)
        space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
        for priority in priorities:
            for match in re.finditer(
                b" (?:%b)(?= )" % self._rules[priority].pattern.encode(), padded_text
            ):
                yield RuleMatch(
                    *np.searchsorted(space_offsets, match.span()).tolist(), priority
                )


def resolve_overlapping_matches(matches: Iterable[RuleMatch]) -> set[RuleMatch]:
    """Drop matches contained in a longer match, then resolve the remaining overlaps by rule priority."""
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.first_word, -match.end_word, match.priority)
    ):
        if match.end_word > max_end:
            outermost.append(match)
            max_end = match.end_word
    unsuppressed, covered_words = set(), set()
    for match in sorted(outermost, key=lambda match: match.priority):
        if covered_words.isdisjoint(
            word_range := range(match.first_word, match.end_word)
        ):
            unsuppressed.add(match)
            covered_words.update(word_range)
    return unsuppressed


def _compute_word_offsets(text: bytes, normalized: bytes) -> np.ndarray:
    """Return the start and end character offsets of each word."""
    is_char_start = np.frombuffer(text, np.uint8) >> 6 != 0b10
    is_word_byte = np.frombuffer(normalized, np.uint8) != ord(" ")
    word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
    return np.append(0, np.cumsum(is_char_start))[word_boundaries].reshape(-1, 2)
