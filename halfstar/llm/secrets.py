"""Detect credentials in text using a keyword prefilter, regexes anchored at its hits, and checksum validation.

A single Aho-Corasick pass finds every position where a secret could start. It runs on a folded (normalised) copy
of the text: letters are lowercased, every hexadecimal digit becomes `0` so that a run of hex digits can be a
keyword too, and every non-alphanumeric character becomes a space.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column

from halfstar.llm.batches import Kernel, map_texts

_FOLD_TABLE = re.sub(
    rb"[^0g-z]", b" ", re.sub(rb"[1-9a-f]", b"0", bytes(range(256)).lower())
)
_WINDOW_CHARACTERS = 2**16
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(digit for digit in _BASE62 if digit not in "0IOl")


class Span(NamedTuple):
    """The location of a secret as zero-based code point offsets, with `end` exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    After folding, every valid match of `pattern` must start with one of the `keywords`. A leading space in a
    keyword matches the character before the match, or the start of the text.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match[str]], bool]


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** exponent
        for exponent, digit in enumerate(reversed(digits))
    )


def _passes_crc32(match: re.Match[str]) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], _BASE62
    )


def _passes_base58check(match: re.Match[str]) -> bool:
    decoded = _decode_base_n(match[0], _BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _passes_luhn(match: re.Match[str]) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


_WORD_END = r"(?![A-Za-z0-9])"

# Secrets detected by pattern and length only.
PATTERN_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match["value"]) >= 6,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    Rule("hex", ("0" * 24,), r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
)
# Secrets validated by checksum: GitHub and npm tokens, BIP 32 private keys, and payment card numbers.
CHECKSUM_RULES = (
    Rule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        rf"(?:gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{{30}})(?P<checksum>[A-Za-z0-9]{{6}}){_WORD_END}",
        _passes_crc32,
    ),
    Rule(
        "wallet_key",
        ("xprv",),
        rf"xprv[{_BASE58}]{{107}}{_WORD_END}",
        _passes_base58check,
    ),
    Rule(
        "card",
        (" " + "0" * 15, " 0000 0000 0000 0000"),
        rf"(?<![A-Za-z0-9.])[2-6](?:\d{{14,15}}|\d{{3}}([ -])\d{{4}}\1\d{{4}}\1\d{{4}}){_WORD_END}",
        _passes_luhn,
    ),
)
RULES = PATTERN_RULES + CHECKSUM_RULES


class SecretScanner:
    """Scans text for secrets using a precompiled set of rules."""

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_fold_text(keyword)].append(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._automaton.add_word(
                keyword, (len(keyword.removeprefix(" ")), rule_ids)
            )
        self._automaton.make_automaton()
        self._view_length = 1 + _WINDOW_CHARACTERS + max(map(len, rule_ids_by_keyword))

    def scan(self, text: str) -> list[Span]:
        """Return the secret spans in one text. See `find_secret_spans` for the matching semantics."""
        spans, resume_at = [], [0] * len(self._rules)
        for start, rule_id in self._hits(text):
            if start >= resume_at[rule_id] and (
                match := self._patterns[rule_id].match(text, start)
            ):
                resume_at[rule_id] = match.end()
                if self._rules[rule_id].is_valid(match):
                    spans.append(Span(self._rules[rule_id].kind, *match.span()))
        return spans

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield sorted (start offset, rule index) candidates, holding only one window's hits in memory at a time."""
        for offset in range(0, len(text), _WINDOW_CHARACTERS):
            window = (
                text[offset - 1 : offset - 1 + self._view_length]
                if offset
                else f" {text[: self._view_length]}"
            )
            keyword_matches = self._automaton.iter(_fold_text(window))
            hits = (
                (offset + end - length, rule_id)
                for end, (length, rule_ids) in keyword_matches
                for rule_id in rule_ids
            )
            yield from sorted(
                hit for hit in hits if offset <= hit[0] < offset + _WINDOW_CHARACTERS
            )


def _fold_text(text: str) -> str:
    """Normalise text for the prefilter, keeping one character per code point so that offsets are preserved."""
    return text.encode("ascii", "replace").translate(_FOLD_TABLE).decode("ascii")


def find_secret_spans(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Return an array of (`kind`, `start`, `end`) for all secrets in the text, ordered by start and then by rule.

    A span covers the full match, so an assignment's span includes the key name. For each kind, non-overlapping
    matches are found left to right and invalid ones are then dropped. Spans of different kinds may overlap.
    A null or empty text returns an empty array. Memory use for a long text is limited to a few copies of it.
    """

    def make_kernel() -> Kernel:
        scanner = SecretScanner(rules)
        return lambda texts: [scanner.scan(text) for text in texts.to_pylist()]

    return map_texts(
        text, make_kernel, "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    )


def build_redaction_edits(
    text: Column | str, placeholder: str = "[REDACTED]", rules: Sequence[Rule] = RULES
) -> Column:
    """Return an array of (`start`, `end`, `replacement`) edits that redact all secrets, merging overlapping spans."""

    def merge_spans_into_edits(spans: list[Span]) -> list[dict]:
        edits = []
        for span in spans:
            if edits and span.start < edits[-1]["end"]:
                edits[-1]["end"] = max(edits[-1]["end"], span.end)
            else:
                edits.append(
                    {"start": span.start, "end": span.end, "replacement": placeholder}
                )
        return edits

    def make_kernel() -> Kernel:
        scanner = SecretScanner(rules)
        return lambda texts: [
            merge_spans_into_edits(scanner.scan(text)) for text in texts.to_pylist()
        ]

    return map_texts(
        text, make_kernel, "ARRAY<STRUCT<start: INT, end: INT, replacement: STRING>>"
    )
