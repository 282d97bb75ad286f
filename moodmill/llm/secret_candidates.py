"""Candidate credential detection and feature extraction for the secret classifier."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

CONTEXT_CHARACTERS = 48
DICTIONARY_WORD_LENGTHS = range(12, 3, -1)

CREDENTIAL_NAMES = "pass|pwd|secret|token|key|credential|auth|bearer"
HARMLESS_NAMES = re.compile(
    r"\b(sha\d*|md5|hash|checksum|digest|commit|revision|etag|uuid|id|public|order|trace)\b"
)
PLACEHOLDER_WORDS = re.compile(
    r"example|sample|dummy|placeholder|your|changeme|redacted|xxxx|\*{4}|[$<{%(\[]\W?\w+"
)
URL_OR_CLI_USER_PATTERN = re.compile(r"(?:://|-u |--user )[^\s/]*:$")
SAMPLE_PATHS = re.compile(r"test|example|sample|fixture|docs?\b|readme|lock")
SETTINGS_PATHS = re.compile(
    r"\.env|conf|settings|credential|secret|deploy|\.ya?ml|\.ini|\.properties"
)

# Key and token prefixes used by well-known services.
KEY_PREFIXES = (
    *("AKIA", "ASIA", "AIza", "eyJ", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-"),
    *("hf_", "npm_", "rk_live_", "sk_live_", "sk-", "xoxb-", "xoxp-"),
)

CREDENTIAL_KEY_PATTERN = rf"(?i:{CREDENTIAL_NAMES})[\w-]{{0,24}}+"
ASSIGNMENT_PATTERN = (
    rf"""{CREDENTIAL_KEY_PATTERN}["']?[ \t]*+[:=]>?[ \t]*+["']?(?:Bearer |Basic )?+"""
)
# Quoted values may contain commas and semicolons.
VALUE_PATTERN = r"""(?<=")[^\s"]{6,}+(?=")|(?<=')[^\s']{6,}+(?=')|[^\s"',;]{6,}+"""

# An ASCII-armoured key may use escaped newlines, as in JSON, and may have header lines before its body.
LINE_BREAKS = r"(?:\s|\\[rn])++"
HEADER_LINE = rf"[\w-]++: [^\n\\]{{0,200}}+{LINE_BREAKS}"
KEY_HEADER = rf"BEGIN [A-Z\d ]{{0,16}}PRIVATE KEY(?: BLOCK)?-----{LINE_BREAKS}(?:{HEADER_LINE})*+"
KEY_BODY = rf"[A-Za-z0-9+/=]{{16,}}+(?:{LINE_BREAKS}[A-Za-z0-9+/=]++)*+"

# Maps each candidate kind to substrings used as a cheap prefilter and a regex that captures the value.
# When candidates overlap, the kind listed first takes precedence.
SECRET_PATTERNS = {
    "private_key": (("PRIVATE KEY",), re.compile(f"{KEY_HEADER}({KEY_BODY})")),
    "url_password": (("://",), re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")),
    "url_parameter": (
        ("=",),
        re.compile(
            rf"""[?&][\w-]{{0,24}}?{CREDENTIAL_KEY_PATTERN}=([^\s"'&#]{{6,}}+)"""
        ),
    ),
    "assignment": ((":", "="), re.compile(f"{ASSIGNMENT_PATTERN}({VALUE_PATTERN})")),
    "option": (
        ("--",),
        re.compile(
            rf"""--[\w-]{{0,24}}?{CREDENTIAL_KEY_PATTERN} (?!-)["']?({VALUE_PATTERN})"""
        ),
    ),
    "login": (
        (" -u ", " --user "),
        re.compile(rf""" -(?:u|-user) ["']?[^\s:]++:(?!//)({VALUE_PATTERN})"""),
    ),
    "element": (
        ("</",),
        re.compile(rf"<[\w-]{{0,24}}?{CREDENTIAL_KEY_PATTERN}>([^\s<]{{6,}}+)</"),
    ),
    "statement": (
        ("assword is ",),
        re.compile(rf"""assword is ["']?(?=[^\s\d]*+\d)({VALUE_PATTERN})"""),
    ),
    "token": (("",), re.compile(r"([\w+/-]{16,}+(?:\.[\w-]{8,}+)*+={0,2})", re.ASCII)),
}


class Candidate(NamedTuple):
    """The span of a possible secret, as code point offsets with an exclusive end."""

    start: int
    end: int
    kind: str

    def in_context(self, text: str) -> tuple[str, str, str]:
        """Return the preceding context, the value and the following context."""
        before = text[max(0, self.start - CONTEXT_CHARACTERS) : self.start]
        return (
            before,
            text[self.start : self.end],
            text[self.end : self.end + CONTEXT_CHARACTERS],
        )


def find_candidates(text: str) -> list[Candidate]:
    """Return non-overlapping candidates sorted by position. Long plain words are not treated as tokens."""
    candidates = []
    covered_mask = bytearray(len(text))
    for candidate in _match_secret_patterns(text):
        if covered_mask.find(1, candidate.start, candidate.end) < 0:
            covered_mask[candidate.start : candidate.end] = b"\1" * (
                candidate.end - candidate.start
            )
            candidates.append(candidate)
    return sorted(candidates)


def _match_secret_patterns(text: str) -> Iterator[Candidate]:
    for kind, (markers, pattern) in SECRET_PATTERNS.items():
        if any(marker in text for marker in markers):
            for match in pattern.finditer(text):
                value = match[1].rstrip(". \t\r\n")
                if value and not (
                    kind == "token" and value.isalpha() and value[1:].islower()
                ):
                    yield Candidate(match.start(1), match.start(1) + len(value), kind)


def features(
    before: str, value: str, after: str, path: str, dictionary: frozenset[str]
) -> list[float]:
    """Extract length, entropy, character class, transition, dictionary coverage, path and context features."""
    length = max(1, len(value))
    lowered = value.lower()
    char_classes = [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "-"
        for c in value
    ]
    transitions = Counter(frozenset(pair) for pair in pairwise(char_classes))
    preceding_words = re.findall(r"[a-z0-9]+", before.lower())[-3:]
    left_context = " ".join(preceding_words)
    previous_word = "".join(preceding_words[-1:])
    context = " ".join([left_context, *re.findall(r"[a-z0-9]+", after.lower())[:2]])
    return [
        len(value),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(char_classes.count(char_class) / length for char_class in "9A-"),
        sum(map(lowered.count, "0123456789abcdef")) / length,
        value.startswith(KEY_PREFIXES),
        transitions[frozenset("aA")] / length,
        (transitions[frozenset("a9")] + transitions[frozenset("A9")]) / length,
        sum(0 <= ord(second) - ord(first) <= 1 for first, second in pairwise(lowered))
        / length,
        sum(map(len, re.findall(r"[b-df-hj-np-tv-xz]{4,}", lowered))) / length,
        _count_dictionary_letters(lowered, dictionary) / length,
        bool(PLACEHOLDER_WORDS.match(lowered) or "example" in lowered),
        bool(SAMPLE_PATHS.search(path.lower())),
        bool(SETTINGS_PATHS.search(path.lower())),
        bool(
            re.search(CREDENTIAL_NAMES, previous_word)
            or URL_OR_CLI_USER_PATTERN.search(before)
        ),
        bool(re.search(CREDENTIAL_NAMES, left_context)),
        bool(HARMLESS_NAMES.search(previous_word) or "public" in preceding_words[-2:]),
        bool(PLACEHOLDER_WORDS.search(context)),
        before.rstrip(" \t\"'>").endswith(("=", ":")),
    ]


def _count_dictionary_letters(value: str, dictionary: frozenset[str]) -> int:
    """Count the letters covered by dictionary words, using greedy longest-match."""
    n_covered = 0
    for run in re.findall(r"[a-z]{4,}", value):
        offset = 0
        while offset < len(run):
            substrings = (
                run[offset : offset + length] for length in DICTIONARY_WORD_LENGTHS
            )
            word = next(
                (substring for substring in substrings if substring in dictionary), ""
            )
            n_covered += len(word)
            offset += len(word) or 1
    return n_covered
