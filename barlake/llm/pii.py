"""Anchor-based detection and redaction of personally identifiable information (PII).

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and keywords that precede an
identifier. A small deterministic parser expands each anchor into a candidate span and validates it. Text without
anchors is scanned only once.

Candidates of the same kind never overlap: the leftmost match takes precedence, and a candidate that fails validation is
discarded without being searched for a shorter match. Spans of different kinds may overlap.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame

from barlake.llm.batches import as_list, text_udf

SPAN_TYPE = "array<struct<kind string, start int, end int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

ALPHANUMERIC = string.ascii_letters + string.digits
STREET_SUFFIXES = (
    "street",
    "avenue",
    "road",
    "boulevard",
    "lane",
    "drive",
    "st.",
    "ave.",
    "rd.",
    "blvd.",
)
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "secret_key",
    "access_key",
)
# Optional separator between a keyword and its identifier, such as " no.: " or " is ".
KEYWORD_SEPARATOR_PATTERN = (
    r"(?i:[ .:#=-]{0,3}(?:(?:number|no|nr)[ .:#=-]{1,4})?(?:is )?)"
)


@dataclass(frozen=True)
class Parser:
    """Matching and validation rules for one kind of PII.

    The parser scans left from an anchor over at most ``reach`` characters in ``leading``, then matches the ``shape``
    regex there. If ``cues`` is set, anchors are keywords that must start a word, and matching starts right after them.
    The span is the ``value`` group if there is one, otherwise the full match, and is reported if it passes ``is_valid``.
    """

    kind: str
    anchors: Sequence[str]
    shape: re.Pattern
    is_valid: Callable[[str], bool] = bool
    leading: str = ""
    reach: int | None = None
    cues: bool = False

    def expand(
        self, text: str, start: int, end: int, min_start: int
    ) -> tuple[int, int] | None:
        """Return the candidate span for the anchor ``text[start:end]``, starting at or after ``min_start``, or None."""
        if self.cues:
            match = (
                None
                if start and text[start - 1].isalnum()
                else self.shape.match(text, end)
            )
        else:
            min_start = (
                min_start if self.reach is None else max(min_start, start - self.reach)
            )
            while start > min_start and text[start - 1] in self.leading:
                start -= 1
            match = self.shape.match(text, start)
        return match and match.span(self.shape.groupindex.get("value", 0))


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return text.count(":") >= 3


def _is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_iban(text: str) -> bool:
    """Validate the ISO 13616 check digits."""
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(_extract_digits(text)) <= max_digits


def _has_non_alpha_chars(text: str) -> bool:
    return not text.rstrip(".").isalpha()


PARSERS = (
    Parser(
        "email",
        ["@"],
        re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        leading=f"{ALPHANUMERIC}._%+-",
    ),
    Parser(
        "ip",
        [f"{digit}." for digit in string.digits],
        re.compile(r"[0-9]+(?:\.[0-9]+){3}"),
        _is_ipv4,
        leading=string.digits,
    ),
    Parser("card", string.digits, re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    Parser(
        "phone",
        ["+"],
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _make_digit_count_validator(9, 15),
    ),
    Parser(
        "spelled_email",
        ["[at]", " [at]", "(at)", " (at)"],
        re.compile(
            r"(?i)[a-z0-9._%+-]+ ?[\[(]at[\])] ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+"
        ),
        leading=f"{ALPHANUMERIC}._%+-",
    ),
    Parser(
        "ipv6",
        [":"],
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        _is_ipv6,
        leading=string.hexdigits,
        reach=4,
    ),
    Parser(
        "local_phone",
        ["tel", "phone", "telephone", "mobile", "fax"],
        re.compile(
            rf"{KEYWORD_SEPARATOR_PATTERN}(?P<value>\(?[0-9][ ().0-9-]{{5,24}}[0-9])"
        ),
        _make_digit_count_validator(7, 15),
        cues=True,
    ),
    Parser(
        "address",
        [f" {suffix}" for suffix in STREET_SUFFIXES],
        re.compile(
            r".{0,60}?\b(?P<value>[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][a-z]+|[0-9]+[a-z]{2})){1,3}"
            rf" (?:{'|'.join(re.escape(suffix.capitalize()) for suffix in STREET_SUFFIXES)}))(?!\w)"
        ),
        leading=f"{ALPHANUMERIC} ",
        reach=60,
    ),
    Parser(
        "handle", ["@"], re.compile(r"(?<![\w.%+@/-])@[A-Za-z_]\w{2,29}(?![\w@-]|\.\w)")
    ),
    Parser(
        "iban",
        ["iban"],
        re.compile(
            rf"{KEYWORD_SEPARATOR_PATTERN}(?P<value>[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b"
        ),
        _is_iban,
        cues=True,
    ),
    Parser(
        "account",
        ["account", "acct"],
        re.compile(
            rf"{KEYWORD_SEPARATOR_PATTERN}(?P<value>[0-9](?:[ -]?[0-9]){{5,19}})\b"
        ),
        cues=True,
    ),
    Parser(
        "ssn",
        ["ssn", "social security"],
        re.compile(
            rf"{KEYWORD_SEPARATOR_PATTERN}(?P<value>(?!000|666|9)[0-9]{{3}}[ -]?(?!00)[0-9]{{2}}[ -]?(?!0000)[0-9]{{4}})\b"
        ),
        cues=True,
    ),
    Parser(
        "login",
        ["://"],
        re.compile(r"(?<=[A-Za-z])://(?P<value>[^\s/:@]{1,128}:[^\s/@]{1,128})@\w"),
    ),
    Parser(
        "secret",
        SECRET_KEYWORDS,
        re.compile(r"""["']? ?[=:] ?["']?(?P<value>[^\s"',;]{6,})"""),
        _has_non_alpha_chars,
        cues=True,
    ),
    Parser(
        "access_key",
        ["akia", "ghp_"],
        re.compile(r"\b(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b"),
    ),
)


def find_personal_data(
    docs: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, as structs of ``kind``, ``start`` and ``end``.

    Offsets are zero-based code point positions, with an exclusive end. Spans are sorted by the order of ``parsers``,
    then by start. Null and empty texts have no spans.
    """
    spans_udf = text_udf(
        lambda texts: pa.array(find_spans(texts, parsers), _SPANS_ARROW_TYPE), SPAN_TYPE
    )
    return docs.select("doc_id", spans_udf("text").alias("spans"))


def redact(text: Column | str, parsers: Sequence[Parser] = PARSERS) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Overlapping spans are merged. Null becomes ''."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_spans, as_list(texts), find_spans(texts, parsers)), pa.string()
        )

    return text_udf(redact_batch, "string")(text)


def find_spans(
    texts: pa.Array, parsers: Sequence[Parser] = PARSERS
) -> list[list[tuple[str, int, int]]]:
    """Return the ``(kind, start, end)`` PII spans for each text in a batch."""
    parsers_by_anchor = defaultdict(list)
    for parser_id, parser in enumerate(parsers):
        for anchor in parser.anchors:
            parsers_by_anchor[anchor].append(parser_id)
    automaton = Automaton()
    for anchor, parser_ids in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_ids))
    automaton.make_automaton()

    def scan_text(text: str, lowered: str) -> list[tuple[str, int, int]]:
        spans, last_match_ends = [], [0] * len(parsers)
        for last_index, (length, parser_ids) in automaton.iter(lowered):
            anchor_start = last_index + 1 - length
            for parser_id in parser_ids:
                parser = parsers[parser_id]
                min_start = last_match_ends[parser_id]
                if anchor_start >= min_start and (
                    span := parser.expand(text, anchor_start, last_index + 1, min_start)
                ):
                    last_match_ends[parser_id] = span[1]
                    if parser.is_valid(text[slice(*span)]):
                        spans.append((parser_id, *span))
        return [
            (parsers[parser_id].kind, start, end)
            for parser_id, start, end in sorted(spans)
        ]

    return list(map(scan_text, as_list(texts), as_list(pc.ascii_lower(texts))))


def _replace_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
