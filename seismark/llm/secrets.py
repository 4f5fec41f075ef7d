"""Detect credentials in text using regular expressions and assignment analysis.

Three regexes produce the base findings. In addition, texts that mention a sensitive name are tokenized
as source code or configuration, and their assignments are parsed into name-value pairs. Constant
propagation detects a literal even when it reaches a sensitive name through any number of intermediate
variables. The literal is scored by that name and by how random the value looks. Macros, XML settings
and multiline values are also treated as assignments. Running time is linear in the text length: no
range is scanned twice for the same closing quote, and concatenated values are never rebuilt.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seismark.llm.frames import text_bytes, with_batch_columns
from seismark.llm.texts import decode_strings

# Maps each kind to a regex, whose last group captures the secret, and that group's minimum length.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
SECRET_KINDS = (*BASE_PATTERNS, "literal")

# Confidence that a name containing the keyword (ignoring word separators) is assigned a secret.
SENSITIVE_NAMES = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "privatekey": 1.0,
    "accesskey": 0.9,
    "signingkey": 0.9,
    "encryptionkey": 0.9,
    "token": 0.9,
    "credential": 0.9,
    "authorization": 0.9,
    "pwd": 0.8,
    "pass": 0.8,
    "auth": 0.7,
}

# A name ending in one of these words holds metadata about a secret, not the secret itself.
_METADATA_WORDS = frozenset(
    "count dir endpoint env field file header hint id label length name path policy prompt regex size ttl type "
    "uri url user var".split()
)
_PLACEHOLDER = re.compile(
    r"\$\{.*}|\$\w+|\{\{.*}}|<.*>|%\(?\w*\)?s?%?|(your|example|dummy|changeme|redacted|placeholder).*|"
    r"null|none|true|false|undefined|required|optional",
    re.IGNORECASE | re.DOTALL,
)
_PLAIN_TOKEN = re.compile(
    r"(?P<compare>[=!<>]=+)|(?P<assign>:=|=>|\+=|[=:])|(?P<plus>\+)|(?P<end>[\n;,])|\$\{(?P<reference>\w+)}"
    r"""|(?P<word>[^\s"'`=:;,+(){}\[\]<>]+)|(?P<other>\S)"""
)
_TOKEN = re.compile(rf"""(?<!\w)[rbuRBU]?(?P<quote>["'`])|{_PLAIN_TOKEN.pattern}""")
_STRING_BODIES = {
    quote: re.compile(rf"(?:\\.|(?!{quote})[^\\\n])*+")
    for quote in ('"' * 3, "'" * 3, *"\"'`")
}
_BASE64 = re.compile(
    r"(?=\+|[A-Za-z]*[0-9/]|\S{64})(?P<run>[A-Za-z0-9+/]{16,}+)={0,2}(?P<stray>[^\s;,])?"
)
# Declarations that assign to ``name`` without an operator or across multiple lines. The value is
# either the token starting at the ``term`` group or the raw text of the ``lines`` group.
_DECLARATIONS = tuple(
    re.compile(pattern, re.MULTILINE)
    for pattern in (
        # A C macro, Dockerfile ENV instruction or csh setenv command.
        r"^[ \t]*+(?:#[ \t]*define|ENV|setenv)[ \t]++(?P<name>\w++)[ \t]++(?P<term>)",
        # An XML element containing a single word, or one with a key/name attribute followed by a value attribute.
        r"<(?P<name>[\w.-]++)>\s*+(?P<lines>[^<>\s]++)\s*+</(?P=name)>",
        r"""\b(?:key|name)="(?P<name>[\w.-]++)"\s++value=(?P<term>)""",
        # A multiline triple-quoted string or a YAML block scalar.
        r"""(?<![\w.-])(?P<name>[\w.-]++)[ \t]*+=[ \t]*+[rbRB]?(?P<fence>"{3}|'{3})"""
        r"(?P<lines>(?:(?!(?P=fence)).)*+\n(?s:(?!(?P=fence)).)*+)(?P=fence)",
        r"^(?P<indent> *+)(?P<name>[\w.-]++): *+[|>][+-]? *+\r?\n(?P<lines>(?:(?P=indent) .*+\n?)++)",
    )
)
_LINE = re.compile(r"\S(?:.*\S)?")
_NAME = re.compile(r"(?:--?|[$@*])?([A-Za-z_][\w.-]*)")
_REFERENCE = re.compile(r"\$\{?(\w+)}?")
_SYMBOL = re.compile(r"[\d!#%&*/@^~+=]")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_TYPE_NAMES = frozenset("str string bytes String Final".split())
_MIN_LITERAL_LENGTH = 6
_ENTROPY_CAP_BITS = 64
_CHARACTER_CLASSES = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]")))
_SENSITIVE_NAME_PATTERN = "(?i)" + "|".join(
    name.replace("key", ".?key") for name in SENSITIVE_NAMES
)

_SECRET_SCHEMA = "struct<kind: string, start: long, end: long, name: string, score: double, match_start: long>"


class Secret(NamedTuple):
    """A finding at code points ``start`` to ``end`` (exclusive), with the name it is assigned to, if any.

    The full match spans ``match_start`` to ``end``. For an ``assign`` finding it includes the name and operator.
    """

    kind: str
    start: int
    end: int
    name: str | None
    score: float
    match_start: int


class _Token(NamedTuple):
    kind: str
    text: str
    start: int


class _Assignment(NamedTuple):
    """An assignment at offset ``start`` that sets ``name`` to the concatenated ``terms``, or appends them to it."""

    start: int
    name: str
    terms: list[_Token]
    appends: bool = False


class _ValueFeatures(NamedTuple):
    """Features used to score a value, which can be merged in constant time on concatenation.

    Character ``counts`` are dropped once entropy reaches the cap, since more text can only increase it.
    For a long concatenated value, ``outline`` keeps only the prefix and suffix, for placeholder detection.
    """

    length: float
    spaces: float
    kinds: frozenset[re.Pattern]
    counts: Counter | None
    outline: str

    @classmethod
    def of(cls, text: str) -> _ValueFeatures:
        char_classes = frozenset(
            pattern for pattern in _CHARACTER_CLASSES if pattern.search(text)
        )
        return cls(
            float(len(text)),
            float(text.count(" ")),
            char_classes,
            _counts_if_low_entropy(Counter(text)),
            text,
        )

    def then(self, other: _ValueFeatures) -> _ValueFeatures:
        counts = (
            None
            if self.counts is None or other.counts is None
            else _counts_if_low_entropy(self.counts + other.counts)
        )
        outline = _truncate_middle(
            _truncate_middle(self.outline) + _truncate_middle(other.outline)
        )
        return _ValueFeatures(
            self.length + other.length,
            self.spaces + other.spaces,
            self.kinds | other.kinds,
            counts,
            outline,
        )

    def weight(self) -> float:
        """Score from 0 to 1 how much the value resembles a secret, based on entropy and character classes."""
        is_repeated_char = self.counts is not None and len(self.counts) == 1
        if (
            self.length < _MIN_LITERAL_LENGTH
            or is_repeated_char
            or _PLACEHOLDER.fullmatch(self.outline)
        ):
            return 0.0
        entropy_ratio = (
            1.0
            if self.counts is None
            else _entropy_bits(self.counts) / _ENTROPY_CAP_BITS
        )
        weight = 0.25 + 0.45 * entropy_ratio + 0.1 * (len(self.kinds) - 1)
        is_prose = self.spaces > 3 and 16 * self.spaces > self.length
        return weight / 2 if is_prose else weight


@dataclass(eq=False, slots=True)
class _Value:
    """A ``literal`` or a concatenation of earlier values. ``best`` is its top (score, negated offset, name)."""

    look: _ValueFeatures
    literal: _Token | None = None
    parts: tuple[_Value, ...] = ()
    weight: float | None = None
    best: tuple[float, int, str] = (0.0, 0, "")


def find_secrets(
    docs: DataFrame, *, min_score: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of findings (kind, start, end, name, score, match_start), sorted by start and kind.

    Each base pattern yields leftmost, non-overlapping matches; findings of different kinds may overlap.
    A ``literal`` finding is a value that propagates to a sensitive name, scores at least ``min_score`` and is
    not covered by base findings. Null or empty text yields an empty list. Rows are processed independently.
    """
    scan_batch = partial(_findings, min_score=min_score, mask=None)
    return with_batch_columns(
        docs, f"secrets array<{_SECRET_SCHEMA}>", scan_batch, text_bytes(text_column)
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    *,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Like ``find_secrets``, but also add ``redacted_text``, with each run of findings replaced by ``mask`` (null if none)."""
    scan_batch = partial(_findings, min_score=min_score, mask=mask)
    return with_batch_columns(
        docs,
        f"secrets array<{_SECRET_SCHEMA}>, redacted_text string",
        scan_batch,
        text_bytes(text_column),
    )


def _findings(texts: pa.Array, min_score: float, mask: str | None) -> dict[str, list]:
    findings: list[list[Secret]] = [[] for _ in range(len(texts))]

    def iter_matching_rows(pattern: str) -> Iterator[tuple[int, str]]:
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        return zip(rows.to_pylist(), decode_strings(texts.take(rows)))

    for kind, (pattern, min_length) in BASE_PATTERNS.items():
        for row, text in iter_matching_rows(pattern):
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[match.lastindex]) >= min_length:
                    name = match[1] if match.lastindex > 1 else None
                    findings[row].append(
                        Secret(
                            kind, *match.span(match.lastindex), name, 1.0, match.start()
                        )
                    )
    for row, text in iter_matching_rows(_SENSITIVE_NAME_PATTERN):
        covered = bytearray(len(text))
        for secret in findings[row]:
            covered[secret.start : secret.end] = b"\1" * (secret.end - secret.start)
        findings[row] += [
            s
            for s in find_sensitive_literals(text)
            if s.score >= min_score and 0 in covered[s.start : s.end]
        ]

    for secrets in findings:
        secrets.sort(key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind)))
    if mask is None:
        return {"secrets": findings}
    redacted = [
        (
            _mask_secrets(decode_strings(texts[row : row + 1])[0], row_secrets, mask)
            if row_secrets
            else None
        )
        for row, row_secrets in enumerate(findings)
    ]
    return {"secrets": findings, "redacted_text": redacted}


def _mask_secrets(text: str, secrets: list[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start > cursor or not parts:
            parts += [text[cursor : secret.start], mask]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])


def find_sensitive_literals(text: str) -> list[Secret]:
    """Return each literal that propagates to a sensitive name, with its highest score across those names."""
    constants: dict[str, _Value | None] = {}
    values: list[_Value] = []

    def register_value(value: _Value) -> _Value:
        values.append(value)
        return value

    def resolve_term(term: _Token) -> _Value | None:
        """Resolve a term to its value. An undefined bare word is a literal only if it contains a digit or symbol."""
        name_match = (_REFERENCE if term.kind == "string" else _NAME).fullmatch(
            term.text
        )
        if name_match and (term.kind == "string" or name_match[1] in constants):
            return constants.get(name_match[1])
        if term.text and (
            term.kind == "string" or term.kind == "word" and _SYMBOL.search(term.text)
        ):
            return register_value(_Value(_ValueFeatures.of(term.text), term))
        return None

    for start, name, terms, appends in sorted(
        [*_parse_assignments(text), *_parse_declarations(text)]
    ):
        parts = tuple(
            dict.fromkeys(
                filter(
                    None, [appends and constants.get(name), *map(resolve_term, terms)]
                )
            )
        )
        if len(parts) > 1:
            parts = (
                register_value(
                    _Value(
                        reduce(_ValueFeatures.then, (part.look for part in parts)),
                        parts=parts,
                    )
                ),
            )
        constants[name] = value = parts[0] if parts else None
        if value and (weight := name_weight(name)):
            if value.weight is None:
                value.weight = value.look.weight()
            value.best = max(value.best, (weight * value.weight, -start, name))

    # Values are registered after their parts, so one reverse pass propagates all scores to the literals.
    for value in reversed(values):
        for part in value.parts:
            part.best = max(part.best, value.best)
    scored = (
        (value.literal, *value.best)
        for value in values
        if value.literal and value.best[0]
    )
    return [
        Secret(
            "literal",
            token.start,
            token.start + len(token.text),
            name,
            score,
            token.start,
        )
        for token, score, _, name in scored
    ]


def name_weight(name: str) -> float:
    """Return the confidence, from 0 to 1, that a variable or key with this name holds a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _METADATA_WORDS:
        return 0.0
    candidates = [*words, *map(str.__add__, words, words[1:])]
    return max(
        SENSITIVE_NAMES.get(word, SENSITIVE_NAMES.get(word.removesuffix("s"), 0.0))
        for word in candidates
    )


def _entropy_bits(counts: Counter) -> float:
    total = counts.total()
    return sum(count * math.log2(total / count) for count in counts.values())


def _counts_if_low_entropy(counts: Counter) -> Counter | None:
    # Cap the total too, since repeated concatenation can grow a value far beyond the size of any input.
    return (
        counts
        if counts.total() < 2**40 and _entropy_bits(counts) < _ENTROPY_CAP_BITS
        else None
    )


def _truncate_middle(text: str) -> str:
    return text if len(text) <= 128 else text[:64] + text[-64:]


def _parse_declarations(text: str) -> Iterator[_Assignment]:
    """Yield assignments matching ``_DECLARATIONS``. Each line of a multiline value is a separate literal."""
    for pattern in _DECLARATIONS:
        for match in pattern.finditer(text):
            if "lines" in pattern.groupindex:
                lines = _LINE.finditer(text, *match.span("lines"))
                terms = [_Token("string", line[0], line.start()) for line in lines]
            else:
                term = (
                    next(_tokenize(text, match.end()))
                    if _TOKEN.match(text, match.end())
                    else None
                )
                terms = (
                    [term]
                    if term and term.kind in ("string", "word", "reference")
                    else []
                )
            if terms:
                yield _Assignment(terms[0].start, match["name"], terms)


def _parse_assignments(text: str) -> Iterator[_Assignment]:
    """Yield assignments that use an assignment operator."""
    tokens = list(_tokenize(text)) + [_Token("end", "", len(text))] * 3
    for operator_idx, operator in enumerate(tokens):
        if operator.kind != "assign":
            continue
        target_idx = operator_idx - 1 - (tokens[operator_idx - 1].text == "]")
        if (
            tokens[target_idx].text in _TYPE_NAMES
            and tokens[target_idx - 1].text == ":"
        ):
            target_idx -= 2
        name_match = (
            _NAME.fullmatch(tokens[target_idx].text)
            if tokens[target_idx].kind in ("word", "string")
            else None
        )
        terms, pos = [], operator_idx + 1
        # A word followed by a bracket is a call or subscript, and one followed by "=" is an assignment target.
        while tokens[pos].kind == "string" or (
            tokens[pos].kind in ("word", "reference")
            and tokens[pos + 1].text not in ("(", "[", "=")
        ):
            terms.append(tokens[pos])
            if tokens[pos + 1].kind == "plus":
                pos += 1
            elif not tokens[pos].kind == tokens[pos + 1].kind == "string":
                break
            pos += 1
        if name_match:
            yield _Assignment(
                operator.start, name_match[1], terms, operator.text == "+="
            )


def _tokenize(text: str, pos: int = 0) -> Iterator[_Token]:
    """Yield tokens from ``pos``. Failed scans are memoized, as a retry within the scanned range would also fail."""
    failed_until: dict[str, int] = defaultdict(int)

    def scan_string(start: int) -> tuple[_Token, int] | None:
        for quote, pattern in _STRING_BODIES.items():
            if text.startswith(quote, start) and start >= failed_until[quote]:
                body = pattern.match(text, start + len(quote))
                if text.startswith(quote, body.end()):
                    return _Token("string", body[0], body.start()), body.end() + len(
                        quote
                    )
                failed_until[quote] = body.end()
        return None

    def scan_plain_token(match: re.Match, is_value: bool = False) -> tuple[_Token, int]:
        kind, (start, end) = match.lastgroup, match.span()
        # Treat "+" and "=" as part of a word only if it looks like Base64.
        may_be_base64 = (
            text.startswith(("+", "="), end)
            if kind == "word"
            else kind == "plus" and is_value
        )
        if may_be_base64 and start >= failed_until["word"]:
            if (base64_match := _BASE64.match(text, start)) and not base64_match[
                "stray"
            ]:
                return _Token("word", base64_match[0], start), base64_match.end()
            failed_until["word"] = base64_match.end("run") if base64_match else end
        return _Token(kind, match[kind], match.start(kind)), end

    token = _Token("end", "", pos)
    while match := _TOKEN.search(text, pos):
        if match.lastgroup == "quote":
            token, pos = scan_string(match.start("quote")) or scan_plain_token(
                _PLAIN_TOKEN.match(text, match.start())
            )
        else:
            token, pos = scan_plain_token(match, is_value=token.kind == "assign")
        yield token
