"""Candidate PII spans and the weak-supervision labeling functions that vote on them.

Each labeler returns 1 (PII), -1 (not PII) or 0 (abstain). Labelers may be noisy; their weights are learned.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import regex

from barwright.llm import gazetteers


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    # Left context: the lowercased words immediately before the span.
    before: list[str]

    @property
    def words(self) -> list[str]:
        return _WORD_PATTERN.findall(self.value.lower())


@dataclass(frozen=True)
class SpanKind:
    """Detection and validation rules for one kind of PII span."""

    pattern: str
    # Cheap prefilter regex. It must match every text that `pattern` matches.
    sign: str = "[0-9]"
    # Regexes for the typical formats and for common false positives.
    usual: str | None = None
    lookalike: str | None = None
    is_valid: Callable[[str], bool] | None = None
    # Space-separated context keywords that tend to precede this kind of span.
    cues: str = ""


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value).version == 6
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_social_security_number(value: str) -> bool:
    return (
        re.fullmatch("(?!000|666|9)...(?!00)..(?!0000)....", _extract_digits(value))
        is not None
    )


_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,24}(?:['-]?\p{Lu}\p{Ll}{1,24})?\b"
_AT = r"(?: ?[\[({]at[\])}] ?| at )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_STANDARD_PHONE_PATTERN = r"(\+?1[ .-])?(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9]([ .][0-9]{2}){4}"
_PHONE_CUES = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
)
_CARD_CUES = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_EMAIL_CUES = "contact correo courriel email mail write"
_HOST_CUES = "address client host ip server"

# Valid matches of these kinds are always PII. (*SKIP) is only an optimization: it avoids retries that would also fail.
BASE_KINDS = {
    "email": SpanKind(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
        usual=r".*\.[A-Za-z]{2,}",
        cues=_EMAIL_CUES,
    ),
    "ip": SpanKind(
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        usual=r"[1-9][0-9]{1,2}\..*",
        is_valid=_is_ipv4,
        cues=_HOST_CUES,
    ),
    "card": SpanKind(
        r"[0-9](?:[ -]?[0-9]++)++",
        usual=r"[3-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
        is_valid=lambda value: 16 <= len(digits := _extract_digits(value)) <= 19
        and _passes_luhn(digits),
        cues=_CARD_CUES,
    ),
    "phone": SpanKind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        sign=r"\+[0-9]",
        usual=r"\+[1-9][0-9]{0,2}[ -].*",
        is_valid=lambda value: 8 <= len(_extract_digits(value)) <= 15,
        cues=_PHONE_CUES,
    ),
}

# Matches of these kinds are PII only if the classifier accepts them.
LEARNED_KINDS = {
    "name": SpanKind(
        rf"\b(?:(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? \K{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN})?"
        rf"|{_CAPITALISED_WORD_PATTERN} (?:\p{{Lu}}\. )?{_CAPITALISED_WORD_PATTERN})",
        sign=r" [A-ZÀ-ÞĀ-\U0010ffff]"
        r"(?:(?<=[a-zª-\U0010ffff]..)|(?<=[MDS][rs]\...)|(?<=(?:Mrs|rof|err|rau|Mme|Sra)\...))",
        lookalike=r"(\w+) \1",
        cues="author dear dr frau herr mme mr mrs ms name named nombre patient prof regards signed sincerely sr sra",
    ),
    "local_phone": SpanKind(
        rf"(?<![\w+.(-])(?:{_STANDARD_PHONE_PATTERN})(?![\w-])"
        r"|(?<![\w+.(-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}"
        r"(?<=[0-9 ./-]{8})(?![\w-])|\b[0-9]{10,11}\b",
        usual=_STANDARD_PHONE_PATTERN,
        lookalike=r"(19|20)[0-9]{2}[ ./-].*|[0-9]{2}([./-])[0-9]{2}\2[0-9]{2,4}|[0-9]+\.[0-9]+",
        cues=_PHONE_CUES,
    ),
    "spelled_email": SpanKind(
        rf"(?i)(?<![\w.-])[a-z0-9._-]{{1,64}}+(?:{_DOT}[a-z0-9_-]{{1,64}}+)?{_AT}"
        rf"[a-z0-9-]{{1,63}}(?:(?:{_DOT}|\.)[a-z]{{2,24}}){{1,3}}\b",
        sign=r"(?i)[\[({]at[\])}]| at [\w-]+(?:\.\w| ?[ \[({]dot)",
        usual=r"(?i).*([\[({]at[\])}]|\bdot\b).*",
        cues=_EMAIL_CUES,
    ),
    "ipv6": SpanKind(
        r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?![\w:])",
        sign=":[0-9A-Fa-f]",
        is_valid=_is_ipv6,
        cues=_HOST_CUES,
    ),
    # Card numbers under 16 digits, and those the base pattern misses because they are adjacent to another number.
    "other_card": SpanKind(
        r"\b(?:3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5}|[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        usual=r"3[47][0-9]{2}[ -].*",
        is_valid=lambda value: _passes_luhn(_extract_digits(value)),
        cues=_CARD_CUES,
    ),
    "iban": SpanKind(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        is_valid=_is_iban,
        cues="account bank compte cuenta iban konto transfer",
    ),
    "national_id": SpanKind(
        r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        usual=r"[0-9-]+",
        is_valid=_is_social_security_number,
        cues="security social ssn taxpayer",
    ),
    "street_address": SpanKind(
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}"
        rf"|\b\p{{Lu}}\p{{Ll}}{{2,24}}(?:straße|strasse|weg|gasse|platz) [0-9]{{1,4}}\b",
        usual=r"\D+ [0-9]+",
        cues="address adresse dirección lives living resides ship wohnt",
    ),
    "birth_date": SpanKind(
        r"\b(?:[0-9]{1,2}([./-])[0-9]{1,2}\1(?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})\b",
        cues="birth birthday born dob geboren nacida nacido née",
    ),
    "secret": SpanKind(
        r"(?<![\w+/-])(?=[\w+/-]*[0-9])(?=[\w+/-]*[A-Za-z])[A-Za-z0-9_+/-]{16,}+={0,2}(?![\w+/-])",
        usual=r"(AKIA|AIza|gh[pousr]_|sk[_-]|xox[abp]-).*",
        lookalike=r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|.*/[a-z]{3,}/.*",
        cues="apikey bearer key passwd password secret token",
    ),
}

KINDS = BASE_KINDS | LEARNED_KINDS
_PATTERNS = {name: regex.compile(kind.pattern) for name, kind in KINDS.items()}
_PREFILTER_PATTERNS = {kind.sign: re.compile(kind.sign) for kind in KINDS.values()}


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the leftmost matches, kind by kind. Within a kind, only names can overlap, as in "Dear Ann Lee"."""
    matched_prefilters = {
        prefilter
        for prefilter, pattern in _PREFILTER_PATTERNS.items()
        if pattern.search(text)
    }
    for name, kind in KINDS.items():
        if kind.sign not in matched_prefilters:
            continue
        for match in _PATTERNS[name].finditer(text, overlapped=name == "name"):
            if (
                name in LEARNED_KINDS
                or kind.is_valid is None
                or kind.is_valid(match[0])
            ):
                start, end = match.span()
                preceding_words = _WORD_PATTERN.findall(
                    text[max(0, start - 48) : start].lower()
                )
                yield Candidate(name, start, end, match[0], preceding_words[-3:])


def _label_by_format(span: Candidate) -> int:
    kind = KINDS[span.kind]
    if kind.lookalike and re.fullmatch(kind.lookalike, span.value):
        return -1
    return int(bool(kind.usual and re.fullmatch(kind.usual, span.value)))


def _label_by_validity(span: Candidate) -> int:
    is_valid = KINDS[span.kind].is_valid
    if is_valid is None:
        return 0
    return 1 if is_valid(span.value) else -1


def _listed(word: str | None, gazetteer: frozenset[str] | None) -> int:
    if gazetteer is None:
        return 0
    return 1 if word in gazetteer else -int(word in gazetteers.COMMON_WORDS)


def _label_by_first_word(span: Candidate) -> int:
    return _listed(next(iter(span.words), None), gazetteers.FIRST_WORDS.get(span.kind))


def _label_by_last_word(span: Candidate) -> int:
    return _listed(
        next(reversed(span.words), None), gazetteers.LAST_WORDS.get(span.kind)
    )


def _label_by_context(span: Candidate) -> int:
    cues = KINDS[span.kind].cues.split()
    for word in reversed(span.before):
        if word in cues:
            return 1
        if word in gazetteers.NON_PII_CUES:
            return -1
    return 0


LABELERS: dict[str, Callable[[Candidate], int]] = {
    "regex_form": _label_by_format,
    "regex_validity": _label_by_validity,
    "gazetteer_first_word": _label_by_first_word,
    "gazetteer_last_word": _label_by_last_word,
    "context": _label_by_context,
}
