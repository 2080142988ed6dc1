"""Extract candidate PII spans and define the labeling functions that vote on them.

A labeler returns True for PII, False for non-PII, or None to abstain. Individual labelers can be
noisy, since the reliability of each is estimated from its agreement with the others.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

CONTEXT_CHARS = 40
CONTEXT_WORDS = 3


class Candidate(NamedTuple):
    """A candidate span with code point offsets and lowercased context words, nearest first."""

    kind: str
    start: int
    end: int
    value: str
    certain: bool
    before: list[str]
    after: list[str]


Labeler = Callable[[Candidate], bool | None]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


def _is_card(value: str, least_digits: int = 16) -> bool:
    return least_digits <= len(digits := _extract_digits(value)) <= 19 and _passes_luhn(
        digits
    )


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


class PiiPattern:
    """A regex for one kind of PII. Matches that pass ``validator`` are marked as certain.

    ``prefilter`` is a cheap regex for something every match contains; texts without it are skipped.
    If the pattern starts with an unbounded repetition of a character class, pass that class as
    ``run``. The search then skips mid-run positions, which finds the same matches in linear time.
    """

    def __init__(
        self,
        kind: str,
        prefilter: str,
        pattern: str,
        validator: Callable[[str], bool] | None = None,
        run: str | None = None,
    ):
        self.kind = kind
        self.sign = prefilter
        self._proof = validator
        self._here = re.compile(pattern)
        self._later = re.compile(f"(?<!{run}){pattern}" if run else pattern)

    def candidates(self, text: str) -> Iterator[Candidate]:
        """Yield a candidate for each non-overlapping match, from left to right."""
        end = 0
        while match := self._here.match(text, end) or self._later.search(text, end):
            yield _build_candidate(
                self.kind, match, bool(self._proof and self._proof(match[0]))
            )
            end = match.end()


# Card number prefixes of major issuers and API key prefixes of well-known services.
CARD_PREFIXES = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "65",
)
KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-")

_DIGIT = "[0-9]"
_KEY_PREFIX = "|".join(KEY_PREFIXES)
_AREA_CODE = r"(?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_NAME = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,19}"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"

STRICT_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        rf"{_EMAIL_LOCAL_CHAR}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        run=_EMAIL_LOCAL_CHAR,
    ),
    PiiPattern("ip", _DIGIT, r"[0-9]+(?:\.[0-9]+){3}", _is_ip, run=_DIGIT),
    PiiPattern("card", _DIGIT, r"[0-9](?:[ -]?[0-9])+", _is_card),
    PiiPattern("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
LOOSE_PATTERNS = (
    PiiPattern(
        "email", r"at[\])]", rf"\b[\w.]{{1,64}} ?[\[(]at[\])] ?[\w-]+(?:{_DOT}[\w-]+)+"
    ),
    PiiPattern("ip", ":", r"\b(?:[0-9A-Fa-f]{1,4}::?){3,7}[0-9A-Fa-f]{1,4}\b"),
    PiiPattern("card", _DIGIT, r"\b[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b"),
    PiiPattern("phone", _DIGIT, _AREA_CODE + r"[0-9]{3}[ .-][0-9]{4}\b"),
    PiiPattern("national_id", _DIGIT, r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    PiiPattern(
        "iban",
        _DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    PiiPattern(
        "secret",
        _DIGIT,
        r"(?<![\w-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[\w-]{20,}",
    ),
    PiiPattern("secret", _KEY_PREFIX, rf"(?<![\w-])(?:{_KEY_PREFIX})[\w-]{{16,}}"),
    PiiPattern("name", " ", rf"{_NAME} {_NAME}\b(?! [A-ZÀ-ÖØ-Þ])"),
)
PII_PATTERNS = STRICT_PATTERNS + LOOSE_PATTERNS
PII_KINDS = tuple(dict.fromkeys(pattern.kind for pattern in PII_PATTERNS))
_PREFILTER_PATTERNS = {pattern.sign for pattern in PII_PATTERNS}


def candidates(text: str) -> Iterator[Candidate]:
    """Yield matches of all patterns, deduplicated by kind, start and end. Spans may overlap."""
    matched_prefilters = {
        regex for regex in _PREFILTER_PATTERNS if re.search(regex, text)
    }
    seen = set()
    for pattern in PII_PATTERNS:
        for span in (
            pattern.candidates(text) if pattern.sign in matched_prefilters else ()
        ):
            if span[:3] not in seen:
                seen.add(span[:3])
                yield span


def _build_candidate(kind: str, match: re.Match, certain: bool) -> Candidate:
    text, (start, end) = match.string, match.span()
    before = re.findall(r"\w+", text[max(start - CONTEXT_CHARS, 0) : start].lower())[
        ::-1
    ]
    after = re.findall(r"\w+", text[end : end + CONTEXT_CHARS].lower())
    context = before[:CONTEXT_WORDS], after[:CONTEXT_WORDS]
    return Candidate(kind, start, end, match[0], certain, *context)


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = _word_set("""
    james john robert michael william david richard thomas mary patricia jennifer linda elizabeth
    susan sarah emma alice jane hans peter klaus jürgen stefan anna ursula sabine jean pierre michel
    philippe marie nathalie sophie camille josé antonio juan carlos manuel maría maria carmen ana
""")
SURNAMES = _word_set("""
    smith johnson williams brown jones miller davis wilson taylor doe müller schmidt schneider
    fischer weber meyer martin bernard dubois durand moreau dupont garcía garcia rodríguez martínez
    lópez gonzález pérez
""")
# Words common in the names of organisations, places and documents.
NON_NAME_WORDS = _word_set("""
    license licence public general software foundation commons rights reserved policy terms company
    corporation university institute street avenue city states kingdom new north south east west
""")

# Keywords that precede each kind of PII, and those that precede or follow a non-PII number or code.
PII_CONTEXT_KEYWORDS = {
    "email": _word_set("email mail contact write courriel correo"),
    "ip": _word_set("ip address host client server"),
    "card": _word_set("card visa mastercard amex karte carte tarjeta"),
    "phone": _word_set("phone call tel mobile fax telefon téléphone teléfono"),
    "national_id": _word_set("ssn social security taxpayer"),
    "iban": _word_set("iban account konto compte cuenta"),
    "secret": _word_set("token key api_key apikey secret password passwd bearer"),
    "name": _word_set(
        "mr mrs ms dr dear name signed herr frau monsieur madame señor señora"
    ),
}
NON_PII_CONTEXT_KEYWORDS = _word_set("""
    version release build commit checksum sha1 sha256 md5 isbn order invoice item page section
    copyright license licensed
""")
UNITS = _word_set("bytes kb mb gb ms km kg usd eur dollars euros percent")


def well_formed(span: Candidate) -> bool | None:
    """Pattern labeler: validate lengths, ranges and check digits."""
    if span.certain:
        return True
    match span.kind:
        case "card":
            return _is_card(span.value, least_digits=14)
        case "ip":
            return "::" in span.value or span.value.count(":") == 7
        case "phone":
            return _is_phone(span.value)
        case "national_id":
            return not re.match(r"000|666|9|...-00|.*-0000", span.value)
        case "iban":
            return _is_iban(span.value)
        case "email":
            return True
    return None


def looks_random(span: Candidate) -> bool | None:
    """Pattern labeler: use character diversity to detect keys and reject placeholder values."""
    if span.kind == "secret":
        is_varied = (
            span.value.isupper() and span.value.isalnum() and len(set(span.value)) > 8
        )
        return is_varied or len(re.findall("[0-9]+", span.value)) >= 4
    if span.kind in ("card", "phone", "national_id"):
        return None if len(set(_extract_digits(span.value))) > 2 else False
    return None


def known_prefix(span: Candidate) -> bool | None:
    """Gazetteer labeler: match known card issuer and API key prefixes."""
    if span.kind == "card":
        return len(_extract_digits(span.value)) >= 14 and span.value.startswith(
            CARD_PREFIXES
        )
    return span.kind == "secret" and span.value.startswith(KEY_PREFIXES) or None


def known_name(span: Candidate) -> bool | None:
    """Gazetteer labeler: match common given names and surnames."""
    if span.kind == "name":
        given_name, surname = span.value.lower().split()
        return given_name in GIVEN_NAMES or surname in SURNAMES
    if span.kind == "email":
        return (
            not GIVEN_NAMES.isdisjoint(re.findall("[a-z]+", span.value.lower())) or None
        )
    return None


def known_institution(span: Candidate) -> bool | None:
    """Gazetteer labeler: reject names of organisations, places and documents."""
    has_non_name_word = span.kind == "name" and not NON_NAME_WORDS.isdisjoint(
        span.value.lower().split()
    )
    return False if has_non_name_word else None


def announced(span: Candidate) -> bool | None:
    """Context labeler: accept spans preceded by a keyword for their kind of PII."""
    return not PII_CONTEXT_KEYWORDS[span.kind].isdisjoint(span.before) or None


def harmless_context(span: Candidate) -> bool | None:
    """Context labeler: reject versions, checksums, quantities and similar non-PII values."""
    is_neutral = NON_PII_CONTEXT_KEYWORDS.isdisjoint(
        span.before[:2]
    ) and UNITS.isdisjoint(span.after[:1])
    return None if is_neutral else False


LABELERS: Mapping[str, Labeler] = {
    labeler.__name__: labeler
    for labeler in (
        well_formed,
        looks_random,
        known_prefix,
        known_name,
        known_institution,
        announced,
        harmless_context,
    )
}
