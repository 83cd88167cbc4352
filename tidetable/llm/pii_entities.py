"""Detect PII and secrets in text."""

from __future__ import annotations

import ipaddress
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, datetime
from typing import NamedTuple

import regex

# Common given names by script and gender. A surrogate comes from the same list as the original.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Ana Anna Barbara Camille Carmen Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda
        Lisa Lucía Maria María Marie Mary Monika Nathalie Olivia Patricia Petra Sabine Sarah Sophie
        Susan""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Antonio Bob Carlos Charles Daniel David
        François Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael
        Miguel Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas William
        Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics in English, German, French and Spanish.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Madame Mme Monsieur Señor Señora Sr Sra".split()
)

# Particles that can precede a surname or street name.
_NAME_PARTICLE = (
    "(?:(?:van[ ]der|van[ ]den|van|von[ ]der|von|de[ ]la|de|del|des|du|da|di)[ ])?"
)

# Street types in English, German, French and Spanish.
_STREET_EN = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd"
_STREET_DE = "[Ss]traße|[Ss]trasse|[Gg]asse|[Aa]llee|[Ww]eg"
_STREET_FR = "[Rr]ue|avenue|boulevard|impasse"
_STREET_ES = "[Cc]alle|[Aa]venida|[Pp]aseo"

# Date-of-birth keywords in the same languages, and date formats in the order they are tried.
_BIRTH_KEYWORDS = (
    r"born|born\ on|date\ of\ birth|dob|geboren\ am|née?\ le|nacid[oa]\ el"
)
_DATE_FORMATS = ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y")

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_SECRET_NAMES = "token|secret|password|passwd|api[_-]?key|access[_-]?key"
_KEY_PREFIXES = "AKIA|ghp_|gho_|sk-|sk_live_|xox[bp]-"

# Detecting any entity requires a match of this prefilter, so non-matching lines can be skipped.
PREFILTER_PATTERN = (
    rf"[0-9@]|::|(?i:{_SECRET_NAMES})|{_KEY_PREFIXES}|Bearer |eyJ|PRIVATE KEY"
    rf"|(?:{'|'.join([*TITLES, *_ALL_GIVEN_NAMES])})\.? {_NAME_PARTICLE}\p{{Lu}}"
)

_PROPER_NOUN = r"\p{Lu}\p{Ll}+"
_HOUSE_NUMBER = r"[1-9][0-9]{0,4}[A-Za-z]?\b"
_IPV4 = r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"
_GROUPED_CARD = r"[0-9]{4}(?:[ -][0-9]{4}){3}"
_HAS_DIGIT = r"""(?=[^\s"']{0,500}[0-9])"""
# Signed tokens consist of several dot-separated segments.
_KEY_PARTS = r"[\w+/=-]{8,}(?:\.[\w+/=-]{8,})*"
_PHONE_DIGIT = r"[ .()-]{0,2}[0-9]"
# International phone numbers vary in length, so stop the match before it consumes the next value.
_NEXT_VALUE = rf"\ (?:{_IPV4}|{_GROUPED_CARD})(?![ .-]?[0-9])"

# Earlier patterns take precedence at the same position. Each captures its value in a group named
# after the entity kind.
_PATTERNS = {
    "secret": rf"""(?i:password|passwd)\ ?[:=]\ ?{_HAS_DIGIT}(?P<secret>[^\s"',;]{{5,}}\w)
                 | (?i:{_SECRET_NAMES})["']?\ ?[:=]\ ?
                   (?:["'](?P<secret>[^\s"']{{6,}})|{_HAS_DIGIT}(?P<secret>{_KEY_PARTS}))
                 | \b(?:{_KEY_PREFIXES})(?P<secret>[\w-]{{16,}})
                 | \bBearer\ (?=[\w+/=-]{{16}})(?P<secret>{_KEY_PARTS})
                 | (?<![\w-])(?P<secret>eyJ[\w-]{{8,}}+(?:\.[\w-]{{8,}}+){{2}})
                 | ://[^\s:/@]*+:(?P<secret>[^\s/@]++)@""",
    "email": r"(?<![\w.+-])[.+-]*+(?P<email>[\w.+-]++@(?:[\w-]++\.)+\p{L}{2,})",
    "iban": r"\b(?P<iban>[A-Z]{2}[0-9]{2}(?:\ ?[A-Z0-9]{4}){3,7}(?:\ ?[0-9]{1,3})?)\b",
    "card": rf"""(?<![\w+]|[0-9][.,])(?P<card>[0-9]{{16}} | [3-6][0-9]{{12,18}}
                 | {_GROUPED_CARD} | 3[0-9]{{3}}[ -][0-9]{{6}}[ -][0-9]{{5}})\b""",
    "ssn": r"(?<![\w-])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
    "ipv4": rf"(?<!\w|[0-9]\.)(?P<ipv4>{_IPV4})(?!\w|\.[0-9])",
    "ipv6": r"(?<![\w:])(?P<ipv6>[0-9a-fA-F]{4}(?::[0-9a-fA-F]{0,4}){2,7})(?![\w:])",
    "phone": rf"""(?<![\w+])(?P<phone>
                   (?:\+1[ .-]?|1-)?\([0-9]{{3}}\)\ ?[0-9]{{3}}[ .-][0-9]{{4}}
                 | (?:\+1[ .-]?|1-)?[0-9]{{3}}[ .-][0-9]{{3}}[.-][0-9]{{4}}
                 | \+[1-9](?:{_PHONE_DIGIT}){{7}}(?:(?!{_NEXT_VALUE}){_PHONE_DIGIT}){{0,7}}
                 | 0[1-9](?:[ .][0-9]{{2}}){{4}}
                 | 0[1-9][0-9]{{1,3}}[ /-][0-9]{{3,4}}\ ?[0-9]{{3,4}})\b""",
    "address": rf"""(?<![\w.,-])(?P<address>
                     {_HOUSE_NUMBER}\ (?:{_PROPER_NOUN}\ ){{1,3}}(?:{_STREET_EN})
                   | {_HOUSE_NUMBER},?\ (?:{_STREET_FR})\ {_NAME_PARTICLE}{_PROPER_NOUN}(?:[ -]{_PROPER_NOUN})?
                   | (?: {_PROPER_NOUN}[ -]?(?:{_STREET_DE})
                       | (?:{_STREET_ES})\ {_NAME_PARTICLE}{_PROPER_NOUN}(?:\ {_PROPER_NOUN})?,?
                     )\ {_HOUSE_NUMBER}(?![ .,-][0-9]))\b""",
    "birth_date": rf"""\b(?i:{_BIRTH_KEYWORDS}):?\ (?P<birth_date>
                        (?:19|20)[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}
                      | [0-9]{{2}}[./][0-9]{{2}}[./](?:19|20)[0-9]{{2}})\b""",
}
_STRUCTURED_ENTITY = regex.compile("|".join(_PATTERNS.values()), regex.VERBOSE)

# Captures the body lines of a PEM private key. Newlines may be escaped if it is embedded in JSON.
_PRIVATE_KEY = regex.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:(?:[\r\n]|\\[rn])++[ \t]*+(?P<line>[A-Za-z0-9+/]++)=*+(?![ .,]\w))+"
)

# Matches the street name within an address, excluding the street type.
STREET_NAME = regex.compile(
    rf"\b(?!(?:{_STREET_EN}|{_STREET_DE}|{_STREET_FR}|{_STREET_ES})\b)"
    rf"{_PROPER_NOUN}?(?=(?:{_STREET_DE})?\b)"
)

_NAME_WORD = r"(?:\p{Lu}(?:'\p{Lu}|\p{Ll}+\p{Lu})?\p{Ll}+|\p{Lu}{2,})\b"
_NAME_PART = rf"(?!\L<titles>\b)(?P<part>{_NAME_WORD})"
# Bounded quantifiers keep matching linear on text that consists only of titles or initials.
_FULL_NAME = regex.compile(
    rf"\b(?:(?:\L<titles>\.? ){{1,4}}(?:{_NAME_PART} )?|(?P<part>\L<given>) )"
    rf"(?:(?P<part>\L<given>) |\p{{Lu}}\. ){{0,4}}{_NAME_PARTICLE}{_NAME_PART}(?:-{_NAME_PART})?",
    titles=TITLES,
    given=_ALL_GIVEN_NAMES,
)
_CAPITALIZED_WORD = regex.compile(rf"\b{_NAME_WORD}")


class Entity(NamedTuple):
    """An entity of type ``kind`` located at ``text[start:end]``."""

    start: int
    end: int
    kind: str


def find_entities(
    text: str, candidate_lines: list[tuple[int, int]] | None = None
) -> list[Entity]:
    """Return the non-overlapping entities in ``text``, sorted by position.

    A person's name is detected as a title or known given name followed by a capitalized word. Each
    name part is a separate entity, as is every other mention of it in the text, including plural
    and possessive forms ending in "s". ``candidate_lines`` optionally gives the precomputed spans
    of the lines that match ``PREFILTER_PATTERN``.
    """
    key_lines = [
        span for key in _PRIVATE_KEY.finditer(text) for span in key.spans("line")
    ]
    entities = [Entity(*span, "secret") for span in key_lines]
    name_parts = set()
    for start, end in [(0, len(text))] if candidate_lines is None else candidate_lines:
        entities.extend(_find_structured_entities(text, start, end))
        for name in _FULL_NAME.finditer(text, start, end):
            name_parts.update(part.lower() for part in name.captures("part"))
    if name_parts:
        entities.extend(_find_name_mentions(text, name_parts))

    non_overlapping: list[Entity] = []
    for entity in sorted(entities, key=lambda entity: (entity.start, -entity.end)):
        if not non_overlapping or entity.start >= non_overlapping[-1].end:
            non_overlapping.append(entity)
    return non_overlapping


def iban_checksum(iban: str) -> int:
    """Compute the mod-97 checksum of an IBAN without spaces. A valid IBAN yields 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def parse_date(text: str) -> tuple[date, str] | None:
    """Return the parsed date and its format string, or ``None`` if the date is invalid."""
    for date_format in _DATE_FORMATS:
        with suppress(ValueError):
            return datetime.strptime(text, date_format).date(), date_format
    return None


def _find_name_mentions(text: str, name_parts: set[str]) -> Iterator[Entity]:
    for word in _CAPITALIZED_WORD.finditer(text):
        for name in (word[0], word[0].removesuffix("s")):
            if name.lower() in name_parts:
                yield Entity(word.start(), word.start() + len(name), "name")
                break


def _find_structured_entities(text: str, start: int, end: int) -> Iterator[Entity]:
    for match in _STRUCTURED_ENTITY.finditer(text, start, end):
        kind = match.lastgroup
        if _is_valid_entity(kind, match[kind]):
            yield Entity(*match.span(kind), kind)


def _is_valid_entity(kind: str, value: str) -> bool:
    if kind == "ipv4":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "iban":
        return iban_checksum(value.replace(" ", "")) == 1
    if kind == "birth_date":
        return parse_date(value) is not None
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return True
