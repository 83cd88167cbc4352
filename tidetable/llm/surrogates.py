"""Keyed, format-preserving surrogates for PII values.

A value is treated as a sequence of symbols, each drawn from an alphabet such as the digits, the
vowels or the female given names. The key defines a secret cyclic ordering of all values with the
same format, and a value's surrogate is its successor in that cycle. The mapping is therefore
one-to-one and never maps a value to itself.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cache
from itertools import batched

from tidetable.llm.pii_entities import (
    GIVEN_NAMES,
    STREET_NAME,
    iban_checksum,
    parse_date,
)

# Inclusive code point ranges for Hebrew, Arabic, Devanagari, Thai, Hiragana, Katakana, Han, Hangul.
_LETTER_RANGES = (
    (0x05D0, 0x05EA),
    (0x0627, 0x064A),
    (0x0915, 0x0939),
    (0x0E01, 0x0E2E),
    (0x3041, 0x3093),
    (0x30A1, 0x30F3),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)

# Sets of interchangeable characters: digits, then the vowels and consonants of each script.
_ALPHABETS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "çčłñřšž",
    "аеёиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
    *("".join(map(chr, range(first, last + 1))) for first, last in _LETTER_RANGES),
)
_ALPHABET_BY_CHAR = {
    character: alphabet for alphabet in _ALPHABETS for character in alphabet
}
_HEX_DIGITS = "0123456789abcdef"

_NAME_LISTS = [[name.lower() for name in names] for names in GIVEN_NAMES.values()]
_NAME_LIST_BY_NAME = {name: names for names in _NAME_LISTS for name in names}

# Gender-specific suffixes of Russian, Polish and Greek surnames.
_GENDERED_ENDING = re.compile(r"(?<=..)(ова?|ева?|ина?|ский|ская|sk[ia]|ος|ης|ου)$")

# Value ranges of one-, two- and three-digit IPv4 octets.
_OCTET_RANGES = (range(10), range(10, 100), range(100, 256))

_DIALLING_PREFIX = re.compile(r"\+[17]|\+\d{2,3}(?=\D)|\+\d\d|0|1-|")
_SUBSCRIBER_DIGITS = 7
_FEISTEL_ROUNDS = 8
_BLOCK_ITEMS = 64

# Related Unicode letters usually fall within a page of this many code points.
_UNICODE_PAGE_SIZE = 128


@cache
def _get_alphabet(character: str) -> str | None:
    """Return the substitution alphabet for a lowercase letter or digit, or None if it has none.

    Without a predefined alphabet, use the characters of the same class in the same Unicode page.
    """
    if character in _ALPHABET_BY_CHAR:
        return _ALPHABET_BY_CHAR[character]
    if len(character) > 1 or not (char_class := _classify_character(character)):
        return None
    page_start = ord(character) // _UNICODE_PAGE_SIZE * _UNICODE_PAGE_SIZE
    page_chars = map(chr, range(page_start, page_start + _UNICODE_PAGE_SIZE))
    return "".join(
        c
        for c in page_chars
        if c not in _ALPHABET_BY_CHAR and _classify_character(c) == char_class
    )


def _classify_character(character: str) -> tuple[str, str, bool] | None:
    """Return ``(script, category, has_uppercase)`` for a lowercase letter or digit, else None."""
    category = unicodedata.category(character)
    uppercase = character.upper()
    if category not in ("Ll", "Lo", "Nd") or uppercase.lower() != character:
        return None
    return (
        unicodedata.name(character, "").partition(" ")[0],
        category,
        uppercase != character,
    )


@dataclass(frozen=True)
class SurrogateGenerator:
    """Generates surrogates under ``key``, advancing ``step`` positions along each cycle."""

    key: bytes = field(repr=False)
    step: int = 1

    def of(self, kind: str, value: str) -> str:
        """Return the surrogate for a value. Case and separators do not affect the mapping."""
        return getattr(self, f"_{kind}")(value)

    def _name(self, part: str) -> str:
        lowercase = part.lower()
        if lowercase in _NAME_LIST_BY_NAME:
            [name] = self._successor(
                [lowercase], [_NAME_LIST_BY_NAME[lowercase]], "given name"
            )
            return (
                name.upper()
                if part.isupper()
                else name.title() if part.istitle() else name
            )
        stem_length = (
            len(_GENDERED_ENDING.sub("", lowercase)) - len(lowercase) + len(part)
        )
        name = self._scramble(part[:stem_length], "name") + part[stem_length:]
        # Known given names are already surrogates for each other, so skip them to avoid collisions.
        while name.lower() in _NAME_LIST_BY_NAME:
            name = self._scramble(name[:stem_length], "name") + part[stem_length:]
        return name

    def _email(self, address: str) -> str:
        """Replace each word as a name, so the address still matches its owner's surrogate name."""
        mailbox, tld = address.rsplit(".", 1)
        owner_context = re.sub(r"\d", "", address.lower())
        mailbox = re.sub(r"[^\W\d_]+", lambda match: self._name(match[0]), mailbox)
        local_part, domain = mailbox.split("@")
        return f"{self._digits(local_part, owner_context)}@{self._digits(domain, 'domain')}.{tld}"

    def _address(self, address: str) -> str:
        """Replace an address, preserving the street type and the length of the house number."""
        prefix, number, suffix = re.split(r"([0-9]+)", address)
        number_range = range(10 ** (len(number) - 1), 10 ** len(number))
        [new_number] = self._successor(
            [int(number)], [number_range], " ".join(STREET_NAME.findall(address))
        )
        return STREET_NAME.sub(
            lambda match: self._name(match[0]), f"{prefix}{new_number}{suffix}"
        )

    def _birth_date(self, text: str) -> str:
        """Return another valid date in the same decade, so that the age stays plausible."""
        birth_date, date_format = parse_date(text)
        decade = range(
            *(date(birth_date.year // 10 * 10 + n, 1, 1).toordinal() for n in (0, 10))
        )
        [new_ordinal] = self._successor(
            [birth_date.toordinal()], [decade], "birth date"
        )
        return date.fromordinal(new_ordinal).strftime(date_format)

    def _phone(self, number: str) -> str:
        """Preserve the country code or leading zero, and replace the rest independently of it."""
        prefix = _DIALLING_PREFIX.match(number)[0]
        digits = re.sub(r"\D", "", number[len(prefix) :])
        area_code = digits[:-_SUBSCRIBER_DIGITS]
        subscriber = digits[-_SUBSCRIBER_DIGITS:]
        alphabets = [
            "01" if area_code[:1] in "01" else "23456789",
            *[string.digits] * len(area_code),
        ]
        area_code = "".join(
            self._successor(area_code, alphabets[: len(area_code)], subscriber)
        )
        return prefix + _replace_digits(
            number[len(prefix) :], area_code + self._scramble(subscriber, "phone")
        )

    def _card(self, number: str) -> str:
        """Replace a card number, preserving the first (network) digit and the Luhn checksum."""
        digits = re.sub(r"\D", "", number)
        payload = digits[0] + self._scramble(digits[1:-1], "card")
        return _replace_digits(
            number,
            f"{payload}{(luhn_checksum(digits) - luhn_checksum(payload + '0')) % 10}",
        )

    def _iban(self, number: str) -> str:
        country = number[:2]
        account = self._scramble(number[4:], "iban")
        check_digits = 98 - iban_checksum(f"{country}00{account.replace(' ', '')}")
        return f"{country}{check_digits:02d}{account}"

    def _ssn(self, number: str) -> str:
        return self._scramble(number, "ssn")

    def _ipv4(self, address: str) -> str:
        parts = address.split(".")
        octets = [int(octet) for octet in parts]
        new_octets = self._successor(
            octets, [_OCTET_RANGES[len(str(n)) - 1] for n in octets], "ipv4"
        )
        return ".".join(
            str(octet).zfill(len(part)) for octet, part in zip(new_octets, parts)
        )

    def _ipv6(self, address: str) -> str:
        return self._secret(address)

    def _secret(self, secret: str) -> str:
        if not re.fullmatch(r"[0-9a-f:-]+|[0-9A-F:-]+", secret) or secret.isdigit():
            return self._scramble(secret, "secret")
        surrogate = self._scramble(
            secret.lower(), "hex", dict.fromkeys(_HEX_DIGITS, _HEX_DIGITS).get
        )
        return surrogate.upper() if secret.isupper() else surrogate

    def _digits(self, text: str, context: str) -> str:
        return self._scramble(
            text, context, dict.fromkeys(string.digits, string.digits).get
        )

    def _scramble(
        self,
        text: str,
        context: str,
        get_alphabet: Callable[[str], str | None] = _get_alphabet,
    ) -> str:
        """Replace characters that have an alphabet, preserving case. Leave the rest unchanged."""
        characters = list(text)
        positions = [
            position
            for position, character in enumerate(text)
            if get_alphabet(character.lower())
        ]
        for block in batched(positions, _BLOCK_ITEMS):
            old_chars = [text[position].lower() for position in block]
            new_chars = self._successor(
                old_chars, list(map(get_alphabet, old_chars)), context
            )
            for position, character in zip(block, new_chars):
                characters[position] = (
                    character.upper() if text[position].isupper() else character
                )
        return "".join(characters)

    def _successor(
        self, symbols: Sequence, alphabets: Sequence[Sequence], context: str
    ) -> list:
        number = 0
        domain_size = math.prod(map(len, alphabets))
        for symbol, alphabet in zip(symbols, alphabets):
            number = number * len(alphabet) + alphabet.index(symbol)
        position = self._permute(number, domain_size, context)
        number = self._permute(
            (position + self.step) % domain_size, domain_size, context, backwards=True
        )
        new_symbols = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            new_symbols.append(alphabet[index])
        return new_symbols[::-1]

    def _permute(
        self, number: int, domain_size: int, context: str, backwards: bool = False
    ) -> int:
        """Apply a keyed permutation of ``range(domain_size)`` (Feistel network, cycle walking)."""
        modulus = math.isqrt(domain_size - 1) + 1
        seed = hashlib.sha256(self.key).digest() + f"{context}/{domain_size}/".encode()

        def round_function(round_index: int, half: int) -> int:
            digest = hashlib.shake_256(seed + f"{round_index}/{half}".encode())
            return int.from_bytes(digest.digest(modulus.bit_length() // 8 + 8))

        while True:
            left, right = divmod(number, modulus)
            for round_index in range(_FEISTEL_ROUNDS):
                if backwards:
                    left, right = (
                        right - round_function(_FEISTEL_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            number = left * modulus + right
            if number < domain_size:
                return number


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum of a card number, which is 0 if the number is valid."""
    reversed_digits = [int(digit) for digit in reversed(digits)]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * n, 10)) for n in reversed_digits[1::2])
    ) % 10


def _replace_digits(template: str, digits: str) -> str:
    """Replace the digits in ``template`` with ``digits``, in order."""
    digit_iter = iter(digits)
    return re.sub(r"\d", lambda _: next(digit_iter), template)
