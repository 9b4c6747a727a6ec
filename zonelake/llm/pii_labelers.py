"""Labeling functions and feature extraction for candidate PII spans.

Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Labelers can be noisy because their
accuracies are estimated from the corpus.
"""

import re
from typing import NamedTuple

from zonelake.llm.pii_patterns import Span, extract_digits, passes_luhn


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common names and words in English, German, French and Spanish.
_GIVEN_NAMES = _words(
    """alice ana andrea andreas andrew anna antonio barbara carlos carmen catherine charles
    christian christopher claire daniel david elizabeth emily emma francisco françois george hans
    isabel jacques james jane javier jean jennifer jessica john josé joseph juan julia karen klaus
    laura linda lucia luis manuel maria marie martin mary matthew michael michel monika nathalie
    nicolas olivia patricia paul peter petra philippe pierre richard robert sabine sarah sophie
    stefan susan thomas ursula william wolfgang"""
)
_SURNAMES = _words(
    """anderson becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález
    hoffmann jackson johnson jones laurent lee leroy lópez martin martínez meyer miller moore
    moreau müller pérez petit rodríguez sánchez schmidt schneider schulz smith taylor thompson
    wagner weber williams wilson"""
)
_INSTITUTION_WORDS = _words(
    """airport association bank center church city college company corporation county court
    department foundation hospital hotel institute island lake library license museum park press
    public river school society states university"""
)
_STREET_WORDS = _words(
    "avenida avenue boulevard calle drive lane plaza road rue square street"
)
_STREET_SUFFIXES = ("allee", "gasse", "platz", "strasse", "straße", "weg")
_EMAIL_DOMAIN_WORDS = _words(
    "com de edu es fr gmail gmx hotmail net org outlook uk yahoo"
)
# Issuer prefixes of the major card networks and API key prefixes of common services.
_CARD_ISSUER_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
_API_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "eyJ",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Context words that indicate each kind of PII (positive cues) or a non-PII value (negative cues).
_TITLES = _words("dr frau herr madame monsieur mr mrs ms prof señor señora sr sra")
_POSITIVE_CUES = {
    "email": _words("contact correo courriel email kontakt mail write"),
    "ip": _words("address client host ip ipv"),
    "card": _words("amex card carte credit karte kreditkarte mastercard tarjeta visa"),
    "phone": _words(
        "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
    ),
    "national_id": _words("dni insurance passport security social ssn taxpayer"),
    "iban": _words("account compte cuenta iban konto transfer"),
    "secret": _words(
        "apikey bearer contraseña key passwd password passwort pwd secret token"
    ),
    "birth_date": _words("birth birthday born dob geboren nacida nacido né née"),
    "address": _words(
        "address adresse dirección habite lives living resides vive wohnt"
    ),
    "person": _TITLES
    | _words("dear name named nom nombre patient regards signed sincerely"),
}
_NEGATIVE_CUES = _words(
    """build checksum commit digest doi figure hash invoice isbn issn md order page pages price
    published released revision serial sha sku table tracking updated version"""
)

# Standard formats for each kind of PII.
_FORMATS = {
    "email": r".*[(\[]dot[)\]].*|.*\.[a-z]{2,}",
    "ip": r"(?:\w+:){7}\w+|\w{4}:.*::.*",
    "card": r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -]?)\d{6}\2\d{5}",
    "phone": r"\(\d{3}\) ?\d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}|0\d(?: \d\d){4}|0\d{2,4}[ /]\d{6,8}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "iban": r"\w{4}(?: \w{4}){3,}.*",
    "secret": r"(?=.*\d)(?=.*[A-Za-z]).{20,}",
}
_FORMATS = {kind: re.compile(pattern) for kind, pattern in _FORMATS.items()}
_LETTERS = re.compile(r"[^\W\d_]+")


class Mention(NamedTuple):
    kind: str
    value: str
    # Lowercased tokens: `words` holds those of the value, `lead` up to three that precede it.
    words: list[str]
    lead: list[str]
    before: str
    after: str

    @classmethod
    def at(cls, text: str, span: Span) -> "Mention":
        value = text[span.start : span.stop]
        before = text[max(span.start - 40, 0) : span.start]
        words = _LETTERS.findall(value.lower())
        prev_words = _LETTERS.findall(before.lower())[-3:]
        return cls(
            span.kind, value, words, prev_words, before, text[span.stop : span.stop + 1]
        )


def customary_format(mention: Mention) -> int:
    return int(
        mention.kind in _FORMATS
        and bool(_FORMATS[mention.kind].fullmatch(mention.value))
    )


def possible_value(mention: Mention) -> int:
    """Validate the value. Checksums vote either way; range and length checks only vote against."""
    match mention.kind:
        case "card":
            return 1 if passes_luhn(extract_digits(mention.value)) else -1
        case "iban":
            iban = mention.value.replace(" ", "")
            digits = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
            return 1 if int(digits) % 97 == 1 else -1
        case "national_id":
            return -bool(
                re.match(r"000|666|9|...00|.....0000", extract_digits(mention.value))
            )
        case "phone":
            return -(not re.fullmatch(r"(?!000).{7,13}", extract_digits(mention.value)))
        case "secret":
            return -mention.value.isalpha()
    return 0


def placeholder(mention: Mention) -> int:
    return -(len(mention.value) > 6 and len(set(mention.value) - set(" ().-/")) <= 2)


def inside_a_word(mention: Mention) -> int:
    return -(mention.before[-1:].isalnum() or mention.after.isalnum())


def listed_part(mention: Mention) -> int:
    words = mention.words
    match mention.kind:
        case "person":
            return int(not _GIVEN_NAMES.isdisjoint(words[:-1]))
        case "address":
            has_street = any(
                word in _STREET_WORDS or word.endswith(_STREET_SUFFIXES)
                for word in words
            )
            return 1 if has_street else -1
        case "email":
            return int(not _EMAIL_DOMAIN_WORDS.isdisjoint(words))
        case "card":
            return 1 if mention.value.startswith(_CARD_ISSUER_PREFIXES) else -1
        case "secret":
            return int(mention.value.startswith(_API_KEY_PREFIXES))
    return 0


def listed_surname(mention: Mention) -> int:
    return int(mention.kind == "person" and mention.words[-1] in _SURNAMES)


def institution(mention: Mention) -> int:
    return -(
        mention.kind == "person" and not _INSTITUTION_WORDS.isdisjoint(mention.words)
    )


def announced(mention: Mention) -> int:
    has_title = mention.kind == "person" and mention.words[0] in _TITLES
    return int(has_title or not _POSITIVE_CUES[mention.kind].isdisjoint(mention.lead))


def announced_otherwise(mention: Mention) -> int:
    return -(not _NEGATIVE_CUES.isdisjoint(mention.lead))


REGEX_LABELERS = (customary_format, possible_value, placeholder, inside_a_word)
GAZETTEER_LABELERS = (listed_part, listed_surname, institution)
CONTEXT_LABELERS = (announced, announced_otherwise)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)


def extract_span_features(text: str, span: Span) -> tuple[int, ...]:
    """Return the labeler votes for a span, followed by its length bucket and two context flags.

    Every feature has low cardinality, so the number of distinct feature vectors is bounded.
    """
    mention = Mention.at(text, span)
    length_bucket = min(len(mention.value).bit_length(), 6)
    prev_char = mention.before.rstrip(" \"'")[-1:]
    context_flags = int(prev_char in (":", "=")), int(
        prev_char in ("", ".", "!", "?", "\n")
    )
    votes = (labeler(mention) for labeler in LABELERS)
    return (*votes, length_bucket, *context_flags)
