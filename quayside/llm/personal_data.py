"""PII detection: regexes find candidate spans, validators check them and context adjusts the score.

The patterns use possessive quantifiers and only start at valid match boundaries. They match the
same spans as their plain forms, without backtracking or recursion on very long alphanumeric runs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import bind, document_id, text_or_empty
from quayside.llm.spans import Recognizer, find_spans

# The score adjustment for a nearby context word, and the score threshold for extended recognizers.
CONTEXT_WEIGHT = 0.3
MIN_EXTENDED_SCORE = 0.5

# Words which suggest that a number or address identifies a thing rather than a person.
_NEGATIVE_CONTEXT_WORDS = (
    "version|release|build|isbn|serial|sku|tracking|invoice|dummy|placeholder"
)
_CARD_CONTEXT_WORDS = (
    "card|credit|debit|visa|mastercard|amex|payment|cvv|expiry|karte|carte|tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|mobile|cell|call|fax|whatsapp|telefon|téléphone|teléfono"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a non-empty digit string passes the Luhn checksum used by payment cards."""

    def luhn_term(character: Column, position: Column) -> Column:
        weighted = (F.ascii(character) - ord("0")) * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an uppercase alphanumeric string passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    return bind(
        _extract_digits(value),
        lambda d: F.when(F.length(d).between(12, 19), passes_luhn(d)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    compact = F.replace(value, F.lit(" "))
    return F.length(compact).between(15, 34) & passes_mod_97(compact)


def _is_ssn(value: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000")


def _build_recognizer(
    kind: str,
    pattern: str,
    base_score: float,
    context_words: str,
    is_valid: Callable[[Column], Column] = lambda _: F.lit(True),
    needs: str | None = None,
) -> Recognizer:
    def score_match(value: Column, context: Column) -> Column:
        def context_contains(words: str) -> Column:
            return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast(
                "int"
            )

        adjustment = CONTEXT_WEIGHT * (
            context_contains(context_words) - context_contains(_NEGATIVE_CONTEXT_WORDS)
        )
        return F.when(
            is_valid(value), F.round(F.least(base_score + adjustment, F.lit(1.0)), 2)
        )

    return Recognizer(kind, pattern, score_match, needs)


BASE_RECOGNIZERS = (
    _build_recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        "email|mail|mailto|contact|courriel|correo",
        needs="@",
    ),
    _build_recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        "ip|address|host|server|client|login",
        _is_ip,
    ),
    _build_recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 0.7, _CARD_CONTEXT_WORDS, _is_card
    ),
    _build_recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, _PHONE_CONTEXT_WORDS, _is_phone
    ),
)

EXTENDED_RECOGNIZERS = (
    _build_recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        r"(?![A-Za-z0-9])",
        0.8,
        "iban|bank|account|transfer|konto|compte|cuenta",
        _is_iban,
    ),
    # Matches a card number next to other numbers, which the base pattern merges into one match.
    _build_recognizer(
        "listed_card",
        r"[2-6](?<![A-Za-z0-9.-].)[0-9]{3}(-?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![A-Za-z0-9-])",
        0.6,
        _CARD_CONTEXT_WORDS,
        _is_card,
    ),
    _build_recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.4,
        "ssn|social|taxpayer",
        _is_ssn,
    ),
    _build_recognizer(
        "local_phone",
        r"[(0-9](?<![0-9+.-].)[0-9]{2,4}(?:\) ?|[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![.-]?[0-9])",
        0.3,
        _PHONE_CONTEXT_WORDS,
        _is_phone,
    ),
)


def _with_min_score(recognizer: Recognizer, min_score: float) -> Recognizer:
    def score_match(value: Column, context: Column) -> Column:
        return bind(
            recognizer.score(value, context), lambda s: F.when(s >= min_score, s)
        )

    return Recognizer(
        recognizer.kind, recognizer.pattern, score_match, recognizer.needs
    )


def find_personal_data(
    documents: DataFrame, min_score: float = MIN_EXTENDED_SCORE
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans``, each with kind, start, end and score.

    Valid matches of the base kinds (email, ip, card and phone) are always reported. IBANs, cards in
    lists, SSNs and local phone numbers must reach ``min_score``; by default, the last two need a
    nearby context word to do so. No shuffle is required. A null or empty text has no spans.
    Returns one row per input row, including duplicates and rows without an id.
    """
    extended_recognizers = [
        _with_min_score(recognizer, min_score) for recognizer in EXTENDED_RECOGNIZERS
    ]
    # Every match contains a digit or an at sign, so skip texts that have neither.
    candidate_text = F.when(text_or_empty().rlike("[0-9@]"), text_or_empty()).otherwise(
        ""
    )
    spans = bind(
        candidate_text,
        lambda text: find_spans(text, BASE_RECOGNIZERS, extended_recognizers),
    )
    return documents.select(document_id(), spans.alias("spans"))
