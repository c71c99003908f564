"""PII candidate patterns and the labeling functions (labelers) that vote on their matches.

The expressions read a candidate's ``kind`` and ``value`` columns and its ``before`` and ``after``
context. A labeler returns 1 for PII, -1 for non-PII and 0 to abstain.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    conv,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    split,
    substring,
    transform,
    translate,
    when,
)

# PII kinds whose well-formed matches are always reported.
BASE_KINDS = ("email", "ip", "card", "phone")

# Quantifiers are possessive and matches cannot start inside a character run. This gives the same
# matches as the backtracking patterns, but in linear time and without recursion on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "spelled_email": (
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
    ),
    "local_phone": r"(?<!\d)(?:\(\d{2,4}\) ?|\d{3,4}[ .-])\d{3,4}[ .-]\d{4}(?!\d)",
    "ipv6": r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
    "national_id": r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?(?!\w)",
    "credential": r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
    "address": r"(?<!\w)[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,4}+",
    "person": r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?!\p{L}| \p{Lu}\p{Ll})",
}

# Positive gazetteers: words and prefixes commonly found in each kind of PII.
_GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Francisco François Hans Isabel James Jane Jean Jennifer John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Luis Manuel Maria María Marie Mary Michael
    Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre Priya Richard Robert
    Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang Yuki
"""
_STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
_TOP_DOMAINS = (
    "at au be br ca ch cn com de edu es eu fr gov in io it jp mx net nl org pl ru uk us"
)
_CARD_ISSUERS = "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 65"
_CALLING_CODES = (
    "1 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 7 81 82 86 90 91"
)
_IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
_KEY_PREFIXES = "AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"

# Negative gazetteers: terms that indicate an organisation, a place or a generic value.
_ROLE_MAILBOXES = (
    "admin contact help info no-reply noreply office postmaster sales support"
)
_TOLL_FREE_CODES = "800 833 844 855 866 877 888"
_NON_SURNAME_WORDS = (
    "Airport Bank City College Company Hospital Hotel Inc License Ltd School University"
)

# Context keywords that tend to appear shortly before each kind of PII.
_MAIL_CUES = "contact correo courriel e-mail email mail write"
_PHONE_CUES = "call cell fax mobile phone tel tél telefon teléfono telephone téléphone"
_HOST_CUES = "address client host ip ipv6 login"
_CUES = {
    "email": _MAIL_CUES,
    "ip": _HOST_CUES,
    "card": "amex card carte karte mastercard tarjeta visa",
    "phone": _PHONE_CUES,
    "spelled_email": _MAIL_CUES,
    "local_phone": _PHONE_CUES,
    "ipv6": _HOST_CUES,
    "national_id": "security ssn taxpayer",
    "iban": "account compte cuenta iban konto",
    "credential": "api_key apikey bearer key passwd password pwd secret token",
    "address": "address adresse dirección home live lives",
}
# Words that immediately precede a person's name or a non-PII number.
_TITLES = "dear dr frau herr madame mme monsieur mr mrs ms mx prof señor señora sr sra"
_NON_PII_NUMBER_CUES = (
    "build checksum commit hash invoice isbn md5 order part serial sha sku version"
)


def may_contain(kind: str, text: Column, has_digit: Column) -> Column:
    """Return a cheap prefilter, with no false negatives, for texts with a candidate of this kind."""
    return {
        "email": text.contains("@"),
        "phone": text.contains("+"),
        "spelled_email": text.contains("at]") | text.contains("at)"),
        "ipv6": text.contains(":"),
        "person": lit(True),
    }.get(kind, has_digit)


def well_formed() -> Column:
    """Check whether a value is valid for its kind. Return null if no check is conclusive."""
    value = col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    return _by_kind(
        {
            "email": lit(True),
            "ip": value.rlike(
                r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"
            ),
            "card": when(
                length(digits).between(14, 19), _is_luhn_valid(digits)
            ).otherwise(False),
            "phone": length(digits).between(10, 15),
            "spelled_email": lit(True),
            "local_phone": when(value.startswith("("), True),
            "ipv6": value.contains("::") | (regexp_count(value, lit(":")) == 7),
            "national_id": ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
            "iban": _iban_remainder(replace(value, lit(" "))) == 1,
        }
    )


def labeler_votes() -> dict[str, Column]:
    """Return vote expressions keyed by labeler name. Requires the ``well_formed`` column."""
    value = col("value")
    left_context = lower("before")
    positive_patterns = {
        "email": rf"\.{_regex_alternation(_TOP_DOMAINS)}$",
        "card": f"^{_regex_alternation(_CARD_ISSUERS)}.{{12}}",
        "phone": rf"^\+{_regex_alternation(_CALLING_CODES)}",
        "spelled_email": rf"\b{_regex_alternation(_TOP_DOMAINS)}$",
        "iban": f"^{_regex_alternation(_IBAN_COUNTRIES)}",
        "credential": f"^{_regex_alternation(_KEY_PREFIXES)}",
        "address": rf" .+ {_regex_alternation(_STREET_TYPES)}\b",
        "person": f"^{_regex_alternation(_GIVEN_NAMES)} ",
    }
    negative_patterns = {
        "email": f"^{_regex_alternation(_ROLE_MAILBOXES)}@",
        "ip": r"^(?:0|127|255)\.",
        "spelled_email": rf"^{_regex_alternation(_ROLE_MAILBOXES)}\b",
        "local_phone": rf"^\(?{_regex_alternation(_TOLL_FREE_CODES)}\b",
        "person": f" {_regex_alternation(_NON_SURNAME_WORDS)}$",
    }
    cue_patterns = {
        kind: rf"\b{_regex_alternation(words)}\b[^\n]{{0,16}}\z"
        for kind, words in _CUES.items()
    }
    cue_patterns["person"] = rf"\b(?:{_regex_alternation(_TITLES)}\.?|name(?::| is)) \z"
    is_embedded = left_context.rlike(r"[\w/#-]\z") | col("after").rlike(
        r"^(?:[\w/]|[.,-][0-9])"
    )
    return {
        "regex_format": coalesce(2 * col("well_formed").cast("int") - 1, lit(0)),
        "regex_placeholder": -_vote(value.rlike(r"(\w)(?:[ .-]?\1){6}|123.?45.?6.?7")),
        "regex_embedded": -_vote(is_embedded),
        "gazetteer_listed": _vote(_matches_kind_pattern(value, positive_patterns)),
        "gazetteer_impersonal": -_vote(_matches_kind_pattern(value, negative_patterns)),
        "context_cue": _vote(_matches_kind_pattern(left_context, cue_patterns)),
        "context_other_number": -_vote(
            left_context.rlike(
                rf"\b{_regex_alternation(_NON_PII_NUMBER_CUES)}\W{{1,3}}\z"
            )
        ),
    }


def shape_features() -> dict[str, Column]:
    """Return features that no labeler uses, to help the final classifier generalise."""
    value = col("value")
    return {
        "is_long": _vote(length(value) > 20),
        "has_space": _vote(value.contains(" ")),
        "opens_sentence": _vote(col("before").rlike(r"(?:^|[.!?] |\n)\z")),
    }


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _vote(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def _by_kind(values: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, value) for kind, value in values.items())
    )


def _matches_kind_pattern(text: Column, patterns: Mapping[str, str]) -> Column:
    return _by_kind({kind: text.rlike(pattern) for kind, pattern in patterns.items()})


def _is_luhn_valid(digits: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), compute_term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substring(iban, 5, 40), substring(iban, 1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder)
