"""Detect PII in text using regex matching, validation and context-based scoring.

Detection is a single column expression, so the corpus is scanned once with no shuffle. The
patterns use possessive quantifiers and start only at valid match boundaries. This keeps matching
linear and avoids stack overflows on long runs of digits or letters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import let, text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.25

# Words that suggest a match is sample data or a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "invoice",
    "isbn",
    "order",
    "placeholder",
    "sample",
    "serial",
    "version",
)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII.

    Attributes:
        pattern: The regex for leftmost, non-overlapping, non-empty candidate spans. Spans that fail
            validation are not rescanned.
        trigger: A simpler prefilter regex found in every candidate. Texts without it are skipped.
        confirm: Checks whether a matched string is valid.
        score: The base confidence of a validated span, before context adjustment.
        context_words: Words that raise the score if any of them appears near the match.
    """

    kind: str
    pattern: str
    trigger: str
    confirm: Callable[[Column], Column]
    score: float
    context_words: tuple[str, ...]


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Check whether an uppercase alphanumeric account number has valid ISO 7064 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _make_card_validator(
    min_length: int, max_length: int
) -> Callable[[Column], Column]:
    def is_valid_card(digits: Column) -> Column:
        return F.length(digits).between(min_length, max_length) & passes_luhn(digits)

    return lambda found: let(_extract_digits(found), is_valid_card)


def _is_ip(found: Column) -> Column:
    octet_pattern = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return F.forall(F.split(found, r"\."), lambda part: part.rlike(octet_pattern))


def _is_iban(found: Column) -> Column:
    account = F.replace(found, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod97(account)


_DIGIT_RUN = r"[0-9](?:[\x20-]?[0-9])++"
_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

# These base scores are high enough that negative context cannot lower them below MIN_SCORE.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        confirm=lambda found: F.lit(True),
        score=0.85,
        context_words=("contact", "correo", "courriel", "email", "mail", "mailto"),
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        trigger=r"[0-9]\.[0-9]",
        confirm=_is_ip,
        score=0.75,
        context_words=("address", "client", "host", "ip", "login", "server"),
    ),
    Recognizer(
        kind="card",
        pattern=_DIGIT_RUN,
        trigger="[0-9]",
        confirm=_make_card_validator(16, 19),
        score=0.8,
        context_words=_CARD_WORDS,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        trigger=r"\+",
        confirm=lambda found: F.length(_extract_digits(found)).between(8, 15),
        score=0.75,
        context_words=_PHONE_WORDS,
    ),
)

# These depend on context: IBANs are kept unless it is negative, the others only if it is positive.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        kind="iban",
        pattern=r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        r"(?![A-Za-z0-9])",
        trigger="[0-9]",
        confirm=_is_iban,
        score=0.7,
        context_words=("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        kind="short_card",
        pattern=_DIGIT_RUN,
        trigger="[0-9]",
        confirm=_make_card_validator(13, 15),
        score=0.4,
        context_words=_CARD_WORDS,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        trigger="[0-9]-",
        confirm=lambda found: ~found.rlike("^(000|666|9)|-00-|-0000"),
        score=0.4,
        context_words=("social security", "ssn", "taxpayer"),
    ),
    # Match a leading plus so that validation can reject numbers handled by the "phone" recognizer.
    Recognizer(
        kind="local_phone",
        pattern=r"[+(]?[0-9][\x20().0-9-]+[0-9]",
        trigger="[0-9]",
        confirm=lambda found: found.rlike(
            r"^(\([0-9]{2,5}\) ?|[0-9]{2,5}[ -])[0-9 -]{5,10}$"
        ),
        score=0.3,
        context_words=_PHONE_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = HIGH_CONFIDENCE_RECOGNIZERS
    + CONTEXTUAL_RECOGNIZERS,
    *,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each detection.

    Spans are ordered by recognizer and then by start. Offsets are zero-based code points, and the
    end is exclusive. Spans of different kinds may overlap. Rows are processed independently,
    including duplicates. Null or empty text has no spans, and empty input gives an empty result.
    """
    text = text_or_empty(text_column)
    spans = F.concat(
        *[_find_validated_spans(text, recognizer) for recognizer in recognizers]
    )
    return docs.withColumn(
        "spans", F.filter(spans, lambda span: span.score >= min_score)
    )


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a scored span for each match that passes validation.

    Spark does not expose match offsets, so they are computed from cumulative match and gap lengths.
    """
    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    parts = F.struct(
        matches.alias("matches"), F.split(text, recognizer.pattern).alias("gaps")
    )

    def build_spans(parts: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            found = parts.matches[i]
            fields = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(found)).alias("start"),
                end.alias("end"),
                _score_with_context(recognizer, parts.gaps[i], parts.gaps[i + 1]).alias(
                    "score"
                ),
            )
            return F.when(recognizer.confirm(found), fields)

        lengths = F.transform(
            parts.matches, lambda found, i: F.length(parts.gaps[i]) + F.length(found)
        )
        return F.filter(
            F.transform(_running_sums(lengths), build_span),
            lambda span: span.isNotNull(),
        )

    empty_spans = F.array().cast(_SPANS_SCHEMA)
    return F.when(text.rlike(recognizer.trigger), let(parts, build_spans)).otherwise(
        empty_spans
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    """Adjust the base score using context words within ``CONTEXT_CHARS`` on each side.

    The context window stops at adjacent candidate matches from the same recognizer.
    """
    window_size = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        "\n", F.right(before, window_size), F.left(after, window_size)
    )

    def contains_any(words: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast(
            "int"
        )

    evidence = contains_any(recognizer.context_words) - contains_any(
        NEGATIVE_CONTEXT_WORDS
    )
    score = F.round(recognizer.score + CONTEXT_WEIGHT * evidence, 6)
    return F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0))


def _running_sums(values: Column) -> Column:
    """Compute inclusive prefix sums by stride doubling, avoiding quadratic-time array appends."""

    def add_stride(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)
        return F.aggregate(levels, values.cast("array<int>"), add_stride)

    return let(values, scan)
