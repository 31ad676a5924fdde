"""PII candidate span generation, with format and context features for each span.

The generators favour recall, and their spans may overlap. The first four also validate their matches: a valid match
is a base span, treated as PII regardless of the model score. Every pattern is possessive or bounded and is tried only
at the start of a character run, so matching takes linear time and cannot overflow the stack on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    get,
    isnotnull,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillhouse.llm.arrays import bind_once, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone")

# Preceding keywords that indicate each kind of PII, and those that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write", "contact", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "login", "server"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telephone",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "version",
    "build",
    "ticket",
    "part",
    "sku",
    "section",
)

_CONTEXT_CHARS = 32
_MIN_CANDIDATE_LENGTH = 5

_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
_AT = r"(?i: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?i: ?[\[({]dot[\])}] ?| dot |\.)"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost non-overlapping matches of `pattern` in texts that match the cheaper `sign` prefilter."""

    kind: str
    sign: str
    pattern: str
    check: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from the value."""
    return regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """Return whether the value has 13 to 19 digits that pass the Luhn check."""

    def is_valid(digits: Column) -> Column:
        def luhn_term(position: Column) -> Column:
            digit = F.ascii(substr(digits, -position, lit(1))) - ord("0")
            return (
                when(position % 2 == 1, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        checksum = aggregate(
            sequence(lit(1), length(digits)), lit(0), lambda acc, i: acc + luhn_term(i)
        )
        return length(digits).between(13, 19) & (checksum % 10 == 0)

    return bind_once(extract_digits(value), is_valid)


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:[\[(]?\.[\])]?{_OCTET}){{3}}$")


def _has_phone_length(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", is_card_number),
    CandidateGenerator(
        "phone", "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _has_phone_length
    ),
    # Internationalized email addresses, and addresses obfuscated to evade crawlers.
    CandidateGenerator(
        "email",
        "@",
        r"(?<![\p{L}\p{N}._%+'-])[\p{L}\p{N}._%+'-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+",
    ),
    CandidateGenerator(
        "email",
        r"(?i)[\[({]at[\])}]| @ | dot ",
        rf"(?<![\p{{L}}\p{{N}}._-])[\p{{L}}\p{{N}}._-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    ),
    # Defanged IPv4 addresses (bracketed dots) and IPv6 addresses.
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]{1,3}(?:[\[(]?\.[\])]?[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    # Card and phone numbers that are mistyped, in other formats, or merged with an adjacent number.
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}(?:[0-9]{9,15}|(?:[ .-][0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{4,5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:\+?1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
    ),
)


def _has_context_keyword(span: Column, keywords: tuple[str, ...]) -> Column:
    return span["before"].rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})"
    )


def _match_count_feature(pattern: str) -> Callable[[Column], Column]:
    return lambda span: regexp_count(span["value"], lit(pattern))


FEATURES: dict[str, Callable[[Column], Column]] = {
    "kind": lambda span: span["kind"],
    "length": lambda span: span["end"] - span["start"],
    "digits": _match_count_feature("[0-9]"),
    "groups": _match_count_feature("[0-9]+"),
    "groups_of_four": _match_count_feature("(?<![0-9])[0-9]{4}(?![0-9])"),
    "years": _match_count_feature("(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"),
    "dots": _match_count_feature(r"\."),
    "dashes": _match_count_feature("-"),
    "colons": _match_count_feature(":"),
    "double_colons": _match_count_feature("::"),
    "spaces": _match_count_feature(" "),
    "brackets": _match_count_feature(r"[\[({]"),
    "spelled_marks": _match_count_feature(r"(?i)@|[\[({]at|\bdot\b"),
    "dialling_prefix": _match_count_feature(r"^(?:\+|\(?0)"),
    "top_level_domain": _match_count_feature(r"[. \])}][A-Za-z]{2,}$"),
    "luhn": lambda span: is_card_number(span["value"]),
    "octets": lambda span: _has_valid_octets(span["value"]),
    "joined_before": lambda span: span["before"].rlike(
        r"(?:[\p{L}\p{N}_]|[0-9][.,:/]|\w-)\z"
    ),
    "joined_after": lambda span: span["after"].rlike(
        r"^(?:[\p{L}\p{N}_]|[.,:/][0-9]|-\w)"
    ),
    "number_beside": lambda span: span["before"].rlike(r"[0-9)] \z")
    | span["after"].rlike("^ [0-9]"),
    "money": lambda span: span["before"].rlike(r"(?<!\S)[$€£] ?\z")
    | span["after"].rlike("^ ?(?:€|EUR|USD)"),
    "cue": lambda span: get(
        array(
            *(_has_context_keyword(span, CONTEXT_KEYWORDS[kind]) for kind in PII_KINDS)
        ),
        span["kind"],
    ),
    "other_cue": lambda span: _has_context_keyword(span, NON_PII_KEYWORDS),
}


def extract_candidates(text: Column) -> Column:
    """Return an array of candidates with `kind` (an index into `PII_KINDS`), `start`, `end`, `is_base` and `features`.

    The text must not be null. Offsets are zero-based code point positions, and `end` is exclusive.
    """

    def with_features(span: Column) -> Column:
        features = struct(
            *(
                feature(span).cast("int").alias(name)
                for name, feature in FEATURES.items()
            )
        )
        return span.dropFields("value", "before", "after").withField(
            "features", features
        )

    def run_generators(prefilter: str) -> Column:
        candidates = (
            _find_match_spans(generator, text)
            for generator in GENERATORS
            if generator.sign == prefilter
        )
        return when(text.rlike(prefilter), concat(*candidates)).otherwise(array())

    prefilters = dict.fromkeys(generator.sign for generator in GENERATORS)
    spans = F.filter(
        concat(*map(run_generators, prefilters)),
        lambda span: span["end"] - span["start"] >= _MIN_CANDIDATE_LENGTH,
    )
    return transform(spans, with_features)


def _find_match_spans(generator: CandidateGenerator, text: Column) -> Column:
    """Return a span per regex match. Spark does not expose offsets, so they are derived from match and gap lengths."""

    def build_spans(matches: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            value = get(matches["values"], i)
            return struct(
                lit(PII_KINDS.index(generator.kind)).alias("kind"),
                (end - length(value)).alias("start"),
                end.alias("end"),
                (generator.check(value) if generator.check else lit(False)).alias(
                    "is_base"
                ),
                value.alias("value"),
                right(get(matches["gaps"], i), lit(_CONTEXT_CHARS)).alias("before"),
                left(get(matches["gaps"], i + 1), lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            matches["values"],
            lambda value, i: length(get(matches["gaps"], i)) + length(value),
        )
        return transform(prefix_scan(segment_lengths, add), build_span)

    values = regexp_extract_all(text, lit(generator.pattern), 0)
    return bind_once(
        struct(values.alias("values"), split(text, generator.pattern).alias("gaps")),
        build_spans,
    )
