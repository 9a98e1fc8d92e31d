"""PII candidate extraction and the weak-supervision labeling functions that vote on each candidate.

Patterns use possessive quantifiers and lookbehinds that anchor to the start of a run. These do not change
the matches, but keep matching linear and avoid stack overflows on very long words or digit sequences.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from starloom.llm.expressions import let, prefix_scan

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "birthday", "address", "name")
CONTEXT_CHARS = 40

# Gazetteers: common given names, mail providers, street types, and capitalised words that are not person names.
GIVEN_NAMES = (
    "Ahmed Alice Andrea Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David Elizabeth Emily "
    "Emma Fatima Francisco François George Hans Isabel James Jane Javier Jean Jennifer John José Joseph Juan Julia "
    "Jürgen Karen Klaus Laura Linda Luis Manuel Margaret Maria María Marie Mary Michael Michel Mohammed Monika "
    "Nathalie Nicolas Olivia Patricia Paul Peter Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan "
    "Susan Thomas Ursula William Wolfgang"
)
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo yandex"
)
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Road Square Street Terrace Way"
)
NON_PERSON_WORDS = (
    "Airport Avenue Bank Church College Company Foundation Hospital Institute License Museum Park Prize Road "
    "School Software Street University"
)
ROLE_MAILBOXES = "abuse admin info no-reply noreply postmaster sales support webmaster"
# Context words: titles that precede a person's name, and words that precede a non-personal identifier.
TITLES = "Dear Dr Frau Herr Madame Monsieur Mr Mrs Ms Prof Señor Señora"
NON_PII_CONTEXT_WORDS = "build doi invoice isbn order release revision section serial sku ticket tracking version"


def _alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _left_context_pattern(words: str) -> str:
    return (
        rf"(?iu)(?<!\p{{L}}){_alternation_pattern(words)}(?!\p{{L}})[^\n0-9]{{0,20}}\z"
    )


@dataclass(frozen=True)
class CandidateFinder:
    """A candidate regex, run only on texts that contain the substring ``needs``, or any digit if it is None.

    A ``base`` finder's match that passes its kind's validation rule is PII regardless of the labelers' votes.
    """

    kind: str
    pattern: str
    needs: str | None = None
    base: bool = False


_MAILBOX = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_HOST = r"[A-Za-z0-9-]++"
_WORD = r"\p{Lu}\p{Ll}++"
FINDERS = (
    CandidateFinder("email", rf"{_MAILBOX}@{_HOST}(?:\.{_HOST})++", "@", base=True),
    CandidateFinder("ip", r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}", base=True),
    CandidateFinder("card", r"[0-9](?:[ -]?[0-9])++", base=True),
    CandidateFinder("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", base=True),
    CandidateFinder(
        "email", rf"{_MAILBOX} ?\[at\] ?{_HOST}(?:(?:\.| ?\[dot\] ?){_HOST})++", "[at]"
    ),
    CandidateFinder(
        "card", r"[0-9](?<![0-9].)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
    ),
    CandidateFinder(
        "phone",
        r"(?=[+(0-9])(?<![0-9])(?:\+1 )?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateFinder("ssn", r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    CandidateFinder(
        "birthday",
        r"[0-9](?<![0-9].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
    ),
    CandidateFinder("address", rf"[0-9](?<![0-9.-].)[0-9]{{0,4}}(?: {_WORD}){{2,4}}"),
    CandidateFinder(
        "name",
        rf"(?={_WORD} \p{{Lu}})(?<!\p{{L}})(?!{_alternation_pattern(TITLES)} )"
        rf"(?:(?={_alternation_pattern(GIVEN_NAMES)} )|(?!{_WORD} (?:{_alternation_pattern(TITLES)}\b|{_alternation_pattern(GIVEN_NAMES)} \p{{Lu}})))"
        rf"{_WORD}(?: {_WORD}){{1,2}}",
        " ",
    ),
)


@dataclass(frozen=True)
class Labeler:
    """A labeling function: returns ``vote`` (1 or -1) if the kind's pattern matches the ``part`` field, else 0."""

    name: str
    vote: int
    part: str
    patterns: dict[str, str]

    def __call__(self, candidate: Column) -> Column:
        votes = {
            kind: when(candidate[self.part].rlike(regex), self.vote)
            for kind, regex in self.patterns.items()
        }
        return coalesce(_case_by_kind(candidate["kind"], votes), lit(0))


_NUMBERS = ("ip", "card", "phone", "ssn", "birthday")
REGEX_LABELERS = (
    Labeler(
        "usual_layout",
        1,
        "value",
        {"email": r"[.\]] ?[A-Za-z]{2,6}$", "phone": r"\)|[0-9]{3}-[0-9]{4}$"},
    ),
    Labeler(
        "filler_digits",
        -1,
        "value",
        dict.fromkeys(_NUMBERS, r"^\D?(\d)(?:\D{0,2}\1)++$|123\D?45\D?6\D?789"),
    ),
)
GAZETTEER_LABELERS = (
    Labeler(
        "listed",
        1,
        "value",
        {
            "email": rf"(?i)[@\]] ?{_alternation_pattern(MAIL_PROVIDERS)}\b",
            "card": r"^(?:4|5[1-5]|3[47]|6011|65)",
            "address": rf" {_alternation_pattern(STREET_TYPES)}\b",
            "name": rf"^{_alternation_pattern(GIVEN_NAMES)} ",
        },
    ),
    Labeler(
        "impersonal",
        -1,
        "value",
        {
            "email": rf"(?i)^{_alternation_pattern(ROLE_MAILBOXES)}\b",
            "ip": r"^(?:0|10|127|192\.168|255)\.",
            "phone": r"^(?:\+1 )?\(?8(?:00|66|77|88)\b",
            "name": rf"\b{_alternation_pattern(NON_PERSON_WORDS)}\b",
        },
    ),
)
CONTEXT_LABELERS = (
    Labeler(
        "introduced",
        1,
        "before",
        {
            "email": _left_context_pattern(
                "contact correo courriel email mail reach write"
            ),
            "ip": _left_context_pattern("client host ip login"),
            "card": _left_context_pattern(
                "amex card carte karte mastercard tarjeta visa"
            ),
            "phone": _left_context_pattern(
                "call cell fax mobile phone tel telefon teléfono téléphone"
            ),
            "ssn": _left_context_pattern("security ssn"),
            "birthday": _left_context_pattern(
                "birth birthday born dob geboren nacida nacido né née"
            ),
            "address": _left_context_pattern(
                "address adresse dirección live lives resides"
            ),
            "name": rf"(?:\b{_alternation_pattern(TITLES)}\.?|[Nn]ame is|[Nn]ame:|[Rr]egards,|[Ss]incerely,)\s\z",
        },
    ),
    Labeler(
        "names_a_thing",
        -1,
        "before",
        dict.fromkeys(_NUMBERS, _left_context_pattern(NON_PII_CONTEXT_WORDS)),
    ),
    Labeler(
        "inside_a_word",
        -1,
        "neighbours",
        dict.fromkeys((*_NUMBERS, "address", "name"), r"[\p{L}\p{N}_]"),
    ),
)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)
VOTERS = ("rule", *(labeler.name for labeler in LABELERS))


def compute_votes(candidate: Column) -> Column:
    """Return the votes in ``VOTERS`` order. The first comes from the kind's validation rule, or is 0 if none applies."""
    rule_vote = coalesce(2 * candidate["keeps_rule"].cast("int") - 1, lit(0))
    return array(rule_vote, *(labeler(candidate) for labeler in LABELERS))


def _case_by_kind(kind: Column, values: dict[str, Column]) -> Column:
    return reduce(
        lambda acc, name: acc.when(kind == name, values[name]),
        values,
        when(lit(False), None),
    )


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), luhn_term), lit(0), lambda a, b: a + b
        )
        % 10
        == 0
    )


def _passes_validation_rule(kind: Column, value: Column) -> Column:
    digits = extract_digits(value)
    rules = {
        "email": lit(True),
        "ip": value.rlike(
            r"^(?:(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"
        ),
        "card": when(length(digits).between(14, 19), _passes_luhn(digits)).otherwise(
            False
        ),
        "phone": when(~length(digits).between(10, 15), False).when(
            value.startswith("+"), True
        ),
        "ssn": ~value.rlike(r"^(?:000|666|9)|-00-|-0000"),
    }
    return _case_by_kind(kind, rules)


def find_candidates(text: Column) -> Column:
    """Return an array of each finder's leftmost, non-overlapping matches. The text must be valid and non-null.

    Each candidate has a ``kind``, ``value``, context, and offsets in code points and bytes (end exclusive).
    """

    def find_matches(
        finder: CandidateFinder, source: Column, has_digit: Column
    ) -> Column:
        def with_gaps(values: Column) -> Column:
            metadata = (lit(finder.kind).alias("kind"), lit(finder.base).alias("base"))
            gaps = split(source, finder.pattern)
            return when(
                size(values) > 0,
                struct(*metadata, values.alias("values"), gaps.alias("gaps")),
            )

        passes_prefilter = (
            has_digit if finder.needs is None else source.contains(finder.needs)
        )
        return when(
            passes_prefilter,
            let(regexp_extract_all(source, lit(finder.pattern), 0), with_gaps),
        )

    def run_finders(source: Column) -> Column:
        return let(
            source.rlike("[0-9]"),
            lambda has_digit: array(
                *(find_matches(f, source, has_digit) for f in FINDERS)
            ),
        )

    return flatten(transform(array_compact(let(text, run_finders)), _with_offsets))


def _with_offsets(found: Column) -> Column:
    """Add offsets from prefix sums of match and gap lengths, since Spark's regex extraction returns no positions."""
    values, gaps = found["values"], found["gaps"]

    def compute_end_offsets(length_fn) -> Column:
        return prefix_scan(
            transform(values, lambda value, i: length_fn(gaps[i]) + length_fn(value)),
            lambda a, b: a + b,
        )

    def build_candidate(
        value: Column, i: Column, end: Column, byte_end: Column
    ) -> Column:
        return struct(
            found["kind"].alias("kind"),
            found["base"].alias("base"),
            value.alias("value"),
            _passes_validation_rule(found["kind"], value).alias("keeps_rule"),
            right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
            concat(right(gaps[i], lit(1)), left(gaps[i + 1], lit(1))).alias(
                "neighbours"
            ),
            (end - length(value)).alias("start"),
            end.alias("end"),
            (byte_end - octet_length(value)).alias("byte_start"),
            byte_end.alias("byte_end"),
        )

    return let(
        array(compute_end_offsets(length), compute_end_offsets(octet_length)),
        lambda ends: transform(
            values, lambda value, i: build_candidate(value, i, ends[0][i], ends[1][i])
        ),
    )
