"""Personal data found by weak supervision, with built-in functions alone.

Regex, gazetteer and context labelers vote on every candidate in the corpus. Expectation-maximisation
infers from their agreement how reliable each one is, which turns the votes into a probability per
candidate. A logistic span classifier is trained on these probabilities and applied as an expression,
so finding and redacting need no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_prepend,
    col,
    concat,
    element_at,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    substring,
    tanh,
    transform,
    upper,
    when,
    zip_with,
)

from starloom.llm.expressions import let, prefix_scan, sanitize_text
from starloom.llm.logistic import fit_logistic, sigmoid
from starloom.llm.pii_labelers import (
    KINDS,
    VOTERS,
    find_candidates,
    extract_digits,
    compute_votes,
)

# Before any evidence, a labeler counts as right in so many of so many votes.
PRIOR_RIGHT, PRIOR_VOTES = 17, 20
# A candidate on which the votes cancel out is more likely harmless than not.
PRIOR_LOG_ODDS = -0.7
_SPAN_FEATURES = ("long", "digits_only", "starts_line", "follows_colon")
_EM_ITERATIONS = 200


def _extract_features(candidate: Column) -> Column:
    """What the span classifier sees: the votes, the kind and the ``_TRAITS``."""
    value = candidate["value"]
    before = candidate["before"]
    traits = (
        length(value) > 24,
        extract_digits(value) == value,
        before.rlike(r"(?:^|\n)\z"),
        before.rlike(r": ?\z"),
    )
    flags = [*(candidate["kind"] == kind for kind in KINDS), *traits]
    return concat(compute_votes(candidate), array(*flags).cast("array<int>"))


@dataclass(frozen=True)
class SpanClassifier:
    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    def spans(self, text: Column) -> Column:
        """The personal data of a whole text, in the order of ``start`` and then of ``KINDS``.

        A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``probability``, and says
        whether it is a ``base`` span. Those are always there; the classifier adds the candidates that it
        accepts and that lie within no other span. A null or empty text has no spans.
        """

        def judged(candidate: Column) -> Column:
            terms = zip_with(
                _extract_features(candidate),
                lit(list(self.weights)),
                lambda seen, weight: seen * weight,
            )
            log_odds = aggregate(terms, lit(0.0), lambda a, b: a + b)
            return struct(
                candidate["start"].alias("start"),
                array_position(lit(list(KINDS)), candidate["kind"]).alias("kind_order"),
                *(
                    candidate[name].alias(name)
                    for name in ("end", "kind", "byte_start", "byte_end")
                ),
                (candidate["base"] & candidate["keeps_rule"]).alias("base"),
                ((1 + tanh(log_odds / 2)) / 2).alias("probability"),
            )

        def widest_first(span: Column) -> Column:
            return struct(
                span["start"], -span["end"], ~span["base"], span.alias("span")
            )

        def uncovered(spans: Column) -> Column:
            def beyond(reach: Column) -> Column:
                return F.filter(
                    spans,
                    lambda span, at: span["base"] | (span["byte_end"] > reach[at]),
                )

            return let(_running_max_end(spans), beyond)

        found = transform(find_candidates(sanitize_text(text)), judged)
        accepted = F.filter(
            found, lambda span: span["base"] | (span["probability"] > 0.5)
        )
        return sort_array(
            let(sort_array(transform(accepted, widest_first))["span"], uncovered)
        )


def _running_max_end(spans: Column) -> Column:
    """The last byte that the spans before each one cover, and at the end that of them all."""
    return prefix_scan(array_prepend(spans["byte_end"], 0), lambda a, b: greatest(a, b))


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each labeler's chance of being right when it votes, from how often each pattern of votes occurs.

    A lone vote says nothing about its labeler. No labeler is taken to be worse than chance, which rules
    out the mirror image of the solution, in which all are wrong together.
    """
    counts = counts * (np.count_nonzero(patterns, axis=1) > 1)
    reliabilities = np.full(patterns.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(_EM_ITERATIONS):
        personal = sigmoid(patterns @ _log_odds(reliabilities))
        right = (counts * personal) @ (patterns > 0) + (counts * (1 - personal)) @ (
            patterns < 0
        )
        reliabilities = (
            (right + PRIOR_RIGHT) / (counts @ (patterns != 0) + PRIOR_VOTES)
        ).clip(0.5, 0.99)
    return reliabilities


def _log_odds(chances: np.ndarray) -> np.ndarray:
    return np.log(chances / (1 - chances))


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Learn from every candidate in every ``text``, repeats included, without any labels.

    Candidates with the same evidence are counted together. What is collected is therefore bounded by the
    labelers, at under 50,000 rows, and not by the corpus. With no candidates, the priors alone decide.
    """
    listed = docs.select(
        explode_outer(find_candidates(sanitize_text("text"))).alias("candidate")
    )
    evidence = when(isnotnull("candidate"), _extract_features(col("candidate")))
    tallies = sorted(
        row for row in listed.groupBy(evidence).count().collect() if row[0]
    )
    width = len(VOTERS) + len(KINDS) + len(_SPAN_FEATURES)
    seen = np.array([row[0] for row in tallies], float).reshape(-1, width)
    counts = np.array([row[1] for row in tallies], float)
    reliabilities = estimate_reliabilities(seen[:, : len(VOTERS)], counts)

    # One example per kind and vote keeps the weights sound for those that this corpus never shows.
    single = np.eye(width)
    lone_votes = [np.zeros(width), *single[: len(VOTERS)], *-single[: len(VOTERS)]]
    assumed = [
        kind + vote
        for kind in single[len(VOTERS) : -len(_SPAN_FEATURES)]
        for vote in lone_votes
    ]
    examples = np.vstack([seen, assumed])
    targets = sigmoid(
        PRIOR_LOG_ODDS + examples[:, : len(VOTERS)] @ _log_odds(reliabilities)
    )
    weights = fit_logistic(
        examples, targets, np.concatenate([counts, np.ones(len(assumed))]), penalty=0.1
    )
    return SpanClassifier(
        dict(zip(VOTERS, reliabilities.tolist())), tuple(weights.tolist())
    )


def redact_text(text: Column, classifier: SpanClassifier) -> Column:
    """The text with a placeholder such as ``[EMAIL]`` for each span; no part of overlapping spans remains.

    A text without spans, null included, is returned as it is.
    """

    def rebuilt(spans: Column, reach: Column, data: Column) -> Column:
        def through(span: Column, at: Column) -> Column:
            gap = substring(data, reach[at] + 1, span["byte_start"] - reach[at]).cast(
                "string"
            )
            return when(
                span["byte_end"] > reach[at],
                concat(gap, lit("["), upper(span["kind"]), lit("]")),
            )

        rest = substr(data, element_at(reach, -1) + 1).cast("string")
        return concat(array_join(transform(spans, through), ""), rest)

    def without(spans: Column) -> Column:
        # Bytes can be cut anywhere at once, whereas code points are counted from the start for every cut.
        data = sanitize_text(text).cast("binary")
        changed = let(
            _running_max_end(spans),
            lambda reach: let(data, lambda bound: rebuilt(spans, reach, bound)),
        )
        return when(size(spans) > 0, changed).otherwise(text)

    return let(classifier.spans(text), without)


def redact_documents(docs: DataFrame) -> DataFrame:
    """All rows and columns, with ``text`` redacted by a classifier fitted on these rows.

    If there is an ``n_chars``, it follows a text that changes. Rows without personal data, null and empty
    texts among them, stay exactly as they are, and so do repeats and all other columns.
    """
    both = struct(
        redact_text(col("text"), fit_span_classifier(docs)).alias("new"),
        col("text").alias("old"),
    )
    values = {"text": col("text.new")}
    if "n_chars" in docs.columns:
        values["n_chars"] = expr("IF(text.new != text.old, length(text.new), n_chars)")
    return docs.withColumn("text", both).withColumns(values)
