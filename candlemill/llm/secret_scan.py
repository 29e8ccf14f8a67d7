"""Detect credentials in text using known patterns and a randomness score.

All logic is expressed as row-level built-in functions, so no shuffle is needed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.randomness import RandomnessModel
from candlemill.llm.text import sanitise_utf8, bind_once

# Classify a string as random only if it is over 20,000 times more likely under the random model.
MIN_LOG_ODDS = 10.0
RANDOM_KIND = "random"


class SecretRule(NamedTuple):
    """A regex ``pattern`` whose trailing ``group`` captures a secret of at least ``min_chars``."""

    pattern: str
    group: int = 0
    min_chars: int = 1


# Rules by secret kind. Their order breaks ties between secrets with the same start offset.
SECRET_RULES = {
    "assign": SecretRule(
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    "access": SecretRule("AKIA[A-Z0-9]{16,}"),
    "hex": SecretRule("[0-9a-f]{24,}"),
    RANDOM_KIND: SecretRule("[A-Za-z0-9+/_-]{16,}={0,2}"),
}


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_odds: float = MIN_LOG_ODDS
) -> DataFrame:
    """Scan each ``text`` and add a ``secrets`` array of ``kind``, ``start``, ``end``, ``log_odds``.

    The kinds are ``assign`` (a value assigned to a password, token or key), ``access`` (a cloud
    access key ID), ``hex`` (a long hexadecimal string) and ``random`` (any long token that scores
    at least ``min_log_odds``). The first three are reported regardless of their score. Each kind
    is matched independently, left to right and without overlap, so spans of different kinds may
    overlap. Offsets are zero-based code points with an exclusive end, and secrets are sorted by
    start, then kind. ``match_start`` is the offset of the full match: the keyword for an
    assignment, and equal to ``start`` otherwise.

    Null and empty texts yield no secrets. All rows and columns are preserved, including duplicates
    and rows with nulls, but an existing ``secrets`` column is overwritten.
    """

    def apply_rule(text: Column, order: int, kind: str) -> Column:
        def to_finding(span: Column) -> Column:
            start = (span["end"] - F.length(span["value"])).alias("start")
            log_odds = model.log_odds(span["value"]).alias("log_odds")
            end, match_start = (
                span[name].alias(name) for name in ("end", "match_start")
            )
            secret = F.struct(
                F.lit(kind).alias("kind"), start, end, log_odds, match_start
            )
            return F.struct(start, F.lit(order).alias("order"), secret.alias("secret"))

        return F.transform(_find_match_spans(text, SECRET_RULES[kind]), to_finding)

    def scan_text(text: Column) -> Column:
        findings = F.concat(
            *(apply_rule(text, order, kind) for order, kind in enumerate(SECRET_RULES))
        )
        candidates = F.sort_array(findings)["secret"]
        return F.filter(
            candidates,
            lambda s: (s["kind"] != RANDOM_KIND) | (s["log_odds"] >= min_log_odds),
        )

    return docs.withColumn("secrets", bind_once(sanitise_utf8("text"), scan_text))


def _find_match_spans(text: Column, rule: SecretRule) -> Column:
    """Return the ``match_start``, ``end`` and ``value`` of each match.

    End offsets are cumulative sums of the lengths of the matches and the gaps before them.
    """
    pattern = F.lit(rule.pattern)

    def to_offsets(match: Column, end: Column) -> Column:
        return F.struct((end - F.length(match)).alias("match_start"), end.alias("end"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        values = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        spans = F.zip_with(
            values,
            F.zip_with(matches, _prefix_sums(segment_lengths), to_offsets),
            lambda value, span: span.withField("value", value),
        )
        valid_spans = F.filter(
            spans, lambda span: F.length(span["value"]) >= rule.min_chars
        )
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, pattern, 0), locate_matches)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan (1986); repeated appends would be quadratic."""

    def scan_step(sums: Column, offset: Column) -> Column:
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset)))

    def inclusive_scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
        offsets = F.transform(
            exponents, lambda exponent: F.pow(2.0, exponent).cast("int")
        )
        return F.aggregate(offsets, values, scan_step)

    return bind_once(numbers, inclusive_scan)
