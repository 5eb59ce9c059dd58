"""URL filtering with pattern rules, each indexed by its least frequent literal token.

A token is a sequence of ASCII letters and digits. A URL can match a rule only if it contains all of the
rule's complete tokens, so the token found in the fewest URLs is a sufficient join key. Regular expressions
are evaluated only for the resulting candidates. Rules are a DataFrame, so there is no limit on their number.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.frames import skew_aware_join, semi_join

RULE_SCHEMA = "host string, path string, verdict string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Exclude tokens next to a wildcard or at the end of a path prefix, as they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Added to every URL as the join key for rules with no literal token.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path follows up to
    ``?`` or ``#``. A rule (``host, path, verdict``) matches its host and all subdomains when its path is a prefix
    of the URL's path; ``*`` matches any characters within the host or the path. The longest rule takes precedence,
    with ties going to ``block`` and then to the last rule alphabetically. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    URLs that are null or lack ``://`` get an empty host and path. Duplicate rows are preserved, and existing
    columns with the four output names are overwritten. Rules with a null host or verdict are ignored; a null
    rule path is treated as empty.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_df = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("row"),
        _lower_ascii(F.regexp_extract(url, _URL_PARTS_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PARTS_PATTERN, 2).alias("path"),
    )
    parsed_df = parsed_df.withColumn("address", F.concat("host", "path"))
    addresses_df = parsed_df.select("address").distinct()
    tokens_df = addresses_df.withColumn(
        "token",
        F.explode(
            F.array_append(
                _extract_tokens(F.col("address"), _TOKEN_PATTERN), _CATCH_ALL_TOKEN
            )
        ),
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    best_matches_df = (
        skew_aware_join(tokens_df, index_rules(rules, tokens_df), "token", "inner")
        .filter(F.regexp_like("address", F.col("pattern")))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return skew_aware_join(parsed_df, best_matches_df, "address").select(
        "row.*", "host", "path", "best.rule", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent token in ``url_tokens``, returning ``rule, verdict, pattern, token``."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    pattern = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    rule_tokens_df = rules.dropna(subset=["host", "verdict"]).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        F.explode_outer(
            _extract_tokens(F.concat(host, F.lit("/"), path), _WHOLE_TOKEN_PATTERN)
        ).alias("token"),
    )
    token_counts_df = semi_join(
        url_tokens.groupBy("token").count(), rule_tokens_df, "token"
    )
    rarest_token = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token"))
    return (
        skew_aware_join(rule_tokens_df, token_counts_df, "token")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.coalesce(rarest_token, F.lit(_CATCH_ALL_TOKEN)).alias("token"))
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_tokens(text: Column, token_pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(token_pattern), 0))


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    return F.replace(
        F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"),
        F.lit("*"),
        F.lit(wildcard_regex),
    )
