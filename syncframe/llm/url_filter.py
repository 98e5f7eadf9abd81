"""Evaluate URLs against large allowlists and blocklists using only Spark SQL.

A rule is a regular expression plus the *tokens* (alphanumeric runs) that any matching URL must
contain. Each rule is indexed by whichever of its tokens is least frequent among the URLs. Joining
on token then gives each URL a few candidate rules, and only those are evaluated.

Rules are DataFrame rows, so lists can be as large as any table. Combine the outputs of
`compile_site_rules` and `compile_pattern_rules` with `unionByName`. Rules are matched against a
URL's *address*: everything after its first ``://``.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    floor,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    struct,
    translate,
    when,
)

from syncframe.llm.corpus import create_literal_df, materialize_lookup, text_or_empty
from syncframe.operators.frames import save_scratch
from syncframe.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_ANY_SUBDOMAIN = r"^(?:[^/?#]*\.)?"
_BOUNDARY = r"(?:[^a-z0-9]|\A|\z)"
# Sentinel token added to every URL, used as the join key for rules that have no tokens.
_NO_TOKEN = ""


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile (`verdict`, `host`, `path`) rows into rules that take precedence over pattern rules.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. Only the path
    is case-sensitive. A null path matches any path; rules with a null host or verdict are dropped.
    """
    host = _ascii_lower(col("host"))
    path = text_or_empty("path")
    host_end = lit(r"(?![^/?#])")
    regex = concat(
        lit(_ANY_SUBDOMAIN), _escape_regex(host), host_end, _escape_regex(path)
    )
    token_source = concat(lit("."), host, lit("/"), path)
    valid_rules = rules.filter(~path.rlike("[?#]"))
    return _compile_rules(
        valid_rules, concat(host, path), regex, token_source, is_site=True
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile (`verdict`, `pattern`) rows into rules, dropping rows with nulls.

    A pattern matches anywhere in the address, ignoring case. ``*`` matches any text, and ``^``
    matches a non-alphanumeric character or either end. A leading ``||`` anchors the pattern to the
    start of the host or of one of its parent domains.
    """
    pattern = col("pattern")
    anchored = pattern.startswith("||")
    body = _escape_regex(regexp_replace(pattern, r"^\|\|", ""))
    body = replace(replace(body, lit(r"\*"), lit(".*")), lit(r"\^"), lit(_BOUNDARY))
    regex = concat(lit("(?is)"), when(anchored, _ANY_SUBDOMAIN).otherwise(""), body)
    return _compile_rules(rules, pattern, regex, pattern, is_site=False)


def compile_rule_lists(
    spark: SparkSession, sites: Iterable[tuple] = (), patterns: Iterable[tuple] = ()
) -> DataFrame:
    """Compile short lists of (verdict, host, path) and (verdict, pattern) tuples."""
    site_rules = compile_site_rules(
        create_literal_df(spark, sites, "verdict string, host string, path string")
    )
    pattern_rules = compile_pattern_rules(
        create_literal_df(spark, patterns, "verdict string, pattern string")
    )
    return site_rules.unionByName(pattern_rules)


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `verdict` and the deciding `rule` or `pattern` for each `url`.

    Among matching rules, precedence goes to site rules, then longer rules, then block rules. If
    none matches, the verdict is `default`. A URL that is null or lacks ``://`` has an empty host
    and path. Addresses are deduplicated, so each is evaluated only once.
    """
    output_cols = ["host", "path", "rule", "verdict", "pattern"]
    after_scheme = regexp_extract(text_or_empty("url"), "(?s)://(.*)", 1)
    address = concat(
        _ascii_lower(_extract_host(after_scheme)),
        regexp_extract(after_scheme, "(?s)[/?#].*", 0),
    )
    rows = pages.drop(*output_cols).select(
        struct("*").alias("row"), address.alias("address")
    )

    tokens = regexp_extract_all(_ascii_lower(col("address")), lit("[a-z0-9]+"), 0)
    tokens = explode(array_append(array_distinct(tokens), _NO_TOKEN)).alias("token")
    postings = save_scratch(rows.select("address").distinct()).select("address", tokens)
    matches = postings.join(index_rules(rules, postings), "token").filter(
        regexp_instr("address", col("regex")) > 0
    )
    priority = struct(
        "is_site", length("name"), col("verdict") == BLOCK, "name", "verdict"
    )
    best_matches = matches.groupBy("address").agg(F.max(priority).alias("best"))

    return lookup_join(rows, best_matches, ["address"]).select(
        "row.*",
        _extract_host(col("address")).alias("host"),
        regexp_extract("address", "^[^/?#]*([^?#]*)", 1).alias("path"),
        when(col("best.is_site"), col("best.name")).alias("rule"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
        when(~col("best.is_site"), col("best.name")).alias("pattern"),
    )


def index_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per distinct rule, keyed by its least frequent `token` in `postings`."""
    rule_cols = [name for name in rules.columns if name != "tokens"]
    rule_tokens = rules.select(*rule_cols, explode("tokens").alias("token"))
    token_lookup = materialize_lookup(
        rule_tokens.select("token").distinct(), _broadcast_weight("token")
    )
    counts = (
        lookup_join(postings.select("token"), token_lookup, ["token"], "inner")
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    index = (
        lookup_join(rule_tokens, counts, ["token"])
        .groupBy(*rule_cols)
        .agg(min_by("token", sort_key).alias("token"))
    )
    return materialize_lookup(index, _broadcast_weight("regex"))


def _broadcast_weight(text_col: str) -> Column:
    """Estimate a row's weight towards the broadcast limit, in narrow rows, from its text length."""
    return 1 + floor(length(text_col) / 50)


def _compile_rules(
    rules: DataFrame, name: Column, regex: Column, token_source: Column, is_site: bool
) -> DataFrame:
    """Build rule rows with their required tokens.

    Only tokens delimited on both sides in `token_source` are guaranteed to be whole URL tokens.
    """
    token_pattern = lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])")
    tokens = regexp_extract_all(_ascii_lower(token_source), token_pattern, 0)
    return rules.select(
        name.alias("name"),
        lit(is_site).alias("is_site"),
        "verdict",
        regex.alias("regex"),
        when(size(tokens) > 0, tokens).otherwise(array(lit(_NO_TOKEN))).alias("tokens"),
    ).dropna(subset=["name", "verdict"])


def _extract_host(address: Column) -> Column:
    return regexp_extract(address, "^[^/?#]*", 0)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
