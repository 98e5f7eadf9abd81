"""Detect and redact credentials.

Three fixed regex rules detect credentials with recognizable patterns. Learned *formats* detect
those that appear without context: an automaton is inferred from the labelled examples of each
format (see `grammar`), and every long run of token characters, a *candidate*, is scored by its
log-likelihood ratio against a background model of the corpus's candidates. Substrings between
separators are scored too, since a credential may appear in a path or at the end of a sentence.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    substr,
    transform,
    translate,
    xxhash64,
)

from syncframe.llm.batches import map_texts
from syncframe.llm.corpus import create_literal_df, text_or_empty
from syncframe.llm.grammar import (
    Automaton,
    class_of,
    infer_automaton,
    char_log_probs_by_class,
)

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, bits: double>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule: a match (leftmost first) is a secret if its `group` reaches `min_length`."""

    kind: str
    pattern: str
    group: int
    min_length: int


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}", group=0, min_length=18),
    SecretRule("hex", "[0-9a-f]{16,}", group=0, min_length=16),
)

_ALPHANUMERIC = string.ascii_letters + string.digits
_TOKEN_CHARACTERS = _ALPHANUMERIC + "+/_.=-"
_SEPARATORS = "/.="
_MIN_LENGTH = RULES[0].min_length
CANDIDATE_PATTERN = f"[{_TOKEN_CHARACTERS}]{{{_MIN_LENGTH},}}"

# Published access token layouts: name, prefix, alphabet and length of the random part.
TOKEN_LAYOUTS = (
    ("aws_session", "ASIA", string.ascii_uppercase + "234567", 16),
    ("github", "ghp_", _ALPHANUMERIC, 36),
    ("github", "gho_", _ALPHANUMERIC, 36),
    ("gitlab", "glpat-", _ALPHANUMERIC + "_-", 20),
    ("google_api", "AIza", _ALPHANUMERIC + "_-", 35),
    ("npm", "npm_", _ALPHANUMERIC, 36),
    ("stripe", "sk_live_", _ALPHANUMERIC, 24),
)

# With fewer examples, states are indistinguishable, so a format would match almost anything.
MIN_EXAMPLES = 20
MAX_FORMATS = 1000

_PRIOR_CHARACTER_COUNT = 20
_CACHED_SCORES, _CACHED_LENGTH = 1 << 16, 64


@dataclass(frozen=True)
class SecretFormat:
    name: str
    automaton: Automaton
    lengths: range
    examples: int

    def log_likelihood(self, text: str) -> float:
        """Return the automaton's log-likelihood, penalizing lengths outside the observed range.

        A new value is longer than every example with probability 1 / (`examples` + 1), and likewise
        shorter. Of those, a fraction 1 / (d (d + 1)) is assumed to be d characters out of range.
        """
        distance = max(self.lengths[0] - len(text), len(text) - self.lengths[-1], 0)
        penalty = (
            math.log2((self.examples + 1) * distance * (distance + 1))
            if distance
            else 0.0
        )
        return self.automaton.log_likelihood(text) - penalty


@dataclass(frozen=True)
class SecretModel:
    """Learned formats and a background model of log2 character transition probabilities."""

    formats: list[SecretFormat]
    ordinary: dict[tuple[str, str], float]

    def best_format(self, candidate: str) -> tuple[float, str]:
        """Return the best format's log2 likelihood ratio against the background, and its name."""
        scores = ((fmt.log_likelihood(candidate), fmt.name) for fmt in self.formats)
        bits, name = max(scores, default=(-math.inf, ""))
        return bits - sum(map(self.ordinary.get, pairwise(f" {candidate} "))), name


def generate_layout_examples(spark: SparkSession, per_layout: int = 200) -> DataFrame:
    """Generate synthetic labelled examples (`format`, `value`) for `TOKEN_LAYOUTS`."""
    schema = "format string, prefix string, alphabet string, size int"
    layouts = create_literal_df(spark, TOKEN_LAYOUTS, schema)

    def sample_char(position: Column) -> Column:
        char_index = pmod(xxhash64("prefix", "draw", position), length("alphabet"))
        return substr("alphabet", char_index.cast("int") + 1, lit(1))

    body = array_join(transform(sequence(lit(1), "size"), sample_char), "")
    samples = layouts.withColumn("draw", explode(sequence(lit(1), lit(per_layout))))
    return samples.select("format", concat("prefix", body).alias("value"))


def extract_assignment_examples(docs: DataFrame) -> DataFrame:
    """Extract labelled examples (`format`, `value`) from assignments such as ``token = ...``."""
    rule = RULES[0]
    matches = regexp_extract_all(text_or_empty(), lit(rule.pattern), 0)
    name, value = (
        regexp_extract("match", rule.pattern, group) for group in (1, rule.group)
    )
    return (
        docs.select(explode_outer(matches).alias("match"))
        .select(translate(lower(name), "_", "").alias("format"), value.alias("value"))
        .filter(length("value") >= rule.min_length)
    )


def fit_secret_model(
    examples: DataFrame, docs: DataFrame, max_examples: int = 500, max_length: int = 512
) -> SecretModel:
    """Fit formats on labelled `examples` (`format`, `value`) and a background model on `docs`.

    Each format is fitted on a sample of up to `max_examples` distinct values of at most
    `max_length` characters, and needs at least `MIN_EXAMPLES`. Examples with nulls are dropped.
    The background model counts all candidates in all documents.
    """
    sample_window = Window.partitionBy("format").orderBy(xxhash64("value"), "value")
    valid = (
        examples.select("format", "value")
        .dropna()
        .filter(length("value") <= max_length)
    )
    samples = (
        valid.distinct()
        .withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= max_examples)
        .groupBy("format")
        .agg(collect_list("value").alias("values"))
        .filter(size("values") >= MIN_EXAMPLES)
        .orderBy("format")
        .take(MAX_FORMATS + 1)
    )
    if len(samples) > MAX_FORMATS:
        raise ValueError(f"the examples name more than {MAX_FORMATS} formats")
    formats = [
        SecretFormat(
            name,
            infer_automaton(values),
            range(min(map(len, values)), max(map(len, values)) + 1),
            len(values),
        )
        for name, values in samples
    ]
    return SecretModel(formats, _fit_background_model(docs))


def fit_to_corpus(docs: DataFrame) -> SecretModel:
    """Fit a model on the published token layouts and the credential assignments in the corpus."""
    examples = generate_layout_examples(docs.sparkSession).unionByName(
        extract_assignment_examples(docs)
    )
    return fit_secret_model(examples, docs)


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_bits: float = 10.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`: end-exclusive code point spans in each text, sorted by start, then by rule.

    A rule match has the rule's `kind` and null `bits`. A candidate or one of its substrings is
    reported if a format outscores the background model by at least `min_bits`, unless it lies
    within a higher-scoring span; its kind is ``format_`` plus the format name. Spans may overlap.
    A null or empty text has no secrets. With `whole_matches`, a rule's span covers the full match,
    such as ``token = value``, rather than just the value.
    """
    scanner_factory = partial(_Scanner, model, min_bits, whole_matches)
    return docs.withColumn("secrets", map_texts("text", scanner_factory, SPANS_SCHEMA))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    placeholder: str = "[SECRET]",
    min_bits: float = 10.0,
) -> DataFrame:
    """Replace each region of `text` that `find_secrets` covers with `placeholder`; keep nulls."""

    def create_redactor():
        scanner = _Scanner(model, min_bits)
        return lambda texts: scanner.redacted(texts, placeholder)

    return docs.withColumn(
        "text", coalesce(map_texts("text", create_redactor, "string"), "text")
    )


def _fit_background_model(docs: DataFrame) -> dict[tuple[str, str], float]:
    """Fit a bigram model over character classes, with a space marking the start and end.

    The model is too coarse to learn the prefixes of any secrets among the candidates.
    """
    candidates = explode_outer(
        regexp_extract_all(text_or_empty(), lit(CANDIDATE_PATTERN), 0)
    )
    padded = concat(lit(" "), "candidate", lit(" "))
    bigrams = docs.select(candidates.alias("candidate")).select(
        explode(regexp_extract_all(padded, lit("(?=(..))"))).alias("pair")
    )
    alphabet = " " + _TOKEN_CHARACTERS
    classes = set(map(class_of, alphabet))
    char_counts = Counter(dict.fromkeys(alphabet, _PRIOR_CHARACTER_COUNT))
    transition_counts = {name: Counter(classes) for name in classes}
    for (first, second), count in bigrams.groupBy("pair").count().collect():
        char_counts[second] += count
        transition_counts[class_of(first)][class_of(second)] += count
    char_log_probs = char_log_probs_by_class(char_counts)

    def compute_log_prob(class_counts: Counter, char: str) -> float:
        return (
            math.log2(class_counts[class_of(char)] / class_counts.total())
            + char_log_probs[char]
        )

    return {
        (a, b): compute_log_prob(transition_counts[class_of(a)], b)
        for a in alphabet
        for b in alphabet
    }


class _Scanner:
    def __init__(
        self, model: SecretModel, min_bits: float, whole_matches: bool = False
    ):
        self.model = model
        self.min_bits = min_bits
        self.whole_matches = whole_matches
        self.remembered = lru_cache(_CACHED_SCORES)(self._format_spans)

    def __call__(self, texts: pa.Array) -> pa.Array:
        fields = {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "bits": pa.float64(),
        }
        return pa.array(self._spans(texts), pa.list_(pa.struct(fields)))

    def redacted(self, texts: pa.Array, placeholder: str) -> pa.Array:
        """Return the redacted texts, with null for those that contain no secrets."""
        results = []
        for value, spans in zip(texts, self._spans(texts)):
            text = value.as_py() if spans else ""
            parts = []
            cursor = 0
            for _, start, end, _ in spans:
                if start >= cursor:
                    parts += [text[cursor:start], placeholder]
                cursor = max(cursor, end)
            results.append("".join([*parts, text[cursor:]]) if spans else None)
        return pa.array(results, pa.string())

    def _spans(self, texts: pa.Array) -> list[list[tuple]]:
        spans = [[] for _ in range(len(texts))]
        for rule in RULES:
            for row, match in _iter_matches(texts, rule.pattern):
                if len(match[rule.group]) >= rule.min_length:
                    span = match.span(0 if self.whole_matches else rule.group)
                    spans[row].append((rule.kind, *span, None))
        for row, match in _iter_matches(texts, CANDIDATE_PATTERN):
            score_fn = (
                self.remembered
                if len(match[0]) <= _CACHED_LENGTH
                else self._format_spans
            )
            for kind, start, end, bits in score_fn(match[0]):
                spans[row].append(
                    (kind, match.start() + start, match.start() + end, bits)
                )
        return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]

    def _format_spans(self, candidate: str) -> list[tuple]:
        spans, active_spans = [], []
        for start, end in _parts(candidate):
            bits, name = self.model.best_format(candidate[start:end])
            active_spans = [
                (stop, score) for stop, score in active_spans if stop > start
            ]
            is_dominated = any(
                stop >= end and score >= bits for stop, score in active_spans
            )
            if bits >= self.min_bits and not is_dominated:
                spans.append((f"format_{name}", start, end, bits))
                active_spans.append((end, bits))
        return spans


def _parts(candidate: str) -> list[tuple[int, int]]:
    """Return the spans of a candidate and its delimited substrings, enclosing spans first.

    A value may contain some separators and be delimited by others, so every subset of them is
    tried, with and without leading and trailing dots.
    """
    separators, spans = [sep for sep in _SEPARATORS if sep in candidate], set()
    for count in range(len(separators) + 1):
        for subset in combinations(separators, count):
            for part in re.finditer(
                f"[^ {''.join(subset)}]{{{_MIN_LENGTH},}}", candidate
            ):
                start = part.end() - len(part[0].lstrip("."))
                spans |= {part.span(), (start, start + len(part[0].strip(".")))}
    valid_spans = ((start, end) for start, end in spans if end - start >= _MIN_LENGTH)
    return sorted(valid_spans, key=lambda span: (span[0], -span[1]))


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering rows with Arrow's faster regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match
