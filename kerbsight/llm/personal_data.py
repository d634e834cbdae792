"""Detect personal data (PII) by seeding entities from validated formats and learning more from their context.

The bootstrapping follows Snowball (Agichtein and Gravano, 2000). A *mention* is an occurrence of an identifier-like
string in a text, and its *patterns* are the surrounding words, such as ``"account number _"``. Patterns and distinct
values form a bipartite graph. Each iteration scores patterns by the known entities they match, then adds the values
matched by trusted patterns as entities. Everything runs as Spark SQL expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    element_at,
    explode,
    forall,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log2,
    lower,
    nullif,
    product,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from kerbsight.llm.frames import left_join_results, let, row_key
from kerbsight.operators.skew import allow_skew_split
from kerbsight.storage import Store, scratch_tables, materialize

# Lookbehinds and possessive quantifiers do not affect matches. They avoid quadratic time and deep stacks on long runs.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SPAN_SCHEMA = "STRUCT<start: INT, end: INT, kind: STRING, learned: BOOLEAN>"

# An email address with "[at]" or "(at)" in place of "@", and optionally "[dot]" or "(dot)" in place of ".".
_OBFUSCATED_EMAIL_PATTERN = (
    r"(?<![\p{L}\p{N}._%+-])[A-Za-z0-9._%+-]++ ?[\[(](?i:at)[\])] ?"
    r"[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++"
)
# An alphanumeric string with at least one digit, optional separators and an optional area code in parentheses.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\p{N}._@/-])(?:\([0-9]++\) ?(?=[0-9]))?"
    r"(?=[A-Za-z._@/-]*+[0-9])[A-Za-z0-9]++(?:[._@/-][A-Za-z0-9]++|(?<=[0-9]) [0-9]++\b)*+"
)
_CANDIDATE = "candidate"
_CANDIDATE_FORMAT = f"{_OBFUSCATED_EMAIL_PATTERN}|{_IDENTIFIER_PATTERN}"
_MENTION_PREFILTER_PATTERN = r"[0-9@\])]"
_MIN_CANDIDATE_CHARS = 6
_CREDENTIAL_ASSIGNMENT_PATTERN = r"""(?:token|secret|password|passwd|(?:api|access|secret)[ _-]?key)["']? *[=:] *["']?\z"""
_CONTEXT_CHARS = 64
_WORD = r"(\p{L}++)"
_GAP = r"[^\p{L}\p{N}\n]{1,6}"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern's confidence for a kind is ``positive / (positive + negative + unknown_weight * unknown + 1)``. The terms
    count its distinct values of that kind, of other kinds and of unknown kind, so duplicates add no evidence.
    A pattern is trusted once it has at least ``min_support`` positive values and reaches ``min_confidence``.
    """

    iterations: int = 3
    min_support: int = 5
    min_confidence: float = 0.75
    unknown_weight: float = 0.25


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers. Doubling is O(n log n); appending would be O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def _passes_luhn(digits: Column) -> Column:
    def checksum_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (i % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reverse(digits), ""), checksum_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(
            kind == "card", when(length(digits).between(14, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(10, 15))
        .when(kind == _CANDIDATE, length(value) >= _MIN_CANDIDATE_CHARS)
        .otherwise(True)
    )


def _build_context_patterns(left_context: Column, right_context: Column) -> Column:
    def extract_word(context: Column, regex: str, group: int) -> Column:
        return nullif(regexp_extract(context, regex, group), lit(""))

    left_regex = rf"(?<!\p{{L}})(?:{_WORD}{_GAP})?{_WORD}{_GAP}\z"
    right_regex = rf"^{_GAP}{_WORD}(?:{_GAP}{_WORD})?"
    far_left = extract_word(left_context, left_regex, 1)
    near_left = extract_word(left_context, left_regex, 2)
    near_right = extract_word(right_context, right_regex, 1)
    far_right = extract_word(right_context, right_regex, 2)
    return array_compact(
        array(
            concat(near_left, lit(" _")),
            concat(far_left, lit(" "), near_left, lit(" _")),
            concat(near_left, lit(" _ "), near_right),
            concat(lit("_ "), near_right, lit(" "), far_right),
        )
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract valid format matches and any candidates that do not overlap them, along with their context patterns."""
    text = col("text")

    def find_matches(kind: str, regex: str) -> Column:
        values = regexp_extract_all(text, lit(regex), 0)
        gaps = split(text, regex)
        result = struct(
            lit(kind).alias("kind"), values.alias("values"), gaps.alias("gaps")
        )
        return when(text.rlike(regex), result)

    matches_by_kind = array(
        *(
            find_matches(kind, regex)
            for kind, regex in {**FORMATS, _CANDIDATE: _CANDIDATE_FORMAT}.items()
        )
    )
    segment_lengths = zip_with(
        "gaps",
        "values",
        lambda gap, value: length(gap) + coalesce(length(value), lit(0)),
    )
    occurrences = arrays_zip(
        col("values").alias("value"),
        _prefix_scan(segment_lengths, add).alias("end"),
        transform("gaps", lambda gap: right(gap, lit(_CONTEXT_CHARS))).alias("before"),
        transform(
            F.slice("gaps", 2, size("gaps")), lambda gap: left(gap, lit(_CONTEXT_CHARS))
        ).alias("after"),
    )
    matches = (
        texts.filter(text.rlike(_MENTION_PREFILTER_PATTERN))
        .select("key", inline(array_compact(matches_by_kind)))
        .select("key", "kind", inline(occurrences))
        .filter(col("value").isNotNull() & _is_valid(col("kind"), col("value")))
        .select(
            "key",
            "kind",
            "value",
            (col("end") - length("value")).alias("start"),
            "end",
            _build_context_patterns(lower("before"), lower("after")).alias("patterns"),
            lower("before")
            .rlike(_CREDENTIAL_ASSIGNMENT_PATTERN)
            .alias("is_credential"),
        )
    )
    is_format_match = col("kind") != _CANDIDATE
    doc_window = Window.partitionBy("key")
    prev_match_end = F.max(when(is_format_match, col("end"))).over(
        doc_window.orderBy("start")
    )
    next_match_start = F.min(when(is_format_match, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_match = coalesce(
        (prev_match_end > col("start")) | (next_match_start < col("end")), lit(False)
    )
    # Duplicate rows share a key, so deduplicate their matches before the window shuffles them to a single task.
    return (
        matches.distinct()
        .withColumn("covered", overlaps_match)
        .filter(is_format_match | ~col("covered"))
        .drop("covered")
    )


def _seed_entities(mentions: DataFrame, extra_seeds: DataFrame | None) -> DataFrame:
    kind = when(col("kind") != _CANDIDATE, col("kind")).when(
        col("is_credential"), "secret"
    )
    seeds = mentions.select("value", kind.alias("kind"))
    if extra_seeds is not None:
        seeds = seeds.unionByName(extra_seeds.select("value", "kind"))
    return (
        seeds.dropna()
        .groupBy("value")
        .agg(F.min("kind").alias("kind"), lit(1.0).alias("confidence"))
    )


def find_trusted_patterns(
    edges: DataFrame, entities: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return ``pattern``, ``kind`` and ``confidence`` for trusted patterns, scored by ``edges`` to ``entities``."""
    pattern_stats = (
        edges.join(entities, "value", "left")
        .groupBy("pattern", "kind")
        .agg(
            count("*").alias("n"),
            F.sum(coalesce("confidence", lit(settings.unknown_weight))).alias("weight"),
        )
    )
    confidence = col("weight") / (
        F.sum("weight").over(Window.partitionBy("pattern")) + 1
    )
    return (
        pattern_stats.withColumn("confidence", F.round(confidence, 9))
        .filter(col("kind").isNotNull() & (col("n") >= settings.min_support))
        .filter(col("confidence") >= settings.min_confidence)
        .select("pattern", "kind", "confidence")
    )


def _bootstrap(
    mentions: DataFrame, seeds: DataFrame, settings: BootstrapConfig, store: Store
) -> DataFrame:
    """Return the seeds and discovered entities, treating each trusted pattern as independent evidence for a value."""
    edges = store(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    entities, n_entities = seeds, seeds.count()
    for _ in range(settings.iterations):
        scored_values = (
            edges.join(
                allow_skew_split(
                    find_trusted_patterns(edges, entities, settings), "pattern"
                ),
                "pattern",
            )
            .groupBy("value", "kind")
            .agg(
                F.round(least(1 - product(1 - col("confidence")), lit(0.999)), 9).alias(
                    "confidence"
                )
            )
        )
        best_kinds = (
            scored_values.unionByName(seeds)
            .groupBy("value")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
        )
        entities = store(best_kinds.select("value", "best.kind", "best.confidence"))
        prev_n_entities = n_entities
        n_entities = entities.count()
        if n_entities == prev_n_entities:
            break
    return entities


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``spans`` column of detected personal data, as an array of :data:`SPAN_SCHEMA` ordered by start, then kind.

    Offsets are in code points and the end is exclusive. Each leftmost non-overlapping match of one of the
    :data:`FORMATS` becomes a span if it is valid: IP octets must be at most 255, card numbers must have 14 to 19 digits
    and pass the Luhn check, and phone numbers must have 10 to 15 digits. These matches seed the bootstrapping, along
    with values assigned to a keyword such as ``token`` (kind ``secret``) and any supplied ``seeds`` (``value``,
    ``kind``). All other mentions of seeds or discovered entities become ``learned`` spans.

    All input rows are returned, including those with null or duplicate ids. Null or empty texts have no spans, and
    long texts are not truncated. If a value has equal evidence for two kinds, the kind that sorts last is used.
    """
    join_key = row_key(id_col, text_col)
    with scratch_tables(docs.sparkSession, "personal-data") as store:
        mentions = store(
            _extract_mentions(
                docs.select(join_key.alias("key"), col(text_col).alias("text"))
            )
        )
        entities = _bootstrap(
            mentions, store(_seed_entities(mentions, seeds)), settings, store
        )
        mention_spans = mentions.select(
            "key",
            "start",
            "end",
            "value",
            "kind",
            (col("kind") == _CANDIDATE).alias("learned"),
        )
        learned_spans = (
            mention_spans.filter("learned")
            .drop("kind")
            .join(entities.select("value", "kind"), "value")
        )
        kind_order = array_position(lit(list(FORMATS)), col("kind"))
        sortable_span = struct(
            "start",
            kind_order.alias("order"),
            struct("start", "end", "kind", "learned").alias("span"),
        )
        detected_spans = mention_spans.filter("NOT learned").unionByName(learned_spans)
        spans = materialize(
            detected_spans.groupBy("key").agg(
                sort_array(collect_set(sortable_span))["span"].alias("spans")
            )
        )
    return left_join_results(docs, join_key, spans).withColumn(
        "spans", coalesce("spans", array().cast(f"ARRAY<{SPAN_SCHEMA}>"))
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. ``[EMAIL]``. Overlapping spans share the first one."""

    def redact(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    inputs = struct(
        split(text, "").alias("characters"),
        _prefix_scan(spans["end"], greatest).alias("ends"),
    )
    return when(
        size(spans) > 0,
        let(inputs, lambda fields: redact(fields["characters"], fields["ends"])),
    ).otherwise(text)
