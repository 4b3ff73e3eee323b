"""Detect PII by format and surrounding context, using only built-in Spark functions.

Email addresses, IP addresses, card numbers and phone numbers are matched by regex. These matches also seed a
bootstrapping algorithm, based on Agichtein and Gravano, "Snowball" (2000), that finds identifiers of unknown format:

1. Every candidate identifier is an *instance*. The bigrams immediately before and after it are its context
   *patterns*.
2. A pattern is dropped unless most of its occurrences in the corpus are adjacent to an instance. For example,
   "of the" precedes many addresses but does not predict them.
3. Scoring alternates until convergence: patterns are scored by their distinct instances, and instances by their
   best trusted pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.corpus import Corpus, text_or_empty
from ledger_audit.llm.expressions import (
    bind,
    extract_matches,
    index_range,
    running_totals,
)
from ledger_audit.llm.pii_patterns import (
    PII_PATTERNS,
    PatternMatch,
    find_base_spans,
    transform_matches,
    has_base_span,
    span,
)
from ledger_audit.operators.joins import look_up_stored
from ledger_audit.workspace import stage

LEARNED_KIND = "identifier"

# Matches a number with optional separators, or a word of 6+ characters with a digit, @ or _ in its first 64.
_INSTANCE = (
    r"(?<![\p{L}\w@.%+-])"
    r"(?:\+?[0-9][ ().0-9-]{5,62}[0-9](?![\p{L}\w@])"
    r"|(?=[\p{L}.%+-]{0,63}+[0-9@_])[\p{L}\w@][\p{L}\w@.%+-]{4,}[\p{L}\w])"
)
_CONTEXT_WORD = r"\p{L}+|[:=]"
_CONTEXT_CHARS = 64
_LOTS = 32

# Maximum number of 8-byte bigram hashes to broadcast when counting their occurrences.
BROADCAST_PHRASES = 2_000_000

# Use decimal scores so that sums do not depend on row order.
_SCORE = "decimal(7,6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds a context pattern must meet to be trusted.

    A pattern needs at least ``min_support`` distinct known instances, and the fraction of its occurrences that are
    adjacent to an instance must reach ``min_specificity``. Its confidence (the mean instance score, smoothed with
    one extra unknown instance) must reach ``min_confidence``. Iteration stops when no new pattern becomes trusted
    and no trusted pattern improves by more than ``tolerance``.
    """

    min_support: int = 3
    min_specificity: float = 0.5
    min_confidence: float = 0.5
    tolerance: float = 0.01


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the ``kind``, ``start`` and ``end`` of each PII match in the text.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by kind in the order
    email, ip, card, phone, identifier (used for all learned spans). Spans of different kinds may overlap.

    - Null and empty texts have no spans. Long texts are not truncated.
    - All rows are returned, even with null or duplicate ids. Duplicates do not increase a pattern's support.
    - Empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    return _with_spans(Corpus(docs, "doc_id", "text").rows, ["doc_id"], config)


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder. Null texts stay null, and other columns pass through unchanged.
    """
    corpus = Corpus(docs, "text")
    spans_df = _with_spans(corpus.rows, corpus.rows.columns, config)
    text = F.when(
        F.size("spans") > 0, _redact_spans(F.col("text"), F.col("spans"))
    ).otherwise(F.col("text"))
    return corpus.restore(spans_df.withColumn("text", text))


def _with_spans(
    df: DataFrame, passthrough_cols: list[str], config: BootstrapConfig
) -> DataFrame:
    text = text_or_empty()
    mentions = F.when(
        text.rlike("[0-9@_]"), transform_matches(text, _INSTANCE, _build_mention)
    )
    scan_cols = {
        "row": F.monotonically_increasing_id(),
        "base": find_base_spans(text),
        "mentions": mentions,
    }
    scanned_df = stage(
        df.withColumns(scan_cols).select(*passthrough_cols, *scan_cols), "personal-data"
    )
    mentions_df = scanned_df.select("row", F.inline("mentions"))

    instances_df = _bootstrap_instances(
        _build_pattern_graph(mentions_df, df, config), config
    )
    matched_df = look_up_stored(
        mentions_df, instances_df, ["instance"], "left_semi", spread_by=["row"]
    )
    learned_df = matched_df.groupBy("row").agg(
        F.collect_list(span(LEARNED_KIND, F.col("start"), F.col("end"))).alias(
            "learned"
        )
    )
    spans = F.concat("base", F.coalesce("learned", F.array()))
    return scanned_df.join(stage(learned_df, "learned-spans"), "row", "left").select(
        *passthrough_cols, _sort_spans(spans).alias("spans")
    )


def _context_words(text: Column) -> Column:
    return extract_matches(F.lower(text), _CONTEXT_WORD)


def _hash_bigram(words: Column, first: Column | int) -> Column:
    return F.xxhash64(words[first], words[first + 1])


def _build_mention(match: PatternMatch) -> Column:
    context_chars = F.lit(_CONTEXT_CHARS)
    before = _context_words(F.right(match.before, context_chars))
    after = _context_words(F.left(match.after, context_chars))
    return F.struct(
        F.unhex(F.md5(match.value)).alias("instance"),
        has_base_span(match.value).alias("is_seed"),
        match.start.alias("start"),
        match.end.alias("end"),
        bind(
            before,
            lambda words: F.when(
                F.size(words) > 1, _hash_bigram(words, F.size(words) - 2)
            ),
        ).alias("before"),
        bind(
            after, lambda words: F.when(F.size(words) > 1, _hash_bigram(words, 0))
        ).alias("after"),
    )


def _build_pattern_graph(
    mentions_df: DataFrame, docs: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return edges between instances and the patterns (``side``, ``phrase``) that are eligible to be trusted."""
    pattern_keys = ["side", "phrase"]
    contexts_df = mentions_df.unpivot(
        ["instance", "is_seed"], ["before", "after"], *pattern_keys
    ).filter("phrase IS NOT NULL")
    edges_df = stage(
        contexts_df.groupBy(*pattern_keys, "instance", "is_seed").count(),
        "pattern-edges",
    )
    counts_df = edges_df.groupBy(*pattern_keys).agg(
        F.count("*").alias("instances"), F.sum("count").alias("mentions")
    )
    specific_df = _filter_specific_patterns(
        stage(counts_df.filter(F.col("instances") >= config.min_support), "patterns"),
        docs,
        config,
    )
    eligible_df = look_up_stored(
        edges_df.drop("count"),
        specific_df.select(*pattern_keys),
        pattern_keys,
        "left_semi",
        spread_by=["instance"],
    )
    return stage(eligible_df, "pattern-edges")


def _filter_specific_patterns(
    patterns_df: DataFrame, docs: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Keep patterns whose ratio of ``mentions`` to total phrase occurrences reaches ``min_specificity``.

    Occurrence counts only increase, so a pattern that fails on a sample also fails on the full corpus. A first pass
    over a small sample prunes common phrases, and the remaining documents are scanned only for the phrases left.
    """
    in_sample = F.pmod(F.xxhash64("text"), F.lit(_LOTS)) == 0
    patterns_df = patterns_df.withColumn("occurrences", F.lit(0))
    for doc_filter in (in_sample, ~in_sample):
        counts_df = patterns_df.join(
            _count_phrases(docs.filter(doc_filter), patterns_df.select("phrase")),
            "phrase",
            "left",
        )
        counts_df = counts_df.withColumn(
            "occurrences", F.expr("occurrences + zeroifnull(count)")
        ).drop("count")
        patterns_df = stage(
            counts_df.filter(f"mentions >= {config.min_specificity} * occurrences"),
            "patterns",
        )
    return patterns_df


def _count_phrases(docs: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Count occurrences of each ``phrase`` in the corpus. Phrases not in ``candidates_df`` may be omitted."""
    phrases = bind(
        _context_words(text_or_empty()),
        lambda words: F.transform(
            index_range(F.size(words) - 1), lambda first: _hash_bigram(words, first)
        ),
    )
    occurrences_df = docs.select(F.explode(phrases).alias("phrase"))
    if candidates_df.count() <= BROADCAST_PHRASES:
        occurrences_df = occurrences_df.join(
            F.broadcast(candidates_df), "phrase", "left_semi"
        )
    return occurrences_df.groupBy("phrase").count()


def _bootstrap_instances(edges_df: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each non-seed ``instance`` with a trusted pattern. Scores never decrease, so the set only grows."""
    pattern_keys = ["side", "phrase"]
    empty_df = edges_df.withColumn("score", F.lit(0).cast(_SCORE)).limit(0)
    learned_df = empty_df.select("instance", "score")
    previous_df = empty_df.select(*pattern_keys, "score")
    while True:
        scored_df = look_up_stored(
            edges_df, learned_df, ["instance"], spread_by=pattern_keys
        )
        score = F.when(F.col("is_seed"), F.lit(1).cast(_SCORE)).otherwise(
            F.col("score")
        )
        confidence = (F.sum(score) / (F.count("*") + 1)).cast(_SCORE)
        patterns_df = scored_df.groupBy(*pattern_keys).agg(
            F.count(score).alias("support"), confidence.alias("confidence")
        )
        trusted_df = patterns_df.filter(
            f"support >= {config.min_support} AND confidence >= {config.min_confidence}"
        )
        trusted_df = stage(trusted_df, "patterns")
        comparison_df = trusted_df.join(previous_df, pattern_keys, "left")
        if comparison_df.filter(
            f"score IS NULL OR confidence - score > {max(config.tolerance, 0)}"
        ).isEmpty():
            return learned_df.select("instance")
        matched_df = look_up_stored(
            edges_df.filter("NOT is_seed"),
            trusted_df,
            pattern_keys,
            "inner",
            spread_by=["instance"],
        )
        learned_df = stage(
            matched_df.groupBy("instance").agg(F.max("confidence").alias("score")),
            "learned-instances",
        )
        previous_df = trusted_df.selectExpr(*pattern_keys, "confidence AS score")


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(pii_span: Column) -> Column:
        return F.struct(
            pii_span["start"],
            F.array_position(F.lit([*PII_PATTERNS, LEARNED_KIND]), pii_span["kind"]),
            pii_span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _redact_spans(text: Column, spans: Column) -> Column:
    """Redact spans with a sweep line over their start and end offsets, keeping text where no span is open."""

    def to_events(pii_span: Column, index: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(pii_span["kind"]), F.lit("]")).alias(
            "mark"
        )
        boundaries = ((pii_span["start"], 1), (pii_span["end"], -1))
        return F.array(
            *(
                F.struct(
                    offset.alias("at"), F.lit(step).alias("step"), index, placeholder
                )
                for offset, step in boundaries
            )
        )

    def join_segments(characters: Column, events: Column, depths: Column) -> Column:
        def build_segment(event: Column, index: Column) -> Column:
            end = F.coalesce(F.get(events, index + 1)["at"], F.size(characters))
            unredacted = F.array_join(
                F.slice(characters, event["at"] + 1, end - event["at"]), ""
            )
            return F.when(depths[index] == 0, unredacted).when(
                (depths[index] == 1) & (event["step"] == 1), event["mark"]
            )

        return F.concat_ws(
            "",
            F.slice(characters, 1, events[0]["at"]),
            F.transform(events, build_segment),
        )

    def apply_events(characters: Column, events: Column) -> Column:
        return bind(
            running_totals(events["step"]),
            lambda depths: join_segments(characters, events, depths),
        )

    events = F.sort_array(F.flatten(F.transform(spans, to_events)))
    return bind(
        F.split(text, ""),
        lambda characters: bind(
            events, lambda bound_events: apply_events(characters, bound_events)
        ),
    )
