"""Score document quality with weak supervision, using only built-in Spark functions.

Each rule is a labeling function that checks one text feature and votes good, votes bad or abstains. No rule has
a veto. A label model learns vote weights from rule agreement across the corpus, and a document is kept if it is
more likely good than bad. The features follow Rae et al., "Scaling Language Models" (2021).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.corpus import Corpus, text_or_empty
from ledger_audit.llm.expressions import bind, extract_matches, index_range
from ledger_audit.llm.label_model import LabelModel
from ledger_audit.workspace import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each rule's ``bad`` threshold should flag at most this fraction of good texts.
MAX_FALSE_ALARM_RATE = 0.05

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "with", "be"),
    *(
        "der",
        "die",
        "und",
        "den",
        "von",
        "zu",
        "das",
        "mit",
        "sich",
        "auf",
        "ist",
        "nicht",
    ),
    *("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
    *("el", "y", "los", "del", "se", "las", "por", "para", "con", "no", "una", "al"),
)


class Rule(NamedTuple):
    """A ratio of two SQL expressions, with inclusive thresholds for voting good or bad.

    The rule abstains when the ratio is between the thresholds or undefined.
    """

    part: str
    whole: str
    good: float
    bad: float

    def vote(self) -> Column:
        scaled_ratio = (
            F.try_divide(F.expr(self.part), F.expr(self.whole)) - self.good
        ) / (self.bad - self.good)
        return F.when(scaled_ratio <= 0, True).when(scaled_ratio >= 1, False)


RULES = {
    "few_symbols": Rule("n_symbols", "n_words", good=0.02, bad=0.1),
    "calm_punctuation": Rule("n_mark_runs", "n_words", good=0.02, bad=0.1),
    "no_shouting": Rule("n_capital_runs", "n_words", good=0.1, bad=0.4),
    "mostly_letters": Rule("n_non_letters", "word_chars", good=0.08, bad=0.12),
    "has_stop_words": Rule("n_stop_words", "n_words", good=0.08, bad=0.03),
    "whole_sentences": Rule("n_closed_lines", "n_lines", good=0.7, bad=0.3),
    "varied_phrases": Rule("n_repeat_words", "n_words", good=0.2, bad=0.4),
    "varied_lines": Rule("n_dup_lines", "n_lines - 1", good=0.1, bad=0.3),
    "varied_words": Rule("n_distinct_words", "sqrt(n_words)", good=4.5, bad=3.0),
}


def score_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the :func:`text_measures`, ``votes``, ``quality_probability``, ``base_failed`` and ``kept``.

    A text fails the base filter if it has fewer than 50 words or more than half of its words are in repeated
    trigrams. Otherwise it is kept if its quality probability is at least ``min_probability``.

    - Null and empty texts have no words, get no votes and fail the base filter. Long texts are not truncated.
    - All rows are returned and used to fit the model, even with null or duplicate ids.
    - Empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    df = Corpus(docs, "doc_id", "text").rows
    return _with_quality_scores(df, ["doc_id"], rules, min_probability)


def filter_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass :func:`score_quality`, unchanged. Rows are materialized once and never shuffled."""
    corpus = Corpus(docs, "text")
    return corpus.restore(
        _with_quality_scores(
            corpus.rows, corpus.rows.columns, rules, min_probability
        ).filter("kept")
    )


def _with_quality_scores(
    df: DataFrame,
    passthrough_cols: list[str],
    rules: Mapping[str, Rule],
    min_probability: float,
) -> DataFrame:
    measures_df = stage(
        df.select(*passthrough_cols, text_measures(text_or_empty()).alias("measures")),
        "text-measures",
    )
    votes = F.struct(*(rule.vote().alias(name) for name, rule in rules.items()))
    votes_df = measures_df.select(*passthrough_cols, "measures.*").withColumn(
        "votes", votes
    )
    probability = LabelModel.fit(
        votes_df.select("votes.*"), MAX_FALSE_ALARM_RATE
    ).probability(F.col("votes"))
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    scored_df = votes_df.withColumns(
        {"quality_probability": probability, "base_failed": base_failed}
    )
    return scored_df.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )


def text_measures(text: Column) -> Column:
    """Return a struct of the text statistics available to rules. Words are split on ASCII whitespace.

    Blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a trigram that occurs more than once in the text.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_measures(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_closed_lines": F.size(F.filter(lines, _ends_sentence)),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(*STOP_WORDS))
            ),
            "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
            "n_capital_runs": count_matches(r"\p{Lu}{2,}"),
            "n_mark_runs": count_matches(r"[!?#*$%&]{2,}"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(
        extract_matches(text, r"\S+"),
        lambda words: bind(nonblank_lines, lambda lines: build_measures(words, lines)),
    )


def _ends_sentence(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r\"')”»"))
    return (
        trimmed.endswith(".")
        | trimmed.endswith("?")
        | trimmed.endswith("!") & ~trimmed.endswith("!!")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by a repeated trigram, sorting the trigrams so that only adjacent ones are compared.

    Integers sort much faster than strings, so each trigram's hash and index are first packed into a long. Only
    trigrams with a duplicate hash are then sorted as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def to_text_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("first")
        )

    packed = F.transform(
        index_range(F.size(words) - 2),
        lambda i: F.shiftleft(F.hash(*get_trigram(i)).cast("long"), 32) + i,
    )
    candidates = _find_duplicate_entries(packed, lambda entry: F.shiftright(entry, 32))
    text_entries = F.transform(
        candidates,
        lambda entry: to_text_entry(entry.bitwiseAND(0x7FFFFFFF).cast("int")),
    )
    starts = _find_duplicate_entries(text_entries, lambda entry: entry["words"])[
        "first"
    ]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
            )
        )
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. Entries must sort by their key first."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        pair_starts = F.filter(
            index_range(F.size(sorted_entries) - 1),
            lambda i: key(sorted_entries[i]) == key(sorted_entries[i + 1]),
        )
        duplicate_indices = F.array_distinct(
            F.flatten(F.transform(pair_starts, lambda i: F.array(i, i + 1)))
        )
        return F.transform(duplicate_indices, lambda i: sorted_entries[i])

    return bind(F.sort_array(entries), find_adjacent_duplicates)
