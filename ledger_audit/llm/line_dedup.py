"""Deduplicate runs of consecutive lines using only built-in Spark functions.

Runs are found by winnowing (Schleimer, Wilkerson and Aiken, 2003). The minimum line hash in each window of lines
is a fingerprint, so two runs that match over a whole window are guaranteed to share one. Windows contain fewer
lines where lines are long. Only the fingerprints and a few neighboring hashes on each side are shuffled.

Each occurrence of a fingerprint is joined only to its first occurrence, avoiding an all-pairs join, and the match
is extended in both directions. A window not covered by that match may still duplicate another occurrence, so
uncovered windows are compared with each other. Overlapping matches combine into runs of any length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.corpus import Corpus, document_key, origin
from ledger_audit.llm.expressions import bind, index_range
from ledger_audit.operators.joins import look_up_salted
from ledger_audit.workspace import stage

_WHITESPACE_CHARS = " \t\r\f\v"


class _RunThreshold(NamedTuple):
    """The minimum size of a run, in either lines or words. A window is a qualifying run of at most ``lines`` lines."""

    lines: int
    words: int

    def is_met(self, words_per_line: Column) -> Column:
        total_words = F.aggregate(
            words_per_line, F.lit(0), lambda acc, count: acc + count
        )
        return (F.size(words_per_line) >= self.lines) | (total_words >= self.words)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove from each ``text`` the runs of lines that occurred earlier and are too long to be coincidental.

    A run needs ``min_lines`` lines or ``min_words`` words, so even a single-line duplicate paragraph is removed.
    Earlier means in a document with a smaller id, or earlier in the same document. Lines are trimmed before
    comparison. Blank lines are not compared or counted, and are removed only when inside a removed run.
    Adds ``n_lines`` (the original line count) and ``n_removed``.

    - Null and empty texts have no lines and are unchanged. A fully duplicated text becomes empty, but its row
      is kept. Long texts are searched in full.
    - Null ids sort last, and ties on id are broken by text hash. Rows with the same id and text are treated as
      one document and get the same result.
    - Empty input returns no rows. Other columns pass through, unless they share a name with a result column.
    """
    corpus = Corpus(docs, "doc_id", "text")
    keyed_df = corpus.rows.withColumn("key", document_key())
    matches_df = find_repeated_runs(docs, min_lines, min_words)
    runs_df = matches_df.groupBy("key").agg(
        F.collect_set(F.struct("first", "last")).alias("runs")
    )
    joined_df = look_up_salted(keyed_df, runs_df, ["key"], spread_by=[origin()])
    joined_df = joined_df.withColumns(
        {"lines": _lines(), "runs": F.coalesce("runs", F.array())}
    )
    removed_indices = F.flatten(
        F.transform("runs", lambda run: F.sequence(run["first"], run["last"]))
    )
    joined_df = joined_df.withColumn(
        "left", F.array_except(index_range(F.size("lines")), removed_indices)
    )
    deduplicated_text = F.array_join(
        F.transform("left", lambda i: F.col("lines")[i]), "\n"
    )
    result_cols = {
        "text": F.when(F.size("runs") > 0, deduplicated_text).otherwise(F.col("text")),
        "n_lines": F.size("lines").cast("long"),
        "n_removed": (F.size("lines") - F.size("left")).cast("long"),
    }
    return corpus.restore(joined_df.withColumns(result_cols), "n_lines", "n_removed")


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return zero-based line ranges (``first``, ``last``) that cover the duplicate runs of each document ``key``."""
    if min(min_lines, min_words) < 1:
        raise ValueError("a run needs at least one line and one word")
    df = Corpus(docs, "doc_id", "text").rows
    threshold = _RunThreshold(min_lines, min_words)
    fingerprints = bind(
        _hash_lines(), lambda lines: _winnow_fingerprints(lines, threshold)
    )
    fingerprints = stage(
        df.select(document_key().alias("key"), F.inline(fingerprints)),
        "line-fingerprints",
    )
    extended_df = stage(
        _extend_matches(
            _join_first_occurrence(fingerprints, "fingerprint", "around"), min_lines
        ),
        "line-matches",
    )

    qualifying_df = extended_df.filter(
        threshold.is_met(F.expr("slice(words, low + 1, high - low + 1)"))
    )
    runs_df = qualifying_df.selectExpr(
        "key", "numbers[low] AS first", "numbers[high] AS last"
    )
    window_matches_df = _join_first_occurrence(
        _find_uncovered_windows(extended_df, threshold), "hashes"
    )
    return runs_df.union(window_matches_df.select("key", "line", "last"))


def _lines() -> Column:
    return F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())


def _hash_lines() -> Column:
    """Return the ``number``, ``hash`` and word count (``words``) of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        word_count = F.regexp_count(line, F.lit(r"\S+")).alias("words")
        return F.when(
            line != "",
            F.struct(
                line_number.alias("number"), F.xxhash64(line).alias("hash"), word_count
            ),
        )

    return F.array_compact(
        F.transform(
            F.transform(_lines(), lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS))),
            hash_line,
        )
    )


def _winnow_fingerprints(lines: Column, threshold: _RunThreshold) -> Column:
    """Select the line with the minimum hash in each window as a fingerprint, taking the first on ties.

    Each fingerprint includes the hashes (``around``), line ``numbers`` and word counts (``words``) of the
    lines within one window of it.
    """

    def find_window_minima(length: int) -> Column:
        def find_min_index(start: Column) -> Column:
            run = F.slice(lines, start + 1, length)
            return F.when(threshold.is_met(run["words"]), start + _argmin(run["hash"]))

        return F.array_compact(
            F.transform(index_range(F.size(lines) - length + 1), find_min_index)
        )

    def to_fingerprint(index: Column) -> Column:
        context = [
            F.get(lines, index + offset)
            for offset in range(1 - threshold.lines, threshold.lines)
        ]
        return F.struct(
            lines[index]["hash"].alias("fingerprint"),
            lines[index]["number"].alias("line"),
            F.array(*(line["hash"] for line in context)).alias("around"),
            F.array(*(line["number"] for line in context)).alias("numbers"),
            F.array(*(line["words"] for line in context)).alias("words"),
        )

    return F.transform(
        F.array_distinct(
            F.concat(*map(find_window_minima, range(1, threshold.lines + 1)))
        ),
        to_fingerprint,
    )


def _argmin(hashes: Column) -> Column:
    return F.array_position(hashes, F.array_min(hashes)).cast("int") - 1


def _join_first_occurrence(
    df: DataFrame, join_key: str, *payload_cols: str
) -> DataFrame:
    """Return rows whose ``join_key`` occurred earlier, with the first occurrence's ``payload_cols`` in ``earliest``."""
    occurrence = F.struct("key", "line", *payload_cols)
    stats_df = df.groupBy(join_key).agg(
        F.min(occurrence).alias("earliest"), F.count("*").alias("occurrences")
    )
    repeated_df = stage(stats_df.filter("occurrences > 1"), "earliest-lines")
    joined_df = look_up_salted(
        df,
        repeated_df,
        [join_key],
        "inner",
        spread_by=["key", "line", origin()],
        size="occurrences",
    )
    return joined_df.filter(occurrence > F.col("earliest"))


def _extend_matches(matches_df: DataFrame, window_size: int) -> DataFrame:
    """Find the range ``low`` to ``high`` in which a fingerprint's neighboring hashes match its first occurrence's."""
    is_equal = F.zip_with(
        "around",
        "earliest.around",
        lambda current, earliest: (current == earliest).eqNullSafe(True),
    )

    def count_leading_matches(flags: Column) -> Column:
        return F.array_position(F.array_append(flags, False), False).cast("int") - 1

    low = window_size - count_leading_matches(
        F.reverse(F.slice(is_equal, 1, window_size))
    )
    high = (
        window_size
        - 2
        + count_leading_matches(F.slice(is_equal, window_size, window_size))
    )
    return matches_df.select(
        "key", "around", "numbers", "words", low.alias("low"), high.alias("high")
    )


def _find_uncovered_windows(
    extended_df: DataFrame, threshold: _RunThreshold
) -> DataFrame:
    """Return the windows that selected a fingerprint but are not covered by its match with the first occurrence."""
    center = threshold.lines - 1
    start = F.col("start")
    end = F.col("end")
    hashes, word_counts = (
        F.slice(name, start + 1, end - start + 1) for name in ("around", "words")
    )
    runs_df = extended_df.withColumn(
        "start", F.explode(index_range(F.lit(threshold.lines)))
    )
    runs_df = runs_df.withColumn(
        "end", F.explode(F.sequence(F.lit(center), start + center))
    )
    uncovered_df = runs_df.filter((start < F.col("low")) | (end > F.col("high")))
    windows_df = uncovered_df.filter(
        threshold.is_met(word_counts) & (start + _argmin(hashes) == center)
    ).select(
        "key",
        F.col("numbers")[start].alias("line"),
        F.col("numbers")[end].alias("last"),
        hashes.alias("hashes"),
    )
    return windows_df.dropna(subset=["line", "last"])
