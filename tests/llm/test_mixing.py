import math
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledger_audit.llm.mixing import mix_sources, poisson_quantile, compute_source_rates
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
)
from tests.samples import create_df, values

DOC_SOURCE_SCHEMA = "doc_id long, text string, source string"


def _make_skewed_corpus(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'hot' WHEN id < 19000 THEN 'books' WHEN id < 19500 THEN 'spam' END"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'é!' AS text", f"{source_expr} AS source"
    )


def test_poisson_quantile_matches_reference_cdf_across_means(spark):
    means = [1e-9, 0.3, 1.0, 7.5, 125.0, 160.0, 2000.0, 1e5]
    probabilities = [1e-12, 0.01, 0.3679, 0.5, 0.97, 0.999999]
    expected = []
    for mean in means:
        log_pmf = (
            count * math.log(mean) - mean - math.lgamma(count + 1)
            for count in range(int(1.1 * mean) + 200)
        )
        cdf = list(accumulate(map(math.exp, log_pmf)))
        expected += [bisect_right(cdf, probability) for probability in probabilities]
    cases_df = create_df(
        spark,
        "mean double, fraction double",
        [*product(means, probabilities), (0.0, 0.5)],
    )
    actual = cases_df.select(
        poisson_quantile(F.col("fraction"), F.col("mean")).alias("count")
    )
    assert values(actual, "count") == [*expected, 0]


def test_mix_matches_source_weights_and_shuffles_deterministically(spark, configure):
    weights = {"hot": 2, "books": 1, None: 1, "absent": 5}
    mixed = collect_rows(mix_sources(_make_skewed_corpus(spark), weights, epochs=2))
    assert Counter(values(mixed, "source")) == pytest.approx(
        {"hot": 20_000, "books": 10_000, None: 10_000}, rel=0.04
    )
    copy_counts = np.bincount(values(mixed, "doc_id"), minlength=20_000)
    assert (copy_counts[:16_000].mean(), copy_counts[:16_000].var()) == pytest.approx(
        (1.25, 1.25), rel=0.05
    )
    expected_copies = [
        (doc_id, copy)
        for doc_id, count in enumerate(copy_counts)
        for copy in range(count)
    ]
    assert sorted(values(mixed, "doc_id", "copy")) == expected_copies
    assert values(mixed, "shuffle_key") == sorted(values(mixed, "shuffle_key"))
    assert values(mixed[:2000], "source").count("hot") == pytest.approx(1000, abs=80)

    configure({"spark.sql.shuffle.partitions": "5"})
    assert (
        collect_rows(
            mix_sources(_make_skewed_corpus(spark).repartition(7), weights, epochs=2)
        )
        == mixed
    )
    assert (
        collect_rows(mix_sources(_make_skewed_corpus(spark), weights, epochs=2, seed=1))
        != mixed
    )


def test_default_weights_upsample_small_sources(spark):
    docs = documents(spark, [(1, "é" * 4, "a"), (2, None, None)], DOC_SOURCE_SCHEMA)
    actual = values(
        compute_source_rates(docs).orderBy("size"),
        "source",
        "size",
        "target_weight",
        "rate",
    )
    assert actual == [(None, 1, 0.25, 2.5), ("a", 9, 0.75, pytest.approx(7.5 / 9))]


def test_preserves_edge_case_rows_and_heavily_upsamples_tiny_source(spark, as_if_large):
    rows = [*((doc_id, text, "odd") for doc_id, text in EDGE_CASE_ROWS), (7, "x", None)]
    mixed = collect_rows(
        mix_sources(
            documents(spark, rows, DOC_SOURCE_SCHEMA), {"odd": 1000, None: 1}, epochs=12
        )
    )
    assert set(values(mixed, "doc_id", "text", "source")) == set(rows)
    copy_indices = sorted(row["copy"] for row in mixed if row["doc_id"] == 7)
    assert copy_indices == list(range(len(copy_indices))) and len(copy_indices) > 2000
    assert_conflicting_columns_preserved(mixed)


@pytest.mark.parametrize("shared_id", ["NULL", "0"])
def test_duplicate_rows_are_sampled_and_shuffled_independently(
    spark, configure, as_if_large, shared_id
):
    configure({"spark.sql.shuffle.partitions": "8"})
    columns = (
        f"if(id % 3 = 0, {shared_id}, id) AS doc_id",
        "'a copy' AS text",
        "'web' AS source",
        "id % 2 AS mark",
    )
    docs = spark.range(9000, numPartitions=8).selectExpr(*columns)
    mixed = collect_rows(mix_sources(docs).withColumn("task", F.spark_partition_id()))
    duplicates = [row for row in mixed if not row["doc_id"]]
    assert len(duplicates) == pytest.approx(3000, rel=0.06)
    assert values(duplicates, "copy").count(0) == pytest.approx(
        3000 * (1 - 1 / math.e), rel=0.06
    )
    assert max(Counter(values(mixed, "task")).values()) < len(mixed) / 6
    assert (
        collect_rows(
            mix_sources(docs.repartition(5)).withColumn("task", F.spark_partition_id())
        )
        == mixed
    )


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert collect_rows(mix_sources(documents(spark, [], DOC_SOURCE_SCHEMA))) == []
    for weights in ({"hot": -1}, {"absent": 1}, {}):
        with pytest.raises(ValueError, match="weight"):
            mix_sources(_make_skewed_corpus(spark), weights)
