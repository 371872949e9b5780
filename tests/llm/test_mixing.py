"""Test source mixing against a reference calculation of the per-source targets."""

from collections import Counter, defaultdict

import pytest

from adtally.llm.mixing import plan_mix
from adtally.llm.queries import standard_mix
from tests.llm.corpus import documents, edge_case_documents, generate_text, split_words
from tests.support.compare import assert_same_rows, collect_rows

SOURCES = ["web"] * 12 + ["Zoo", "books", "books", "é", "news", "news", "news", None]
ROWS = [(n, generate_text(n, 5 + n % 37), None, SOURCES[n % 20]) for n in range(1000)]
ROWS += [row for row in edge_case_documents() if row[0] != 9005] + [
    (1000, "", None, "silent")
]


def expected_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = {
            n: 2.0 * sizes[n]
            for n, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[n]
        }
        if not over_cap:
            return sizes, capped | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        capped, weights = capped | over_cap, {
            n: w for n, w in weights.items() if n not in over_cap
        }


def assert_meets_targets(mix, rows):
    sizes, targets = expected_targets(rows)
    allocations = mix.allotments().collect()
    by_source = defaultdict(list)
    assert_same_rows(
        [row[:2] for row in allocations], [(r[0], len(split_words(r[1]))) for r in rows]
    )
    for row in allocations:
        assert row.source_size == sizes[row.source] and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        assert row.target == pytest.approx(targets[row.source])
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            r.size for r in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


@pytest.fixture(scope="module")
def mix(spark):
    return standard_mix(documents(spark, ROWS))


def test_each_source_is_within_one_document_of_target(mix):
    assert_meets_targets(mix, ROWS)


def test_very_long_document_does_not_oversample_other_sources(spark):
    rows = [*ROWS, (2000, generate_text(0, 60_000), None, "web")]
    assert_meets_targets(standard_mix(documents(spark, rows)), rows)


def test_every_schedule_prefix_matches_target_proportions(mix):
    _, targets = expected_targets(ROWS)
    cumulative_words = Counter()
    for row in mix.schedule.orderBy("mixed", "finish").filter("words > 0").collect():
        cumulative_words[row.source] += row.words
        assert row.mixed == cumulative_words.total()
        assert all(
            -1e-6 < row.finish * targets[name] - cumulative_words[name] <= 61
            for name in targets
        )
    assert cumulative_words.total() == pytest.approx(sum(targets.values()), abs=30)


def test_applied_mix_matches_plan_regardless_of_partitioning(
    spark, mix, as_on_a_cluster
):
    docs = documents(spark, ROWS[::-1]).repartition(5)
    mixed_df = standard_mix(docs).apply(docs)
    assert mixed_df.dtypes == docs.dtypes
    expected = [
        row[:2] for row in mix.allotments().collect() for _ in range(row.copies)
    ]
    assert_same_rows(
        [(row[0], len(split_words(row[1]))) for row in collect_rows(mixed_df)], expected
    )


def test_oversized_budget_selects_all_documents_from_weighted_sources(spark):
    weight_rows = [("web", 0.7), ("news", 0.3), ("é", 0.0)]
    weights_df = spark.createDataFrame(weight_rows, ["source", "weight"])
    plan = plan_mix(documents(spark, ROWS[:100]), weights_df, budget_ratio=5)
    for source, copies in collect_rows(plan.allotments(), "source", "copies"):
        assert copies == (source in ("web", "news"))
