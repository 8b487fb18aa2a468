from collections import Counter, defaultdict

import pytest

from rollcall.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    resample,
    schedule_blocks,
)
from tests.helpers import bag
from tests.llm.corpus import (
    assert_preserves_clashing_columns,
    documents,
    make_edge_case_rows,
    prose,
    records,
    split_words,
)

SOURCES = ["web", "web", "web", "Zines", "books", "Ａ", "🙂", "code"]
ROWS = [(n, prose(n, 5 + 37 * n % 900), "en", SOURCES[n % 8]) for n in range(160)]
ROWS += [*make_edge_case_rows(), (906, "", "en", "silent")]
RECIPE = MixConfig(block_words=100)


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * w / sum(uncapped_weights.values())
            for source, w in uncapped_weights.items()
        }
        newly_capped = {
            s: 2 * sizes[s] for s, target in targets.items() if target > 2 * sizes[s]
        }
        if not newly_capped:
            return sizes, capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS, clashing=True)


@pytest.fixture(scope="module")
def weights(docs):
    return assign_cyclic_weights(docs, (5, 2, 1))


@pytest.fixture(scope="module")
def mix(docs, weights):
    plan = mix_sources(docs, weights, RECIPE)
    return records(plan.documents), records(plan.pieces)


def test_each_source_meets_its_target_word_count(mix):
    sizes, targets = compute_expected_targets(ROWS)
    assert bag((r["doc_id"], r["size"]) for r in mix[0]) == bag(
        (r[0], len(split_words(r[1]))) for r in ROWS
    )
    sampled_words = Counter()
    for row in mix[0]:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_blocks_are_full_except_last_per_source(mix):
    blocks = defaultdict(list)
    for piece in sorted(mix[1], key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["words"] for previous in blocks[piece["slot"]]
        )
        blocks[piece["slot"]].append(piece)
    assert sorted(blocks) == list(range(len(blocks)))
    assert all(
        len({piece["source"] for piece in block}) == 1 for block in blocks.values()
    )
    partial_block_sources = [
        b[0]["source"] for b in blocks.values() if sum(p["words"] for p in b) != 100
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))


def test_every_schedule_prefix_approximates_source_weights(spark):
    block_counts = {"a": 3000, "b": 1100, None: 37, "d": 1}
    schedule = sorted(
        schedule_blocks(
            spark.createDataFrame(block_counts.items(), "source string, blocks long")
        ).collect()
    )
    assert [slot for slot, _, _ in schedule] == list(range(4138))
    running_counts = Counter()
    for slot, source, block in schedule:
        assert block == running_counts[source]
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - (slot + 1) * n / 4138) < 5
            for name, n in block_counts.items()
        )
    assert running_counts == block_counts


def test_resample_matches_plan_regardless_of_partitioning(docs, weights, mix):
    resampled_df = resample(docs.repartition(7), weights, RECIPE)
    expected = [
        (row["doc_id"], row["size"]) for row in mix[0] for _ in range(row["uses"])
    ]
    actual = [
        (row["doc_id"], len(split_words(row["text"]))) for row in records(resampled_df)
    ]
    assert bag(actual) == bag(expected)
    assert_preserves_clashing_columns(resampled_df, docs)


def test_unweighted_sources_are_skipped_and_others_are_capped(spark):
    docs = documents(spark, [(1, "a b c", "en", "x"), (2, prose(2), "en", "y")])
    weights = spark.createDataFrame(
        [("x", 1.0), ("z", 9.0)], "source string, weight double"
    )
    plan_df = mix_sources(docs, weights).documents
    assert dict(plan_df.select("doc_id", "taken").collect()) == {1: 6, 2: 0}


def test_empty_input_returns_empty_mix(no_documents):
    plan = mix_sources(no_documents, assign_cyclic_weights(no_documents, (1,)))
    assert plan.documents.count() == plan.pieces.count() == 0
