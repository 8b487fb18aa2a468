import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import queries
from rollcall.llm.quality import (
    RULES,
    QualityRule,
    drop_low_quality,
    fit_label_model,
    score_quality,
)
from tests.helpers import bag, read_rows
from tests.llm.corpus import (
    assert_preserves_clashing_columns,
    documents,
    make_edge_case_rows,
    prose,
    split_words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CLEAN_ROWS = [(n, prose(n)) for n in range(100)]

# Deliberately low-quality text: symbol spam, a navigation menu and all caps.
JUNK_ROWS = [
    (200, prose("spam").replace(" ", "### ")),
    (201, " | ".join(word for word in split_words(prose("menu")) if len(word) > 4)),
    (202, prose("loud").upper().replace(" ", "!! ")),
]


def compute_base_metrics(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "🙂",
        "#",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    texts += ["a b", "c a b", "c", "a a a a", prose(1, 49), prose(1, 50)]
    texts += [
        " ".join(["x"] * repeats + [f"w{n}" for n in range(30)]) for repeats in (30, 31)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    scored_df = score_quality(documents(spark, rows, clashing=True))
    assert bag(scored_df.select("doc_id", *BASE_METRIC_COLUMNS)) == bag(
        (row[0], *compute_base_metrics(row[1])) for row in rows
    )
    assert scored_df.where("kept IS NULL OR (base_failed AND kept)").count() == 0


def test_label_model_estimates_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    good_accuracy = np.array([0.97, 0.9, 0.8, 0.95, 0.85])
    junk_accuracy = np.array([0.9, 0.6, 0.8, 0.5, 0.7])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, good_accuracy, junk_accuracy
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    table = pa.table(
        {"n_words": [100] * 40_000} | {f"v{n}": votes[:, n] for n in range(5)}
    )
    rules = [QualityRule(f"v{n}", f"v{n}", good=1, junk=-1) for n in range(5)]
    model = fit_label_model(spark.createDataFrame(table), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(good_accuracy, abs=0.02)
    assert model.on_junk == pytest.approx(junk_accuracy, abs=0.03)


def test_predictions_match_held_out_labels(spark, larger_dir):
    scored_df = queries.quality_verdicts(spark, larger_dir)
    kept_by_doc_id = dict(
        scored_df.where("n_words >= 50").select("doc_id", "kept").collect()
    )
    confusion_matrix = Counter(
        (row["quality"], kept_by_doc_id.get(row["doc_id"]))
        for row in read_rows(larger_dir, "labels")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_keeps_clean_corpus_despite_individual_rule_failures(spark):
    without_stop_words = " ".join(
        word for word in split_words(prose("foreign", 200)) if len(word) > 5
    )
    scored_df = score_quality(
        documents(
            spark, [*CLEAN_ROWS, (100, without_stop_words), (101, prose(0).upper())]
        )
    )
    assert scored_df.where("kept").count() == 102
    assert sum(scored_df.where(rule.vote() < 0).count() for rule in RULES) >= 2


def test_drops_low_quality_rows_and_preserves_the_rest(spark):
    docs = documents(
        spark, CLEAN_ROWS + JUNK_ROWS + make_edge_case_rows(), clashing=True
    )
    filtered_df = drop_low_quality(docs)
    assert bag(filtered_df.select("doc_id")) == bag(
        (n,) for n in [*range(100), None, 903, 903, 903, 904]
    )
    assert_preserves_clashing_columns(filtered_df, docs)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_empty_text(spark, rows):
    scored_df = score_quality(documents(spark, rows))
    assert [row.kept for row in scored_df.collect()] == [False] * len(rows)
