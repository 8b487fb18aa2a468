import random
from collections import Counter
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest

from rollcall.operators.frames import create_small_df
from rollcall.operators.similarity import sets
from rollcall.operators.similarity.edits import join_within_two_edits
from rollcall.operators.similarity.trigrams import trigram_similarity_join
from rollcall.queries import audits, directory, directory_sql
from rollcall.sources.scratch import materialize
from tests import brute_force
from tests.brute_force import edit_distance, fold, jaccard, joined, trigrams
from tests.helpers import bag, read_rows, run_sql
from tests.tables import write_tables


def column(spark, values):
    return create_small_df(spark, [(value,) for value in values], "value string")


def generate_texts_and_misspellings(seed, alphabet, lengths, max_edits):
    rng = random.Random(seed)
    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    misspelled = []
    for text in originals * 6:
        for _ in range(rng.randint(0, max_edits(text))):
            position = rng.randint(0, len(text))
            inserted = rng.choice(["", rng.choice(alphabet)])
            num_removed = rng.randint(0, 1)
            text = text[:position] + inserted + text[position + num_removed :]
        misspelled.append(text)
    return set(originals), set(misspelled)


def test_edit_distance_join_matches_brute_force(spark):
    right, left = generate_texts_and_misspellings(
        1, "ab é😀", [*range(22)] * 3 + [70], lambda text: 4
    )
    scored_pairs = [(a, b, edit_distance(a, b)) for a, b in product(left, right)]
    result_df = join_within_two_edits(
        column(spark, [*left, *left, None]), column(spark, right)
    )
    assert bag(result_df) == bag(pair for pair in scored_pairs if pair[2] <= 2)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_trigram_join_matches_brute_force(spark, threshold):
    lengths = [*range(50), 80, 85, 165, 400]
    originals, misspelled = generate_texts_and_misspellings(
        2, "abcdef é😀", lengths, lambda text: 1 + len(text) // 7
    )
    left = misspelled | {text[: len(text) * 2 // 3] for text in originals}
    right = originals | {text[len(text) // 3 :] for text in originals}
    scored_pairs = [
        (a, b, jaccard(trigrams(a), trigrams(b))) for a, b in product(left, right)
    ]
    result_df = trigram_similarity_join(
        column(spark, left), column(spark, [*right, None]), threshold
    )
    assert bag(result_df) == bag(pair for pair in scored_pairs if pair[2] >= threshold)


def test_trigram_join_prunes_candidates_sharing_only_rare_trigrams(
    spark, scratch_folders
):
    # All texts share the rarest trigrams of their group, but only one pair is similar.
    prefixes = [
        "".join(chr(0x4E00 + 6 * group + n) for n in range(6)) for group in range(200)
    ]
    left = [f"{prefix} abcdefghijklm" for prefix in prefixes] + ["annabel leigh"]
    right = [f"{prefix} nopqrstuvwxyz" for prefix in prefixes] + ["annabel leight"]
    original_conf = spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition")
    result_df = trigram_similarity_join(column(spark, left), column(spark, right), 0.6)
    assert result_df.collect() == [("annabel leigh", "annabel leight", 11 / 12)]
    scratch_tables = [
        pq.read_table(folder) for folder in scratch_folders if folder.exists()
    ]
    assert [
        table.num_rows
        for table in scratch_tables
        if "left_number" in table.column_names
    ] == [1]
    assert (
        spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == original_conf
    )


def test_find_similar_sets_returns_similar_and_identical_pairs(spark):
    rng = random.Random(3)
    input_sets = []
    for size in [1, 2, 3, 5, 10, 20, 50, 300] * 3:
        base = {0, *rng.sample(range(1, 5_000), size - 1)}
        input_sets += [
            base,
            base,
            base | {-1},
            set(rng.sample(sorted(base), (size + 1) // 2)),
        ]
    members = [
        (set_id, str(element))
        for set_id, elements in enumerate(input_sets)
        for element in elements
    ]
    scored_pairs = [
        (a, b, jaccard(input_sets[a], input_sets[b]))
        for a, b in combinations(range(len(input_sets)), 2)
    ]
    result_df = sets.find_similar_sets(
        create_small_df(spark, members * 2, "set_id int, element string")
    )
    assert bag(result_df) == bag(pair for pair in scored_pairs if pair[2] >= 0.8)


@pytest.mark.parametrize(("shared", "size"), [(1, 4), (3, 6), (5, 6)])
def test_elements_common_to_all_sets_produce_no_candidate_pairs(spark, shared, size):
    element_expr = f"if(id % {size} < {shared}, id % {size}, id) element"
    members_df = spark.range(20_000 * size).selectExpr(
        f"id div {size} set_id", element_expr
    )
    assert sets._find_candidate_pairs(
        materialize(sets._build_minhash_sketches(members_df)), members_df, 0.8
    ).isEmpty()


def test_approx_similar_lists_matches_exact_similarity(spark, larger_dir):
    expected = run_sql(
        larger_dir, f"FROM ({directory_sql.LIST_SIMILARITIES}) WHERE similarity >= 0.8"
    )
    assert expected.num_rows > 10
    assert bag(directory.approx_similar_lists(spark, larger_dir)) == bag(
        expected.to_pylist()
    )


def test_approx_similar_lists_compares_valid_addresses_across_pages(spark, tmp_path):
    entries = [
        ("EX", "a", ["x@t", "y@t", None]),
        ("EX", "B", ["X@T ", "none"]),
        ("EX", "B", ["y@t", "y@t"]),
        ("SMTP", "c", ["x@t", "y@t"]),
        ("EX", None, ["x@t", "y@t"]),
        ("EX", "d", [""]),
        ("EX", "e", [""]),
    ]
    pages = [
        (
            index,
            entry_type,
            name,
            [None] + [(email, *[None] * 4) for email in emails],
            None,
        )
        for index, (entry_type, name, emails) in enumerate(entries)
    ]
    data_dir = write_tables(tmp_path, {"address_book": pages})
    assert directory.approx_similar_lists(spark, data_dir).collect() == [
        ("B", "a", 1.0)
    ]


def test_fuzzy_match_candidates_matches_brute_force(spark, data_dir):
    def count_full_names(people):
        normalized = [
            (fold(person["first_name"]), fold(person["last_name"])) for person in people
        ]
        return Counter(joined(*parts) for parts in normalized if all(parts))

    roster = read_rows(data_dir, "roster")
    contacts = brute_force.build_contacts(
        brute_force.flatten_members(read_rows(data_dir, "address_book"))
    )
    pairs = product(
        count_full_names(brute_force.newcomers(roster, contacts)),
        count_full_names(roster).items(),
    )
    scored_pairs = [
        (new_name, roster_name, edit_distance(new_name, roster_name), row_count)
        for new_name, (roster_name, row_count) in pairs
    ]
    expected = [pair for pair in scored_pairs if pair[2] <= 2]
    assert expected
    assert bag(audits.fuzzy_match_candidates(spark, data_dir)) == bag(expected)


def test_unmatched_names_map_to_most_similar_employee(spark, data_dir):
    ids_by_name = {}
    for employee in read_rows(data_dir, "employees"):
        if employee["name"] is not None:
            ids_by_name.setdefault(fold(employee["name"]), set()).add(
                employee["employee_id"]
            )
    expected = set()
    for row in read_rows(data_dir, "roster"):
        surname = row["last_name"] if row["maiden_name"] is None else row["maiden_name"]
        name = fold(joined(row["first_name"], surname))
        best_match = max(
            sorted(ids_by_name),
            key=lambda candidate: jaccard(trigrams(name), trigrams(candidate)),
        )
        similarity = jaccard(trigrams(name), trigrams(best_match))
        if name not in ids_by_name and similarity >= 0.6:
            expected.add(
                (
                    name,
                    best_match,
                    min(ids_by_name[best_match] - {None}, default=None),
                    similarity,
                )
            )
    assert expected
    assert bag(audits.approx_employee_name_match(spark, data_dir)) == bag(expected)
