"""Tests for near-duplicate grouping (against all-pairs comparison), MinHash, LSH and components."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelgauge.llm import linking
from panelgauge.llm.components import connected_components
from panelgauge.llm.linking import SimilarityLinker
from panelgauge.llm.minhash import Banding, ClassicMinHash, LshBanding
from panelgauge.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from panelgauge.llm.shingles import Shingler
from panelgauge.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_same_rows, collect_tuples


def make_variants(count: int) -> list[str]:
    """Build copies above and below the similarity threshold, plus a chain with dissimilar ends."""
    rng = random.Random(1)
    base = generate_text(1, 100)
    chain_base = generate_text(2, 100)
    copies = [
        replace_words(base, *rng.sample(range(0, 100, 9), n % 6)) for n in range(count)
    ]
    return copies + [
        replace_words(chain_base, *range(0, 12 * step, 6)) for step in range(8)
    ]


def test_groups_match_brute_force(spark):
    exactly_at_threshold = ["a b c d e f g", "a b c d e f g h"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        *exactly_at_threshold,
        *make_variants(60),
    ]
    rows = [(3 * i - 50, text) for i, text in enumerate(reversed(texts))]
    docs = make_documents_df(
        spark, [*rows, rows[0], (None, "no id")], key="mine", size="mine"
    )
    assert_same_rows(
        find_near_duplicate_groups(docs, shingle_words=4),
        [*brute_force.find_near_duplicates([*rows, rows[0]], 4), (None, 1, None, True)],
    )


def test_groups_match_brute_force_with_single_lsh_bucket(spark):
    def make_constant_signatures(shingle_sets):
        return np.zeros((len(shingle_sets.sizes), 1), np.uint64)

    rows = list(
        enumerate(
            [*make_variants(40), *(generate_text(seed, 50) for seed in range(10, 20))]
        )
    )
    linker = SimilarityLinker(
        Shingler(4), make_constant_signatures, Banding(1, 1), 0.8, tile_shingles=700
    )
    actual = linker.groups(make_documents_df(spark, rows).toDF("key", "text"))
    assert_same_rows(
        actual, [row[:3] for row in brute_force.find_near_duplicates(rows, 4)]
    )


def test_templated_pages_match_brute_force_without_repeated_comparisons(
    spark, monkeypatch
):
    rng = random.Random(1)
    template = generate_text(1, 300).split()

    def make_page() -> str:
        slots = {
            position: f"value{rng.randrange(10)}" for position in range(10, 300, 20)
        }
        return " ".join(
            slots.get(position, word) for position, word in enumerate(template)
        )

    def tiles_spy(*args, original_tiles=linking._tiles):
        assignments.extend(
            collect_tuples(
                original_tiles(*args), "hub", "tile", "node", "probes", "answers"
            )
        )
        return original_tiles(*args)

    assignments = []
    monkeypatch.setattr(linking, "_tiles", tiles_spy)
    monkeypatch.setattr(linking, "MAX_UNPOOLED_PAIRS", 100_000)
    rows = [(doc_id, make_page()) for doc_id in range(600)]
    actual = find_near_duplicate_groups(make_documents_df(spark, rows), shingle_words=4)
    assert_same_rows(actual, brute_force.find_near_duplicates(rows, 4))

    tiles = defaultdict(list)
    for hub, tile, *member in sorted(assignments):
        tiles[hub, tile].append(member)
    pairs = (
        zip(*pair) for members in tiles.values() for pair in combinations(members, 2)
    )
    pair_counts = Counter(
        nodes for nodes, probes, answers in pairs if any(probes) and any(answers)
    )
    assert set(pair_counts.values()) == {1}
    assert max(map(len, tiles.values())) < len(rows) / 3


def test_deduplicates_rows_with_null_ids(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    rows = [
        (2**63 - 1, first),
        (None, replace_words(first, 50)),
        (None, generate_text(3, 100)),
    ]
    rows += [(None, second), (None, second), (None, replace_words(second, 50))]
    deduplicated = drop_near_duplicates(make_documents_df(spark, rows, _dropped="mine"))
    prefixes = deduplicated.selectExpr("doc_id", "left(text, 20) AS beginning")
    assert_same_rows(
        prefixes, [(key, text[:20]) for key, text in (rows[0], *rows[2:4])]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(1000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2100)),
        (7000, 7001),
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges * 2, "one BIGINT, other BIGINT")
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(collect_tuples(actual)) == brute_force.lowest_reachable(nodes, edges)


@pytest.mark.parametrize("sign", [LshBanding(256), ClassicMinHash(256)])
@pytest.mark.parametrize("size", [5, 50, 2000])
def test_signature_match_rate_approximates_jaccard_similarity(sign, size):
    texts = [
        " ".join(f"w{pair}x{n}" for n in range(count))
        for pair in range(100)
        for count in (size, size * 4 // 5)
    ]
    signatures = sign(Shingler(1).sets(pa.array(texts)))
    assert signatures.all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.015)
    buckets = Banding(32, 8).buckets(signatures)
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(0.8**8, abs=0.03)


def test_tuning_selects_widest_bands_meeting_target_recall():
    assert Banding.tuned(0.8, 0.999, 96) == Banding(bands=18, rows=5)
    with pytest.raises(ValueError):
        Banding.tuned(0.1, 0.999, 8)
