import random
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import jaccard
from shoptrail.llm.cliques import proven_stars
from shoptrail.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from shoptrail.llm.minhash import (
    JaccardSettings,
    posteriors,
    prune_candidate_pairs,
    signatures,
)
from shoptrail.llm.words import WordSequence
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    words_of,
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 20_000)
    numeric_words = list(map(str, range(15)))
    texts = [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(70)]
    texts += [f"{passage} {generate_text(rng, 20)}" for _ in range(40)] + [
        generate_text(rng, 50) for _ in range(20)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        *(" ".join(numeric_words[:n]) for n in (12, 14, 15)),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts.append(generate_text(rng, 200))
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.fixture(scope="module")
def links(texts):
    words_by_doc = {
        doc_id: words for doc_id, text in texts.items() if (words := words_of(text))
    }
    shingles = {
        doc_id: {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
        for doc_id, words in words_by_doc.items()
    }
    similarity = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    return {pair: value for pair, value in similarity.items() if value >= 0.8}


@pytest.fixture(scope="module")
def classes(texts, links):
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in links:
        clusters |= dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
    return clusters


@pytest.mark.parametrize("block_texts", [1024, 8])
def test_clusters_and_link_counts_match_brute_force(
    spark, texts, links, classes, block_texts
):
    expected = [
        (doc_id, min(classes[doc_id]), sum(doc_id in pair for pair in links))
        for doc_id in texts
    ]
    docs = documents(spark, [*texts.items(), next(iter(texts.items())), (None, "one")])
    assert_same_rows(cluster_near_duplicates(docs, block_texts=block_texts), expected)


def test_finds_all_similar_pairs_with_exact_similarity(spark, texts, links):
    pairs, members = find_similar_pairs(documents(spark, texts.items()))
    text_id_by_doc = dict(collect_rows(members))
    expected = {
        (*sorted([text_id_by_doc[a], text_id_by_doc[b]]), value)
        for (a, b), value in links.items()
        if value < 1
    }
    assert 0.8 in links.values()
    assert_same_rows(pairs, expected)


def test_deduplication_keeps_lowest_id_per_brute_force_cluster(spark, texts, classes):
    deduplicated = drop_near_duplicates(documents(spark, texts.items()), block_texts=8)
    assert_same_rows(
        deduplicated.select("doc_id"), {(min(members),) for members in classes.values()}
    )


def test_non_clique_cluster_forms_one_star_excluding_outliers(spark):
    rng = random.Random(5)
    base_text = generate_text(rng, 150)
    variants = [
        *(apply_random_edits(rng, base_text, 3) for _ in range(60)),
        base_text,
        apply_random_edits(rng, base_text, 12),
    ]
    texts = documents(spark, enumerate(variants)).selectExpr(
        "doc_id AS text_id", "text"
    )
    stars = proven_stars(
        texts.selectExpr("text_id", "0L AS bucket"), texts, JaccardSettings()
    )
    assert_same_rows(stars, [(text_id, 0) for text_id in range(61)])


def test_deduplication_keeps_one_document_per_cluster_with_all_columns(spark):
    docs = documents(
        spark, [(2, "a b c"), (1, "a  b\nc"), (3, "a b"), (4, None), (5, None)]
    )
    assert_same_rows(drop_near_duplicates(docs), docs.filter("doc_id != 2"))


def test_large_cluster_has_exact_link_counts_with_bounded_tile_rows(spark, monkeypatch):
    rng = random.Random(14)
    tile_row_counts = []
    original_tiles = jaccard._tiles

    def spy_on_tiles(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(jaccard, "_tiles", spy_on_tiles)
    base_text = generate_text(rng, 120)
    docs = documents(
        spark,
        enumerate(
            [
                *(apply_random_edits(rng, base_text, 1) for _ in range(3000)),
                apply_random_edits(rng, base_text, 12),
            ]
        ),
    )
    cluster_counts = (
        cluster_near_duplicates(docs, block_texts=16)
        .groupBy("class_id", "n_links")
        .count()
    )
    assert_same_rows(cluster_counts, [(0, 2999, 3000), (3000, 0, 1)])
    assert tile_row_counts[0] < 3000 * JaccardSettings().bands


def test_empty_input_returns_no_clusters(spark):
    assert collect_rows(cluster_near_duplicates(documents(spark, []))) == []


def test_posterior_matches_numerically_integrated_likelihood():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    likelihood = similarity**20 * (1 - similarity) ** 12
    assert posteriors(32, 0.8)[20] == pytest.approx(
        likelihood[similarity >= 0.8].sum() / likelihood.sum(), rel=1e-4
    )


def test_false_negative_rate_at_threshold_is_within_documented_bound():
    settings = JaccardSettings()
    lsh_miss_probability = (1 - 0.8**settings.band_values) ** settings.bands
    prune_probability = sum(
        comb(n, m) * 0.8**m * 0.2 ** (n - m)
        for n, min_matches in settings.least_matches.items()
        for m in range(min_matches)
    )
    assert lsh_miss_probability + prune_probability < 1e-5


def test_pruning_drops_texts_that_only_share_a_passage():
    rng = random.Random(4)
    settings = JaccardSettings()
    passage = generate_text(rng, 100)
    texts = [f"{passage} {generate_text(rng, 100)}" for _ in range(30)]
    signature_matrix = signatures(
        WordSequence(pa.array([*texts, apply_random_edits(rng, texts[0], 2)])), settings
    )
    assert prune_candidate_pairs(
        signature_matrix, np.array(list(combinations(range(31), 2))).T, settings
    ).tolist() == [[0], [30]]
