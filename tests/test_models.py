import random
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_paper
from tests.support import (
    make_df,
    collect_rows,
    run_statement,
    sample_dir,
    collect_tuples,
)
from zonelake import catalog
from zonelake.models import classifier, clusters, queries, regression, topics
from zonelake.schemas import DISORDER_COLUMNS, build_uniform_schema


@pytest.fixture(scope="module")
def current(sample) -> pd.DataFrame:
    return pd.DataFrame(run_statement("upsert_prevalence_releases", sample))


def test_sample_regression_matches_numpy(spark, sample, current):
    predictors = [*DISORDER_COLUMNS, "unemployment"]
    complete_cases = current.dropna(subset=[*predictors, "suicide_deaths_rate"]).assign(
        intercept=1.0
    )
    design_matrix = complete_cases[[*predictors, "intercept"]]
    target = complete_cases["suicide_deaths_rate"]
    solution, [residual_sum_squares], *_ = np.linalg.lstsq(design_matrix, target)

    fit = collect_rows(queries.suicide_rate_regression(spark, sample))
    coefficients = {row["predictor"]: row["coefficient"] for row in fit}
    assert coefficients == pytest.approx(
        dict(zip(design_matrix.columns, solution)), rel=1e-8
    )
    assert fit[0]["row_count"] == len(complete_cases)
    assert fit[0]["r_squared"] == pytest.approx(
        1 - residual_sum_squares / (target.var(ddof=0) * len(target))
    )


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(1, 2, 3), (2, 5, 4)],
        [(x, 0.1, x * x) for x in range(9)],
        [(x, 0.3 * x + 7, x * x) for x in range(9)],
    ],
    ids=["no rows", "too few rows", "constant predictor", "collinear predictors"],
)
def test_rank_deficient_regression_returns_nulls(spark, points):
    df = make_df(
        spark,
        build_uniform_schema("double", "aby"),
        (dict(zip("aby", point)) for point in points),
    )
    fit = collect_tuples(regression.fit_least_squares(df, "y", ["a", "b"]))
    assert fit == [(name, None, len(points), None) for name in ("a", "b", "intercept")]


def test_sample_clustering_converges_and_is_deterministic(spark, sample, current):
    means = current.groupby("entity")[list(DISORDER_COLUMNS)].mean().dropna()
    profiles = (means - means.mean()) / means.std(ddof=0)
    clustered_rows = collect_rows(queries.entity_profile_clusters(spark, sample))
    result = pd.DataFrame(clustered_rows).set_index("entity")
    assert sorted(result.index) == list(profiles.index)
    assert set(result["cluster_id"]) == set(range(5))

    assignments = result["cluster_id"][profiles.index]
    centroids = profiles.groupby(assignments).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments]
    assert result["centre_distance"][profiles.index].to_numpy() == pytest.approx(
        assigned_distances
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.99
    rerun_assignments = collect_tuples(
        queries.entity_profile_clusters(spark, sample), "entity", "cluster_id"
    )
    assert dict(rerun_assignments) == assignments.to_dict()


@pytest.mark.parametrize(
    "levels", [[], [1, 1, 1], [1, 1, 2, 3], [1, 1.01, 1.02, 1.03, 900, 900]]
)
def test_small_input_yields_one_cluster_per_distinct_profile(spark, levels):
    base_profile = dict.fromkeys(DISORDER_COLUMNS, 0.1)
    rows = [
        base_profile | {"entity": str(n), "schizophrenia": level}
        for n, level in enumerate(levels)
    ]
    clustered_rows = collect_rows(
        clusters.cluster_entities(make_df(spark, catalog.PREVALENCE_FIELDS, rows))
    )
    assert {row["cluster_id"] for row in clustered_rows} == set(range(len(set(levels))))
    assert [row["centre_distance"] for row in clustered_rows] == pytest.approx(
        [0] * len(levels)
    )


@pytest.mark.parametrize("size, margin", [("sf0.01", 0.1), ("sf0.1", 0.25)])
def test_sample_classifier_beats_majority_class_baseline(spark, size, margin):
    predictions = collect_tuples(
        queries.paper_disorder_classifier(spark, sample_dir(size))
    )
    assert all(paper_id[-1] in "012" for paper_id, _, _ in predictions)
    [(_, majority_count)] = Counter(actual for _, actual, _ in predictions).most_common(
        1
    )
    correct_count = sum(actual == predicted for _, actual, predicted in predictions)
    assert (correct_count - majority_count) / len(predictions) >= margin


def test_saved_model_scores_new_articles_and_is_not_trained_on_holdout(
    spark, lake, feed
):
    feed(
        "scholar_papers",
        *(make_paper(f"a{n}", "ptsd", abstract="worry and dread") for n in range(4, 8)),
        *(
            make_paper(f"b{n}", "addiction", abstract="craving and relapse")
            for n in range(4, 8)
        ),
        make_paper("c0", "depression", abstract="relapse of low mood"),
    )
    predictions_df = classifier.train_and_test(lake)
    assert collect_tuples(predictions_df) == [("c0", "depression", "substance abuse")]
    new_articles_df = make_df(
        spark,
        build_uniform_schema("string", ["title", "abstract"]),
        [{"title": "dread", "abstract": ""}],
    )
    assert collect_tuples(
        classifier.predict(classifier.load(lake), new_articles_df), "predicted"
    ) == [("anxiety",)]


@pytest.mark.parametrize("training", [[], [make_paper("a9", "ptsd", abstract="")]])
def test_classifier_handles_zero_or_one_training_example(lake, feed, training):
    feed("scholar_papers", make_paper("a0", "addiction"), *training)
    predictions_df = classifier.train_and_test(lake)
    assert collect_tuples(predictions_df, "predicted") == [
        ("anxiety" if training else None,)
    ]


def collect_themes(spark, abstracts: list[str], themes: int) -> list[dict]:
    rows = (
        {"feed": "pmc", "paper_id": f"{n:03}", "abstract": text}
        for n, text in enumerate(abstracts)
    )
    articles_df = make_df(
        spark, build_uniform_schema("string", ["feed", "paper_id", "abstract"]), rows
    )
    return sorted(
        collect_rows(topics.extract_article_themes(articles_df, themes)),
        key=lambda row: row["paper_id"],
    )


def test_topic_model_recovers_synthetic_themes(spark):
    rng = random.Random(4)
    theme_words = [
        ["sleep", "night", "dream", "nap"],
        ["gene", "cell", "protein", "dna"],
    ]
    theme_words.append(["school", "pupil", "class", "exam"])
    abstracts = [" ".join(rng.choices(theme_words[n % 3], k=30)) for n in range(90)]
    *rows, stop_words_row = collect_themes(spark, [*abstracts, "the of and"], themes=3)
    assert len({(n % 3, row["main_theme"]) for n, row in enumerate(rows)}) == 3
    for words, row in zip(theme_words, rows):
        assert set(row["main_theme_words"][:4]) == set(words)
    assert all(
        sum(row["theme_mix"]) == pytest.approx(1) for row in [*rows, stop_words_row]
    )
    assert stop_words_row["main_theme"] is None


def test_topic_model_recovers_theme_outside_20k_most_frequent_words(spark):
    rng = random.Random(6)
    common_words = [
        "x" + "".join(letters) for letters in product("bcdfghklmnpq", repeat=4)
    ]
    word_groups = common_words[::2], common_words[1::2]
    abstracts = [" ".join(rng.sample(word_groups[n % 2], 600)) for n in range(2_100)]
    rare_words = [
        "sleep",
        "night",
        "dream",
        "nap",
        "insomnia",
        "pillow",
        "snoring",
        "rest",
    ]
    abstracts += [" ".join(rng.choices(rare_words, k=200)) for _ in range(40)]
    document_frequency = Counter(
        word for text in abstracts for word in set(text.split())
    )
    assert not set(rare_words) & {
        word for word, _ in document_frequency.most_common(20_000)
    }

    rows = sorted(
        collect_themes(spark, abstracts, themes=4), key=lambda row: int(row["paper_id"])
    )
    assert {frozenset(row["main_theme_words"]) for row in rows[-40:]} == {
        frozenset(rare_words)
    }


def test_main_theme_is_null_only_for_abstracts_without_tokens(spark):
    empty_row, single_word_row = collect_themes(spark, ["", "lonely"], themes=2)
    assert (empty_row["theme_mix"], empty_row["main_theme"]) == ([0.5, 0.5], None)
    assert single_word_row["main_theme_words"] == ["lonely"]


def test_every_sample_article_has_theme_distribution(spark, sample):
    rows = collect_rows(queries.abstract_topics(spark, sample))
    assert len(rows) == len(run_statement("all_articles", sample))
    assert len({row["main_theme"] for row in rows} - {None}) > 3
