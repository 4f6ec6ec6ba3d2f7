"""Test the quality and toxicity classifiers: their optimisers on small problems and accuracy on held-out texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_words,
    generate_sentence,
    with_conflicting_columns,
)
from tillroll.llm.quality_classifier import (
    Example,
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
)
from tillroll.llm.queries import toxicity_scores
from tillroll.llm.tasks import ROW_BYTES
from tillroll.llm.toxicity import TermMatrix, fit_toxicity_model, minimise_risk
from tillroll.llm.training import bounded_sample, score_texts, clean_labels
from tillroll.llm.words import Words

# Synthetic insult stems.
INSULTS = ("grumz", "snarq", "blatw")
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9000),
    (None, "no id"),
    (9000, None),
    (9100, generate_sentence(1, 50_000)),
]


def generate_corrupted_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    words = generate_words(seed, 20 + seed % 50)
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(np.repeat(words[:9], 6)),
    ][seed % 3]


def generate_toxic_text(seed: int) -> str:
    return f"{generate_sentence(seed, 30)} {INSULTS[seed % 3].title()}{generate_words(seed, 2)[1]}! {generate_sentence(-seed, seed % 90)}"


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


def scores(docs, model) -> list[float]:
    return [row.score for row in score_texts(docs, model).collect()]


def test_dual_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 3))
    signs = np.sign(points @ [1, -2, 0] + 0.5 + rng.normal(size=60))
    examples = [
        Example(np.arange(3), point, int(sign > 0))
        for point, sign in zip(points, signs)
    ]
    fitted = np.append(
        *dual_coordinate_descent(examples, 3, cost=2, tolerance=1e-7, max_passes=20_000)
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + 2 * np.maximum(1 - signs * (points @ weights[:3] + weights[3]), 0).sum()
        )

    assert all(
        objective(fitted) <= objective(fitted + step)
        for step in rng.normal(scale=0.01, size=(500, 4))
    )


def test_log_count_ratios_indicate_class_and_are_zero_for_unseen_features():
    ratios = log_count_ratios(np.array([[50, 0, 50, 0], [0, 500, 500, 0]]))
    assert ratios[0] < -4 and ratios[1] > 4 and abs(ratios[2]) < 0.01 and ratios[3] == 0


def test_quality_model_classifies_held_out_docs_using_only_text(spark):
    rows = [
        (
            seed,
            (
                generate_sentence(seed, 20 + seed % 200)
                if seed % 4
                else generate_corrupted_text(seed)
            ),
        )
        for seed in range(400)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows + EDGE_CASE_ROWS))
    labels_df = labels(
        spark,
        [
            *((seed, int(seed % 4 > 0)) for seed in range(200)),
            (9000, 0),
            (9100, 1),
            (None, 1),
        ],
    )
    model = fit_quality_model(docs, with_conflicting_columns(labels_df))
    held_out_scores = collect_by_doc_id(
        score_texts(create_documents_df(spark, rows[200:]), model), "score"
    )
    assert {seed: score > 0.5 for seed, score in held_out_scores.items()} == {
        seed: seed % 4 > 0 for seed in range(200, 400)
    }
    all_scores = scores(docs, model)
    assert len(all_scores) == docs.count() and all(
        0 <= score <= 1 for score in all_scores
    )
    assert (
        all_scores[200:400] == [held_out_scores[seed] for seed in range(200, 400)]
        and all_scores[400] == all_scores[401]
    )


@pytest.mark.parametrize(
    ("known", "side"), [([], 0), ([(1, 1), (2, 1)], 1), ([(1, 0)], -1)]
)
def test_quality_score_is_constant_when_a_class_is_missing(spark, known, side):
    docs = create_documents_df(
        spark,
        [(1, generate_sentence(1, 30)), (2, None), (3, generate_corrupted_text(3))],
    )
    (score,) = set(scores(docs, fit_quality_model(docs, labels(spark, known))))
    assert np.sign(round(score - 0.5, 9)) == side


def test_toxicity_model_learns_from_positive_and_unlabelled_data(spark):
    rows = [
        (
            seed,
            (
                generate_toxic_text(seed)
                if seed % 10 == 0
                else generate_sentence(seed, 20 + seed % 100)
            ),
        )
        for seed in range(1500)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows + EDGE_CASE_ROWS))
    model = fit_toxicity_model(
        docs.filter("doc_id % 10 = 0 AND doc_id < 500"), docs, prior=0.1
    )
    all_scores = scores(docs, model)
    assert [score > 0.5 for score in all_scores] == [
        seed % 10 == 0 for seed in range(1500)
    ] + [False] * len(EDGE_CASE_ROWS)


def test_heavily_duplicated_toxic_text_does_not_change_scores(spark, tmp_path):
    def score_corpus(name: str, rows: list[tuple]) -> dict:
        df = spark.createDataFrame(
            rows, "doc_id bigint, text string, toxic int"
        ).coalesce(2)
        df.drop("toxic").write.parquet(str(tmp_path / name / "documents.parquet"))
        df.drop("text").write.parquet(str(tmp_path / name / "labels.parquet"))
        return collect_by_doc_id(toxicity_scores(spark, str(tmp_path / name)), "score")

    rows = [
        (
            (seed, generate_sentence(seed, 40), 0)
            if seed % 10
            else (seed, generate_toxic_text(seed), 1)
        )
        for seed in range(1000)
    ]
    duplicates = [(doc_id, generate_toxic_text(10), 1) for doc_id in range(1000, 1500)]
    skewed_scores = score_corpus("hot", rows + duplicates)
    assert [
        doc_id
        for doc_id, _, toxic in rows + duplicates
        if (skewed_scores[doc_id] > 0.5) != toxic
    ] == []
    assert {doc_id: skewed_scores[doc_id] for doc_id in range(1000)} == pytest.approx(
        score_corpus("plain", rows)
    )


def test_term_selection_includes_unsampled_toxic_examples(spark):
    rows = [
        (seed, generate_sentence(seed, 8) + ("" if seed % 10 else f" {INSULTS[0]}"))
        for seed in range(500)
    ]
    docs = create_documents_df(spark, rows)
    model = fit_toxicity_model(
        docs.filter("doc_id % 10 = 0"), docs, prior=0.1, sample_bytes=2 * ROW_BYTES
    )
    assert Words(pa.array([INSULTS[0]])).hashes[0] in model.vocabulary


def test_learns_rare_insults_among_thousands_of_common_ones(spark):
    # Both lists of insults are synthetic.
    common = " ".join(f"q{index:03x}" for index in range(3000))
    rare = " ".join(INSULTS)
    toxic_texts = [
        f"{generate_sentence(seed, 5)} {common if seed < 20 else rare}"
        for seed in range(30)
    ]
    docs = create_documents_df(
        spark,
        enumerate(
            [*toxic_texts, *(generate_sentence(seed, 30) for seed in range(30, 300))]
        ),
    )
    model = fit_toxicity_model(docs.filter("doc_id < 30"), docs, prior=0.1)
    assert [score > 0.5 for score in scores(docs, model)] == [True] * 30 + [False] * 270


def test_non_negative_risk_prevents_overfitting():
    # Each toxic example has a unique term that is absent from the unlabelled texts, so no feature generalises.
    toxic = TermMatrix(20, np.arange(20), np.arange(20), np.ones(20))
    unlabelled = TermMatrix(200, np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    weights = minimise_risk(toxic, unlabelled, 21, prior=0.3, penalty=0)
    assert (
        unlabelled.mean_score(weights)[0] - 0.3 * toxic.mean_score(weights)[0] > -0.05
    )


def test_scores_default_to_prior_without_training_examples(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    empty_df = create_documents_df(spark, [])
    assert scores(docs, fit_toxicity_model(empty_df, docs, 0.2)) == pytest.approx(
        [0.2] * len(EDGE_CASE_ROWS)
    )
    assert scores(empty_df, fit_toxicity_model(docs, empty_df, 0.2)) == []
    assert (
        max(
            scores(
                docs,
                fit_toxicity_model(create_documents_df(spark, [(1, None)]), docs, 0.2),
            )
        )
        < 0.5
    )
    assert scores(empty_df, fit_quality_model(empty_df, labels(spark, [(1, 1)]))) == []


def test_clean_labels_drops_invalid_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, 7), (None, 1)]
    assert collect_by_doc_id(clean_labels(labels(spark, rows), "quality"), "label") == {
        1: 1,
        2: 0,
    }


def test_bounded_sample_respects_byte_limit_and_ignores_partitioning_and_duplicates(
    spark,
):
    texts_df = create_documents_df(
        spark, [(seed, generate_sentence(seed, 10 + seed)) for seed in range(300)]
    ).select("text")
    duplicated_df = (
        texts_df.withColumn("copy", explode(sequence(lit(1), lit(9))))
        .drop("copy")
        .repartition(5)
    )
    first_sample, second_sample = (
        [
            text
            for batch in bounded_sample(df, 50_000)
            for text in batch["text"].to_pylist()
        ]
        for df in (texts_df, duplicated_df)
    )
    assert (
        first_sample == second_sample
        and 45_000
        < sum(len(text.encode()) + ROW_BYTES for text in first_sample)
        <= 50_000
    )
