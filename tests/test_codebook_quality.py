"""Codebook and quality-check jobs against their reference SQL."""

from __future__ import annotations

import pytest

from kulima.plans import codebook as c
from kulima.plans import quality as q
from tests.compare import compare, duck_tables

CASES = [
    (c.codebook_normalized, c.CODEBOOK_NORMALIZED_SQL),
    (c.rendered_questions, c.RENDERED_QUESTIONS_SQL),
    (c.question_drift, c.QUESTION_DRIFT_SQL),
    (c.inferred_renames, c.INFERRED_RENAMES_SQL),
    (c.coverage_report, c.COVERAGE_REPORT_SQL),
    (c.codebook_set_difference, c.CODEBOOK_SET_DIFFERENCE_SQL),
    (c.multi_select_options, c.MULTI_SELECT_OPTIONS_SQL),
    (c.stacked_people, c.STACKED_PEOPLE_SQL),
    (q.rule_violations, q.RULE_VIOLATIONS_SQL),
    (q.cost_reconciliation, q.COST_RECONCILIATION_SQL),
    (q.productivity_review_extract, q.PRODUCTIVITY_REVIEW_EXTRACT_SQL),
    (q.cost_review_extract, q.COST_REVIEW_EXTRACT_SQL),
    (q.area_review_extract, q.AREA_REVIEW_EXTRACT_SQL),
    (c.missing_required_variables, c.MISSING_REQUIRED_VARIABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    compare(job(spark, root), duck_tables(root), sql)


def test_translation_keeps_english_half(spark, small_dir):
    rows = c.translation_stripped(spark, small_dir).collect()
    assert rows
    for r in rows:
        if r["stripped"]:
            assert r["label_english"] in r["label"] and r["removed_text"] in r["label"]
            assert " / " not in r["label_english"]
        else:
            assert r["label_english"] == r["label"]
    both = [r for r in rows if r["label"] and " / " in r["label"]]
    assert both and all(r["label_english"].endswith("?") for r in both if r["label"].split(" / ")[0].endswith("?"))


def test_completed_codebook_describes_every_column(spark, small_dir):
    done = c.completed_codebook(spark, small_dir)
    assert done.filter("label IS NULL").count() == 0
    cols = c.interview_columns(spark, small_dir).count()
    assert done.count() == cols + c.interview_columns(spark, small_dir).select("case_id").distinct().count() * len(
        c.CALCULATED_VARIABLES
    )


def test_halves_are_told_apart_by_language(spark):
    """Made-up labels in English and two local languages."""
    asked = ["How old are you?", "Where do you live?", "How many cows do you own?"]
    labels = [(q, lang) for q in asked for lang in ("swahili", "french")]
    labels += [
        ("How old are you? / Una umri gani?", "swahili"), ("Una ng'ombe wangapi? / How many cows do you own?", "swahili"),
        ("Una umri gani? / Unaishi wapi?", "swahili"), ("Where do you live? / Ou habitez vous?", "french"), ("yes/no", "french"), (None, "french"),
    ]
    df = spark.createDataFrame([(i, *x) for i, x in enumerate(labels)], "entry_id long, label string, local_language string")
    got = {r["entry_id"] - 6: (r["label_english"], r["removed_text"]) for r in c.without_translation(df, c.language_profiles(df)).collect()}
    assert [got[i] for i in range(6)] == [
        ("How old are you?", "Una umri gani?"), ("How many cows do you own?", "Una ng'ombe wangapi?"),
        ("Una umri gani? / Unaishi wapi?", None), ("Where do you live?", "Ou habitez vous?"), ("yes/no", None), (None, None),
    ]
