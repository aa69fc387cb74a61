"""Plan properties: no Python in any job's plan, filters and column pruning
reach the scans, and results do not depend on the number of partitions."""

from __future__ import annotations

import pytest

from kulima.plans import cleaning, codebook, describe, indicators, linking, pipelines, quality, reports, rollups, sampling

JOBS = [
    cleaning.imputed_prices, cleaning.masked_outliers, cleaning.practice_labels, cleaning.safe_enrich_harvest,
    rollups.harvest_rollup, rollups.wide_members, rollups.duplicate_submissions, rollups.top_activities_wide,
    describe.numeric_descriptives, describe.price_box_stats, describe.group_centers, describe.multi_choice_frequencies,
    indicators.household_income, indicators.living_income_gap, indicators.yield_gap, indicators.normalized_phones,
    codebook.question_drift, codebook.completed_codebook, codebook.coverage_report,
    linking.roster_cascade_match, quality.rule_violations, quality.enumerator_quality,
    sampling.seeded_shuffle, sampling.stratified_sample, sampling.thinned_villages,
    pipelines.field_monitoring_table, pipelines.cross_case_alignment, reports.income_by_gender,
]

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow", "PythonMapInArrow")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, small_dir, capsys, job):
    job(spark, small_dir).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert plan and not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir, capsys):
    cleaning.consenting_interviews(spark, small_dir).explain(mode="formatted")
    plan = capsys.readouterr().out
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and "farmer_name" not in read[0] and "consent" in read[0]
    rollups.harvest_rollup(spark, small_dir).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(submission_id)]" in plan


@pytest.mark.parametrize("job", [rollups.harvest_rollup, describe.price_box_stats, sampling.seeded_shuffle,
                                 indicators.household_income, rollups.wide_members])
def test_same_result_with_other_partitioning(spark, odd_dir, job):
    def rows():
        # Sums of doubles depend on the order the partial sums meet, so
        # numbers are compared to 12 significant digits.
        def norm(v):
            return float(f"{v:.12g}") if isinstance(v, float) else v

        return sorted((tuple(norm(v) for v in r) for r in job(spark, odd_dir).collect()), key=repr)

    base = rows()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other
