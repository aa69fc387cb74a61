"""Rollup, descriptive and linking jobs against their reference SQL."""

from __future__ import annotations

import pytest

from kulima.plans import describe as d
from kulima.plans import linking as k
from kulima.plans import rollups as r
from tests.compare import compare, duck_tables

CASES = [
    (r.harvest_rollup, r.HARVEST_ROLLUP_SQL),
    (r.annual_harvest, r.ANNUAL_HARVEST_SQL),
    (r.period_overlap, r.PERIOD_OVERLAP_SQL),
    (r.season_pivot, r.SEASON_PIVOT_SQL),
    (r.wide_members, r.WIDE_MEMBERS_SQL),
    (r.interview_long, r.INTERVIEW_LONG_SQL),
    (r.participant_counts, r.PARTICIPANT_COUNTS_SQL),
    (r.duplicate_submissions, r.DUPLICATE_SUBMISSIONS_SQL),
    (r.first_submission_per_uuid, r.FIRST_SUBMISSION_PER_UUID_SQL),
    (r.labour_share_of_total, r.LABOUR_SHARE_OF_TOTAL_SQL),
    (r.top_activities_wide, r.TOP_ACTIVITIES_WIDE_SQL),
    (d.numeric_descriptives, d.NUMERIC_DESCRIPTIVES_SQL),
    (d.single_choice_frequencies, d.SINGLE_CHOICE_FREQUENCIES_SQL),
    (d.multi_choice_frequencies, d.MULTI_CHOICE_FREQUENCIES_SQL),
    (d.net_promoter_score, d.NET_PROMOTER_SCORE_SQL),
    (d.roster_crosstab, d.ROSTER_CROSSTAB_SQL),
    (d.group_centers, d.GROUP_CENTERS_SQL),
    (d.price_box_stats, d.PRICE_BOX_STATS_SQL),
    (d.area_histogram, d.AREA_HISTOGRAM_SQL),
    (d.section_fill_down, d.SECTION_FILL_DOWN_SQL),
    (d.repeated_labels, d.REPEATED_LABELS_SQL),
    (d.late_submissions, d.LATE_SUBMISSIONS_SQL),
    (k.recurring_flag, k.RECURRING_FLAG_SQL),
    (k.roster_cascade_match, k.ROSTER_CASCADE_MATCH_SQL),
    (k.recovered_submission_ids, k.RECOVERED_SUBMISSION_IDS_SQL),
    (k.reattached_harvest_rows, k.REATTACHED_HARVEST_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    compare(job(spark, root), duck_tables(root), sql)
