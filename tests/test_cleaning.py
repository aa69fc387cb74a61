"""Cleaning jobs against their reference SQL, on the small tables and on the
odd tables (NULLs, copied rows, repeated keys)."""

from __future__ import annotations

import pytest

from kulima.plans import cleaning as c
from tests.compare import compare, duck_tables

CASES = [
    (c.consenting_interviews, c.CONSENTING_INTERVIEWS_SQL),
    (c.empty_columns, c.EMPTY_COLUMNS_SQL),
    (c.anonymised_interviews, c.ANONYMISED_INTERVIEWS_SQL),
    (c.pii_extract, c.PII_EXTRACT_SQL),
    (c.codebook_variable_names, c.CODEBOOK_VARIABLE_NAMES_SQL),
    (c.farm_size_cast, c.FARM_SIZE_CAST_SQL),
    (c.null_sentinels, c.NULL_SENTINELS_SQL),
    (c.outlier_candidates, c.OUTLIER_CANDIDATES_SQL),
    (c.masked_outliers, c.MASKED_OUTLIERS_SQL),
    (c.merge_other_labour, c.MERGE_OTHER_LABOUR_SQL),
    (c.recode_seasons, c.RECODE_SEASONS_SQL),
    (c.practice_labels, c.PRACTICE_LABELS_SQL),
    (c.adjusted_quantities, c.ADJUSTED_QUANTITIES_SQL),
    (c.imputed_prices, c.IMPUTED_PRICES_SQL),
    (c.rescaled_prices, c.RESCALED_PRICES_SQL),
    (c.sold_capped_by_produced, c.SOLD_CAPPED_BY_PRODUCED_SQL),
    (c.masked_other_crop_costs, c.MASKED_OTHER_CROP_COSTS_SQL),
    (c.filled_units, c.FILLED_UNITS_SQL),
    (c.rescaled_areas, c.RESCALED_AREAS_SQL),
    (c.buyer_categories, c.BUYER_CATEGORIES_SQL),
    (c.farm_size_bands, c.FARM_SIZE_BANDS_SQL),
    (c.safe_enrich_harvest, c.SAFE_ENRICH_HARVEST_SQL),
    (c.blacklist_removed, c.BLACKLIST_REMOVED_SQL),
    (c.rows_with_consenting_parent, c.ROWS_WITH_CONSENTING_PARENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    compare(job(spark, root), duck_tables(root), sql)
