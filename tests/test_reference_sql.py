"""Jobs compared row for row with their reference SQL, on the generated and the odd tables."""

import os

import pytest

from tarmac.plans import catalog
from tarmac.plans.reference_sql import reference_queries

from .compare import diff, duckdb_rows

FAST = ["clean_flights", "cleaning_funnel", "hhmm_to_minutes", "malformed_field_counts", "csv_header_check",
        "csv_line_shape_counts", "keyed_train_test_split", "index_categories", "unseen_category_counts",
        "exact_quartiles", "feature_moments", "correlation_matrix", "parse_fixed_schema", "drop_incomplete",
        "drop_sentinel", "project_columns", "require_rows", "assemble_features",
        "delay_by_departure_hour", "resent_file_check", "feature_drift"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", FAST)
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = getattr(catalog, name)(spark, folder)
    cols, ref = duckdb_rows(folder, reference_queries()[name])
    assert list(df.columns) == list(cols)
    extra, missing = diff([tuple(r) for r in df.collect()], ref)
    assert not extra and not missing, (extra, missing)
