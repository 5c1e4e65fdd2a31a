"""Every job that has reference SQL returns exactly what that SQL returns, on the stored
tables and on the small copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from kartta.plans import assignment, clustering, features, files, geo, quality
from tests.conftest import assert_same_rows, duck

CASES = [
    (features.points_any_coordinate, features.POINTS_ANY_COORDINATE_SQL),
    (features.points_both_coordinates, features.POINTS_BOTH_COORDINATES_SQL),
    (features.weekday_ordinal_job, features.WEEKDAY_ORDINAL_SQL),
    (features.weekday_cyclic_encode, features.WEEKDAY_CYCLIC_ENCODE_SQL),
    (features.feature_vectors, features.FEATURE_VECTORS_SQL),
    (features.feature_preview, features.FEATURE_PREVIEW_SQL),
    (features.municipality_typical_weekday, features.MUNICIPALITY_TYPICAL_WEEKDAY_SQL),
    (features.municipality_weekday_profile, features.MUNICIPALITY_WEEKDAY_PROFILE_SQL),
    (quality.coordinate_quality_report, quality.COORDINATE_QUALITY_REPORT_SQL),
    (quality.weekday_value_report, quality.WEEKDAY_VALUE_REPORT_SQL),
    (quality.weekday_time_mismatch, quality.WEEKDAY_TIME_MISMATCH_SQL),
    (quality.duplicate_record_report, quality.DUPLICATE_RECORD_REPORT_SQL),
    (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    (quality.default_point_share, quality.DEFAULT_POINT_SHARE_SQL),
    (quality.delivery_file_summary, quality.DELIVERY_FILE_SUMMARY_SQL),
    (geo.tile_assign_grid, geo.TILE_ASSIGN_GRID_SQL),
    (geo.tile_cover_first_seen, geo.TILE_COVER_FIRST_SEEN_SQL),
    (geo.tile_describe, geo.TILE_DESCRIBE_SQL),
    (geo.tile_weekday_counts, geo.TILE_WEEKDAY_COUNTS_SQL),
    (geo.hotspot_tiles_top, geo.HOTSPOT_TILES_TOP_SQL),
    (geo.tile_rollup_counts, geo.TILE_ROLLUP_COUNTS_SQL),
    (geo.weekday_hotspot_tiles, geo.WEEKDAY_HOTSPOT_TILES_SQL),
    (geo.centres_tile_path, geo.CENTRES_TILE_PATH_SQL),
    (geo.distinct_locations, geo.DISTINCT_LOCATIONS_SQL),
    (assignment.nearest_centre_labels, assignment.NEAREST_CENTRE_LABELS_SQL),
    (assignment.nearest_sq_distance, assignment.NEAREST_SQ_DISTANCE_SQL),
    (assignment.centre_distances, assignment.CENTRE_DISTANCES_SQL),
    (assignment.centre_set_summary, assignment.CENTRE_SET_SUMMARY_SQL),
    (assignment.centre_set_drift, assignment.CENTRE_SET_DRIFT_SQL),
    (files.xy_file_scan, files.XY_FILE_SCAN_SQL),
    (clustering.seed_sample_job, clustering.SEED_SAMPLE_SQL),
    (clustering.clustering_cost_given, clustering.CLUSTERING_COST_GIVEN_SQL),
    (clustering.cluster_feature_means, clustering.CLUSTER_FEATURE_MEANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    got = job(spark, base).collect()
    want = duck(base).execute(sql).fetchall()
    assert_same_rows(got, want, rel=1e-9, abs_tol=1e-4)


def test_current_state_matches_reference_sql(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    got = quality.current_events_upsert(spark, base, table_dir=str(tmp_path / "current")).collect()
    assert_same_rows(got, duck(base).execute(quality.CURRENT_EVENTS_UPSERT_SQL).fetchall())
