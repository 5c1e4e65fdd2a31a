"""Physical plans of the relational jobs: scans read only the columns a job needs, filters reach
the scan, aggregations combine map-side before they shuffle, and no job pairs every row with
every other."""

from __future__ import annotations

import pytest

from kartta.plans import assignment, features, geo, quality

JOBS = [
    features.points_both_coordinates, features.weekday_ordinal_job, features.weekday_cyclic_encode,
    features.feature_vectors, features.municipality_typical_weekday, features.municipality_weekday_profile,
    assignment.centre_distances, assignment.nearest_centre_labels, assignment.nearest_sq_distance,
    assignment.centre_set_summary, assignment.centre_membership_export, assignment.gps_cluster_assign,
    geo.grid_to_lonlat, geo.lonlat_to_grid, geo.tile_assign_grid, geo.tile_cover_first_seen, geo.tile_weekday_counts,
    geo.hotspot_tiles_top, geo.tile_rollup_counts, geo.weekday_hotspot_tiles, geo.cell_density_lonlat,
    geo.distinct_locations, geo.approx_distinct_tiles, geo.approx_coordinate_quantiles,
    geo.hotspot_areas, geo.device_map_sheets,
    quality.coordinate_quality_report, quality.weekday_value_report, quality.weekday_time_mismatch,
    quality.duplicate_record_report, quality.late_arrival_report, quality.default_point_share,
    quality.delivery_file_summary,
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_prunes_columns_and_pairs_nothing(spark, sf001, job, capsys):
    plan = _plan(job(spark, sf001), capsys)
    assert "ReadSchema" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The free-text column is never needed by these jobs, so no scan may read it.
    assert "place_text" not in plan


@pytest.mark.parametrize("job", [geo.tile_weekday_counts, geo.tile_rollup_counts, quality.coordinate_quality_report,
                                 quality.duplicate_record_report, features.municipality_weekday_profile,
                                 geo.approx_coordinate_quantiles],
                         ids=lambda j: j.__name__)
def test_aggregations_combine_before_the_shuffle(spark, sf001, job, capsys):
    plan = _plan(job(spark, sf001), capsys)
    assert "partial_" in plan


def test_coordinate_filters_reach_the_scan(spark, sf001, capsys):
    plan = _plan(geo.tile_weekday_counts(spark, sf001), capsys)
    scan = next(line for line in plan.splitlines() if line.startswith("PushedFilters") or "PushedFilters" in line)
    assert "IsNotNull(x)" in scan and "IsNotNull(y)" in scan
