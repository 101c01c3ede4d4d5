"""Every job against its reference SQL statement, on the test tables and the odd copy."""

from __future__ import annotations

import pytest

from fuelgrid import jobs
from fuelgrid.plans import market_sql
from fuelgrid.plans import reference_sql as ref
from tests.compare import assert_same_rows

CASES = {
    "extract_stations": (jobs.extract_stations, ref.CLEAN_STATIONS),
    "extract_distributors": (jobs.extract_distributors, ref.CLEAN_DISTRIBUTORS),
    "extract_tanks": (jobs.extract_tanks, ref.CURRENT_TANKS),
    "extract_station_products": (jobs.extract_station_products, ref.CLEAN_STATION_PRODUCTS),
    "extract_population": (jobs.extract_population, ref.STATE_POPULATION),
    "build_dim_stations": (jobs.build_dim_stations, ref.DIM_STATIONS),
    "build_dim_distributors": (jobs.build_dim_distributors, ref.DIM_DISTRIBUTORS),
    "build_fact_tanks": (jobs.build_fact_tanks, ref.FACT_TANKS),
    "build_fact_tank_capacity": (jobs.build_fact_tank_capacity, ref.FACT_TANK_CAPACITY),
    "build_fact_station_products": (jobs.build_fact_station_products, ref.FACT_STATION_PRODUCTS),
    "network_kpis": (jobs.network_kpis, ref.NETWORK_KPIS),
    "station_density": (jobs.station_density, ref.STATION_DENSITY),
    "top_brands": (jobs.top_brands, ref.TOP_BRANDS),
    "station_locations": (jobs.station_locations, ref.STATION_LOCATIONS),
    "location_centroid": (jobs.location_centroid, ref.SP_CENTROID),
    "location_coverage": (jobs.location_coverage, ref.SP_COVERAGE),
    "top_storage_companies": (jobs.top_storage_companies, ref.TOP_STORAGE_COMPANIES),
    "capacity_by_segment": (jobs.capacity_by_segment, ref.CAPACITY_BY_SEGMENT),
    "capacity_by_product": (jobs.capacity_by_product, ref.CAPACITY_BY_PRODUCT),
    "market_vs_capacity": (jobs.market_vs_capacity, ref.MARKET_VS_CAPACITY),
    "market_ranking": (jobs.market_ranking, ref.MARKET_RANKING),
    "market_by_region": (jobs.market_by_region, ref.MARKET_BY_REGION),
    "distributor_names": (jobs.distributor_names, ref.DISTRIBUTOR_NAMES),
    "product_coverage": (jobs.product_coverage, ref.PRODUCT_COVERAGE),
    "segment_share": (jobs.segment_share, ref.SEGMENT_SHARE),
    "product_share": (jobs.product_share, ref.PRODUCT_SHARE),
    "region_share": (jobs.region_share, ref.REGION_SHARE),
    "extract_fuel_sales": (jobs.extract_fuel_sales, market_sql.FUEL_SALES),
    "tank_snapshot_gaps": (jobs.tank_snapshot_gaps, market_sql.TANK_GAPS),
    "distributor_capacity_evolution": (jobs.distributor_capacity_evolution, market_sql.CAPACITY_EVOLUTION),
    "market_share_by_volume": (jobs.market_share_by_volume, market_sql.VOLUME_SHARES),
    "demand_seasonality": (jobs.demand_seasonality, market_sql.SEASONALITY),
    "distributor_storage_by_root": (jobs.distributor_storage_by_root, market_sql.STORAGE_BY_ROOT),
    "storage_cover": (jobs.storage_cover, market_sql.STORAGE_COVER),
    "station_brand_changes": (jobs.station_brand_changes, market_sql.BRAND_CHANGES),
    "station_source_reconciliation": (jobs.station_source_reconciliation, market_sql.SOURCE_RECONCILIATION),
    "format_report_columns": (jobs.format_report_columns, ref.STORAGE_RANKING_LABELS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    source = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source), source, sql)
