"""Runnable jobs: each takes a ``SparkSession`` and the raw landing folder.

These are the entry points a scheduler calls. Each reads the raw exports it needs,
composes the cleaning, model and query steps lazily, and returns the result as a
DataFrame. Jobs that are defined as writing a table (the extract and build steps, the
warehouse runs) write it to the shared work folder first and return it read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.plans import (
    analytics,
    entities,
    estimates,
    extract,
    geo,
    history,
    merges,
    model,
    network,
    publish,
    quality,
    sales,
    taxids,
)
from fuelgrid.streaming import tanks as tank_streams
from fuelgrid.plans import warehouse as wh
from fuelgrid.plans.warehouse import Interim, Model, Raw
from fuelgrid.schemas import (
    DIM_STATIONS_COLUMNS,
    DISTRIBUTORS_COLUMNS,
    STATIONS_COLUMNS,
    TANKS_COLUMNS,
)
from fuelgrid.sources.registry import read_raw
from fuelgrid.sources.store import store_for_source

log = logging.getLogger(__name__)

# Parameters of the map selection used by the scheduled coverage and centre jobs.
DEFAULT_MAP_STATE = "SP"


def _model(spark: SparkSession, source_dir: str) -> Model:
    return Model.read(spark, source_dir)


# Extract steps --------------------------------------------------------------------

def _write(spark: SparkSession, source_dir: str, layer: str, name: str, build, *inputs: DataFrame) -> DataFrame:
    return wh.write_step(store_for_source(spark, source_dir), layer, name, build, *inputs)


def extract_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the station register and writes the interim station table."""
    raw = read_raw(spark, source_dir, "station_registry")
    return _write(spark, source_dir, "interim", "postos", extract.clean_stations, raw).select(*STATIONS_COLUMNS)


def extract_distributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the distributor report and writes the interim distributor table."""
    raw = read_raw(spark, source_dir, "distributor_registry")
    stored = _write(spark, source_dir, "interim", "distribuidores", extract.clean_distributors, raw)
    return stored.select(*DISTRIBUTORS_COLUMNS)


def extract_tanks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapses the tank snapshots to current tanks and writes the interim tank table."""
    raw = read_raw(spark, source_dir, "tank_snapshots")
    return _write(spark, source_dir, "interim", "tancagem", extract.clean_tanks, raw).select(*TANKS_COLUMNS)


def extract_station_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the station-product export and writes the interim station-product table."""
    raw = read_raw(spark, source_dir, "station_products")
    return _write(spark, source_dir, "interim", "simp_postos", extract.clean_station_products, raw)


def extract_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turns the population report into the 27-row state table and writes it."""
    raw = read_raw(spark, source_dir, "population_report")
    return _write(spark, source_dir, "interim", "populacao", extract.clean_population, raw)


def extract_fuel_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the sales declarations, keeps the latest correction of each and writes the interim sales table."""
    raw = read_raw(spark, source_dir, "fuel_sales")
    return _write(spark, source_dir, "interim", "vendas", extract.clean_fuel_sales, raw)


# Model steps ----------------------------------------------------------------------

def build_dim_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and writes the station dimension."""
    interim = Interim.from_raw(Raw.read(spark, source_dir))
    return _write(
        spark, source_dir, "model", "dim_postos", model.build_dim_stations, interim.postos, interim.simp_postos
    ).select(*DIM_STATIONS_COLUMNS)


def build_dim_distributors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and writes the distributor dimension."""
    interim = extract.clean_distributors(read_raw(spark, source_dir, "distributor_registry"))
    return _write(spark, source_dir, "model", "dim_distribuidores", model.build_dim_distributors, interim)


def build_fact_tanks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and writes the one-row-per-tank fact."""
    tanks = extract.clean_tanks(read_raw(spark, source_dir, "tank_snapshots"))
    return _write(spark, source_dir, "model", "fct_tancagem_tanques", model.build_fact_tanks, tanks)


def build_fact_tank_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and writes the capacity roll-up per company, segment and product group."""
    tanks = model.build_fact_tanks(extract.clean_tanks(read_raw(spark, source_dir, "tank_snapshots")))
    return _write(spark, source_dir, "model", "fct_tancagem_agregada", model.build_fact_tank_capacity, tanks)


def build_fact_station_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds and writes the station-product fact of known stations."""
    interim = Interim.from_raw(Raw.read(spark, source_dir))
    stations = model.build_dim_stations(interim.postos, interim.simp_postos)
    return _write(
        spark, source_dir, "model", "fct_simp_postos", model.build_fact_station_products, interim.simp_postos, stations
    )


# Analytical queries ---------------------------------------------------------------

def network_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures in one row, from one aggregate over a union of narrow projections."""
    m = _model(spark, source_dir)
    return analytics.network_kpis(m.dim_postos, m.dim_distribuidores, m.fct_tancagem_agregada)


def station_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations per state and per 100,000 inhabitants, most stations first."""
    m = _model(spark, source_dir)
    return analytics.station_density(m.dim_postos, m.dim_populacao_uf)


def top_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` brands (raw text, null as one group) with the most stations."""
    return analytics.top_brands(_model(spark, source_dir).dim_postos)


def station_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map points: stations with both coordinates, optionally one state and suppliers."""
    return analytics.station_locations(_model(spark, source_dir).dim_postos)


def location_centroid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map centre: the mean mapped position in a state, or fixed defaults."""
    return analytics.location_centroid(_model(spark, source_dir).dim_postos, uf=DEFAULT_MAP_STATE)


def location_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mapped stations over registered stations for a state or the country."""
    m = _model(spark, source_dir)
    return analytics.location_coverage(m.dim_postos, m.dim_populacao_uf, uf=DEFAULT_MAP_STATE)


def top_storage_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` company names with the most distribution storage capacity."""
    return analytics.top_storage_companies(_model(spark, source_dir).fct_tancagem_agregada)


def capacity_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capacity and tank count per segment (null is a group), largest first."""
    return analytics.capacity_by_segment(_model(spark, source_dir).fct_tancagem_agregada)


def capacity_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capacity per stated product group, largest first."""
    return analytics.capacity_by_product(_model(spark, source_dir).fct_tancagem_agregada)


def _market(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return analytics.market_vs_capacity(m.dim_distribuidores, m.dim_postos, m.fct_tancagem_agregada)


def market_vs_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active distributors by short name and region: linked stations and storage capacity."""
    return _market(spark, source_dir)


def market_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` brand-region rows with the most linked stations."""
    return analytics.market_ranking(_market(spark, source_dir))


def market_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linked stations summed per distributor region; null region dropped."""
    return analytics.market_by_region(_market(spark, source_dir))


def distributor_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct supplier names on stations, in code-point order, for a selection list."""
    return analytics.distributor_names(_model(spark, source_dir).dim_postos)


def product_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` products sold at the most stations, with storage and nozzles."""
    return analytics.product_coverage(_model(spark, source_dir).fct_simp_postos)


def segment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each segment's percentage of total capacity."""
    return analytics.segment_share(capacity_by_segment(spark, source_dir))


def product_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product group's percentage of stated-product capacity."""
    return analytics.product_share(capacity_by_product(spark, source_dir))


def region_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's percentage of linked stations."""
    return analytics.region_share(market_by_region(spark, source_dir))


def format_report_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display labels for the storage ranking."""
    return analytics.format_report_columns(top_storage_companies(spark, source_dir))


# Warehouse runs -------------------------------------------------------------------

def run_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans all five sources into the interim layer; one row count per table."""
    written = wh.run_extract(Raw.read(spark, source_dir), store_for_source(spark, source_dir))
    return wh.row_counts(spark, written)


def run_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the model tables from the interim layer written by ``run_extract``.

    Runs the extract first when any interim table of this source is not there yet.
    """
    store = store_for_source(spark, source_dir)
    if not all(store.has("interim", name) for name in Interim.NAMES):
        wh.run_extract(Raw.read(spark, source_dir), store)
    interim = wh.interim_from_store(store)
    return wh.row_counts(spark, wh.run_transform(interim, store))


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole raw-to-model job; one row count per model table."""
    written = wh.build_warehouse(Raw.read(spark, source_dir), store_for_source(spark, source_dir))
    return wh.row_counts(spark, written)


# Quality --------------------------------------------------------------------------

def reject_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lists every dropped raw row with its rule and writes the quarantine tables."""
    raw = Raw.read(spark, source_dir)
    store = store_for_source(spark, source_dir)
    stored = {source: store.write(rows, "quarantine", source) for source, rows in quality.quarantine_tables(raw).items()}
    return store.write(quality.reject_rows(stored), "quarantine", "reject_rows")


def audit_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, kept (before duplicate removal) and dropped per rule, per source."""
    return quality.audit_rejects(Raw.read(spark, source_dir))


def audit_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows removed by each duplicate-handling step (rows in minus rows out)."""
    return quality.audit_duplicates(Raw.read(spark, source_dir))


def audit_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows carrying coordinates and supplier links, with their share of the table."""
    interim = Interim.from_raw(Raw.read(spark, source_dir))
    dim = model.build_dim_stations(interim.postos, interim.simp_postos)
    return quality.audit_completeness(interim.simp_postos, dim)


def audit_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals of the model as (metric, metric_value) rows."""
    m = _model(spark, source_dir)
    quality.warn_state_count(m.dim_populacao_uf)
    return quality.audit_control_totals(m)


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serving-schema violations: (table_name, column_name, check_name, row_count)."""
    return quality.check_columns(_model(spark, source_dir).tables())


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and duplicate primary keys per table."""
    return quality.check_primary_keys(_model(spark, source_dir).tables())


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values without a parent, per link, with the match rate."""
    return quality.check_foreign_keys(_model(spark, source_dir).tables())


def station_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations whose product rows disagree on coordinates, supplier or quality status, or
    whose first row lacks coordinates that a later row carries.
    """
    products = extract.clean_station_products(read_raw(spark, source_dir, "station_products"))
    return quality.station_attribute_conflicts(products)


# Tax ids --------------------------------------------------------------------------

def validate_tax_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct clean tax id with whether both mod-11 check digits hold."""
    return taxids.validate_tax_ids(Raw.read(spark, source_dir))


def format_tax_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct clean tax id with its punctuated display form."""
    return taxids.format_tax_ids(Raw.read(spark, source_dir))


def tax_id_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw tax ids per registry counted by their first failing outcome (or valid)."""
    return taxids.tax_id_quality_profile(Raw.read(spark, source_dir))


# Network by state and city --------------------------------------------------------

def ethanol_capacity_by_brand_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ethanol storage and nozzles of the stations of each folded brand in each state."""
    m = _model(spark, source_dir)
    return network.ethanol_capacity_by_brand_state(m.dim_postos, m.fct_simp_postos)


def brand_presence_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations, share and dense rank of each folded brand within each state."""
    return network.brand_presence_by_state(_model(spark, source_dir).dim_postos)


def product_availability_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations of each state offering each product, and their share of the state."""
    m = _model(spark, source_dir)
    return network.product_availability_by_state(m.dim_postos, m.fct_simp_postos)


def stations_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (uf, municipio_norm): stations, mappable ones, distinct brands, unbranded share."""
    return network.stations_by_municipality(_model(spark, source_dir).dim_postos)


def capacity_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tanks and capacity per state (null a group), in total and for distribution."""
    return network.capacity_by_state(_model(spark, source_dir).fct_tancagem_tanques)


def storage_per_capita(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution capacity per thousand inhabitants for every state of the state table."""
    m = _model(spark, source_dir)
    return network.storage_per_capita(network.capacity_by_state(m.fct_tancagem_tanques), m.dim_populacao_uf)


def company_group_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capacity per company group: establishments sharing the 8-digit tax-id root."""
    return network.company_group_capacity(_model(spark, source_dir).fct_tancagem_tanques)


def distributor_storage_by_root(spark: SparkSession, source_dir: str) -> DataFrame:
    """Storage and linked stations of each company with an active distributor, branches included."""
    m = _model(spark, source_dir)
    branches = model.build_fact_tanks(extract.clean_tanks(read_raw(spark, source_dir, "branch_tanks")))
    tanks = m.fct_tancagem_tanques.unionByName(branches)
    return network.distributor_storage_by_root(m.dim_distribuidores, m.dim_postos, tanks)


# Snapshot history -----------------------------------------------------------------

def tank_capacity_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly standing tanks and capacity per segment across all snapshots."""
    return history.tank_capacity_history(read_raw(spark, source_dir, "tank_snapshots"))


def tank_changes_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tanks added, removed and resized between consecutive months with standing tanks."""
    return history.tank_changes_monthly(read_raw(spark, source_dir, "tank_snapshots"))


def snapshot_file_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot file: rows, unreadable dates, late rows and distinct raw tanks."""
    return history.snapshot_file_profile(read_raw(spark, source_dir, "tank_snapshots"))


def distributor_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity periods of each distributor's status rows (dated rows only)."""
    dist = extract.clean_distributors(read_raw(spark, source_dir, "distributor_registry"))
    return history.distributor_status_history(dist)


def tank_snapshot_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of months in which a tank is absent, told apart by whether it comes back."""
    return history.tank_snapshot_gaps(read_raw(spark, source_dir, "tank_snapshots"))


def distributor_capacity_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the full monthly tank history; capacity of each distributor company by month from it."""
    months = history.monthly_tanks(read_raw(spark, source_dir, "tank_snapshots"))
    stored = store_for_source(spark, source_dir).write(months, "model", "fct_tancagem_mensal")
    return history.distributor_capacity_evolution(stored, _model(spark, source_dir).dim_distribuidores)


def station_brand_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand changes of stations between their publications, the archived ones included."""
    return history.station_brand_changes(*(read_raw(spark, source_dir, t) for t in ("station_registry", "station_archive")))


# Fuel sold ------------------------------------------------------------------------

def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract.clean_fuel_sales(read_raw(spark, source_dir, "fuel_sales"))


def market_share_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume share of each distributor company per month and product group, and a year before."""
    return sales.market_share_by_volume(_sales(spark, source_dir), _model(spark, source_dir).dim_distribuidores)


def demand_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand of each calendar month against the yearly average, per region and product group."""
    return sales.demand_seasonality(_sales(spark, source_dir))


def storage_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of sales that full distribution storage covers, per state and product group."""
    return sales.storage_cover(_model(spark, source_dir).fct_tancagem_tanques, _sales(spark, source_dir))


# Positions and entities -----------------------------------------------------------

def nearest_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each station with valid coordinates, the nearest other one and its distance."""
    return geo.nearest_station(_model(spark, source_dir).dim_postos)


def station_coordinate_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations outside the country box, or over 100 km from their city's median point
    (cities with at least 3 in-country stations). Medians are exact.
    """
    return geo.station_coordinate_outliers(_model(spark, source_dir).dim_postos)


def impute_station_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every station's map position: its own valid coordinates, else its city's mean."""
    return geo.impute_station_coordinates(_model(spark, source_dir).dim_postos)


def station_entity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register and product rows linked by a shared clean tax id or station id,
    transitively; each row gets the identity and size of its cluster.
    """
    return entities.station_entity_clusters(Raw.read(spark, source_dir))


def station_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations on which the register and the product export disagree."""
    interim = Interim.from_raw(Raw.read(spark, source_dir))
    return entities.station_source_reconciliation(interim.postos, interim.simp_postos)


def brand_match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station brands (folded, unbranded left out) and the distributors sharing the name."""
    m = _model(spark, source_dir)
    return entities.brand_match_report(m.dim_postos, m.dim_distribuidores)


def brand_fuzzy_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """For unmatched brands, the distributor names at the smallest edit distance (<= 2)."""
    m = _model(spark, source_dir)
    report = entities.brand_match_report(m.dim_postos, m.dim_distribuidores)
    return entities.brand_fuzzy_match(report, m.dim_distribuidores)


# Estimates ------------------------------------------------------------------------

def approx_distinct_stations_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct stations per folded product (HyperLogLog++, mergeable)."""
    products = extract.clean_station_products(read_raw(spark, source_dir, "station_products"))
    return estimates.approx_distinct_stations_per_product(products)


def approx_capacity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile capacity per segment."""
    return estimates.approx_capacity_quantiles(_model(spark, source_dir).fct_tancagem_tanques)


# Incremental and streaming loads --------------------------------------------------

def _delivery_root(spark: SparkSession, source_dir: str, table: str, name: str) -> str:
    """The folder with the ledger or checkpoint of an incremental load of one delivery.

    It is the same for every run over the same files, so a run after a stop skips what is applied. New
    or replaced files are another delivery.
    """
    files = read_raw(spark, source_dir, table).select(
        "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    delivery = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0] or 0
    return f"{store_for_source(spark, source_dir).root}/loads/{name}-{delivery}"


def merge_station_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upserts the register in line_id batches; ends equal to the extracted stations."""
    root = _delivery_root(spark, source_dir, "station_registry", "stations")
    raw = read_raw(spark, source_dir, "station_registry")
    return merges.merge_station_batches(spark, raw, root).select(*STATIONS_COLUMNS)


def merge_tank_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upserts the snapshot files one at a time; ends equal to the current-tank table."""
    root = _delivery_root(spark, source_dir, "tank_snapshots", "tanks")
    raw = read_raw(spark, source_dir, "tank_snapshots")
    return merges.merge_tank_files(spark, raw, root).select(*TANKS_COLUMNS)


def stream_current_tanks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the snapshot rows of the landing folder into the current-tank table."""
    root = _delivery_root(spark, source_dir, "tank_snapshots", "stream-current")
    out = tank_streams.stream_current_tanks(spark, source_dir, root, glob="tank_snapshots.parquet")
    return out.select(*TANKS_COLUMNS)


def stream_monthly_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams the snapshot rows into monthly tank counts and capacity per segment."""
    root = _delivery_root(spark, source_dir, "tank_snapshots", "stream-monthly")
    return tank_streams.stream_monthly_capacity(spark, source_dir, root, glob="tank_snapshots.parquet")


def publish_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks the model and publishes the six serving tables only if all checks pass."""
    store = store_for_source(spark, source_dir)
    return publish.publish_tables(spark, _model(spark, source_dir).tables(), store)


def load_to_database(
    spark: SparkSession, source_dir: str, url: str, properties: dict[str, str]
) -> DataFrame:
    """Copies the six serving tables into the database at the JDBC ``url``.

    Needs a reachable database and its JDBC driver on the classpath.
    """
    return publish.load_to_database(spark, _model(spark, source_dir).tables(), url, properties)


def geocode_station_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positions for stations without coordinates, from address, postal code and city."""
    return geo.geocode_station_addresses(_model(spark, source_dir).dim_postos)
