"""Runnable jobs: each takes a Spark session and the folder holding the raw
Parquet tables, and returns its result as a DataFrame.

These are the functions a scheduler or notebook calls. They read the raw
feeds through :class:`~martlane.sources.feeds.Inputs` (which checks each
table's schema), build the mart rows they need and hand them to the plan
functions, which do all the work as Spark DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlane.plans import (costs, customers, dashboard, expiry, forecasting, metrics, outlets, positions, publishing, quality,
                            reconciliation, star_schema, targets, transfers)
from martlane.plans import sales_trends as trends
from martlane.plans import stock_views as stockv
from martlane.plans import sales_mart as sm
from martlane.plans import stock_mart as st
from martlane.sources.feeds import APL_STOCK, KFTD_STOCK, SALES_FEEDS, STOCK_FEEDS, Inputs, table_path
from martlane.sources.tables import Scratch
from martlane.streaming import feeds as streams


def sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unkeyed sales mart rows over the raw feeds in ``source_dir``."""
    i = Inputs(spark, source_dir)
    return sm.sales_mart_rows(i.apl_sales, i.kftd_sales)


def stock_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unkeyed stock mart rows over the raw feeds in ``source_dir``."""
    i = Inputs(spark, source_dir)
    return st.stock_mart_rows(i.apl_stock, i.kftd_stock, i.distributors, i.sub_products)


# -- preparation and marts ---------------------------------------------------

def prepare_sales_apl(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.prepare_sales_apl(Inputs(spark, source_dir).apl_sales)


def prepare_sales_kftd(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.prepare_sales_kftd(Inputs(spark, source_dir).kftd_sales)


def prepare_stock_apl(spark: SparkSession, source_dir: str) -> DataFrame:
    """APL stock feed pruned and numbered, its feed key checked before return."""
    return _checked_feed_keys(spark, source_dir, APL_STOCK)


def prepare_stock_kftd(spark: SparkSession, source_dir: str) -> DataFrame:
    return _checked_feed_keys(spark, source_dir, KFTD_STOCK)


def _checked_feed_keys(spark: SparkSession, source_dir: str, feed) -> DataFrame:
    from martlane.operators.keys import require_unique_key
    from martlane.sources.tables import stage
    scratch = Scratch(spark, feed.table)
    raw = Inputs(spark, source_dir).stock_feed(feed)
    keyed = stage(st.prepare_stock(raw, feed, scratch), scratch, "keyed")
    require_unique_key(keyed, [feed.id_column], feed.table)
    return keyed


def build_sales_mart(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    return publishing.build_sales_mart(i.apl_sales, i.kftd_sales, target_dir)


def build_stock_mart(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    return st.build_stock_mart(i.apl_stock, i.kftd_stock, i.distributors, i.sub_products,
                               target_dir)


def audit_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return sm.audit_lead_time(i.apl_sales, i.kftd_sales)


def derive_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.product_of_sub_products(sales_rows(spark, source_dir))


def distributor_from_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return st.branch_distributors(i.apl_stock, i.kftd_stock, i.distributors)


def latest_day_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sm.latest_day_sales(sales_rows(spark, source_dir))


# -- dashboard metrics -------------------------------------------------------

def cycle_time_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.cycle_time_month(sales_rows(spark, source_dir))


def cycle_time_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.cycle_time_latest(sales_rows(spark, source_dir))


def net_profit_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.net_profit_period(sales_rows(spark, source_dir))


def net_profit_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.net_profit_latest(sales_rows(spark, source_dir))


def gross_profit_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.gross_profit_period(sales_rows(spark, source_dir))


def gross_profit_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.gross_profit_latest(sales_rows(spark, source_dir))


def sales_share_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.sales_share_by_branch(sales_rows(spark, source_dir))


def sales_share_by_sub_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.sales_share_by_sub_product(sales_rows(spark, source_dir))


def stock_units_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.stock_units_by_branch(stock_rows(spark, source_dir))


def stock_value_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.stock_value_by_branch(stock_rows(spark, source_dir))


def stock_units_by_distributor(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.stock_units_by_distributor(stock_rows(spark, source_dir))


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.repeat_customer_rate(sales_rows(spark, source_dir))


def repeat_customer_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.repeat_customer_sales_share(sales_rows(spark, source_dir))


def sales_value_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.sales_value_by_employee(sales_rows(spark, source_dir),
                                           Inputs(spark, source_dir).employees)


def net_profit_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.net_profit_by_employee(sales_rows(spark, source_dir),
                                          Inputs(spark, source_dir).employees)


def sales_volume_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.sales_volume_by_employee(sales_rows(spark, source_dir),
                                            Inputs(spark, source_dir).employees)


def inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.inventory_turnover(sales_rows(spark, source_dir), stock_rows(spark, source_dir))


def days_of_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.days_of_inventory(sales_rows(spark, source_dir), stock_rows(spark, source_dir))


def obsolete_inventory_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.obsolete_inventory_rate(stock_rows(spark, source_dir))


def forecast_error_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.forecast_error_by_month(sales_rows(spark, source_dir))


def kpi_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.kpi_snapshot(spark, sales_rows(spark, source_dir), stock_rows(spark, source_dir))


# -- customers ---------------------------------------------------------------

def customer_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_purchase_summary(sales_rows(spark, source_dir))


def cross_distributor_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.cross_distributor_customers(sales_rows(spark, source_dir))


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.inactive_customers(sales_rows(spark, source_dir))


def repeat_customer_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.repeat_customer_rate_by_month(sales_rows(spark, source_dir))


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.new_customers_by_month(sales_rows(spark, source_dir))


def product_pairs_same_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.product_pairs_same_day(sales_rows(spark, source_dir))


def top_customers_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.top_customers_by_branch(sales_rows(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(sales_rows(spark, source_dir))


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.approx_distinct_customers(sales_rows(spark, source_dir))


def approx_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.approx_top_customers(sales_rows(spark, source_dir))


def customer_name_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_name_resolution(sales_rows(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_segments(sales_rows(spark, source_dir))


# -- sales trends ------------------------------------------------------------

def abc_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.abc_classification(sales_rows(spark, source_dir))


def daily_sales_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.daily_sales_anomalies(sales_rows(spark, source_dir))


def weekly_sales_by_distributor(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.weekly_sales_by_distributor(sales_rows(spark, source_dir))


def returns_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.returns_by_branch(sales_rows(spark, source_dir))


def monthly_sales_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_sales_by_branch(sales_rows(spark, source_dir))


def net_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.net_sales_rollup(sales_rows(spark, source_dir))


def top_sub_products_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.top_sub_products_by_month(sales_rows(spark, source_dir))


def seller_rank_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.seller_rank_by_month(sales_rows(spark, source_dir))


def seller_scorecard_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.seller_scorecard_by_month(sales_rows(spark, source_dir), Inputs(spark, source_dir).employees)


def running_net_sales_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.running_net_sales_by_branch(sales_rows(spark, source_dir))


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.month_over_month_growth(sales_rows(spark, source_dir))


def margin_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.margin_by_product(sales_rows(spark, source_dir))


def cycle_time_by_branch_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.cycle_time_by_branch_month(sales_rows(spark, source_dir))


def lead_time_percentiles_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.lead_time_percentiles_by_branch(sales_rows(spark, source_dir))


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.approx_lead_time_quantiles(sales_rows(spark, source_dir))


def forecast_accuracy_by_sub_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.forecast_accuracy_by_sub_product(sales_rows(spark, source_dir))


# -- stock views -------------------------------------------------------------

def current_stock_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return stockv.current_stock_by_branch(stock_rows(spark, source_dir))


def near_expiry_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return stockv.near_expiry_stock(stock_rows(spark, source_dir))


def stock_by_expiry_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    return stockv.stock_by_expiry_bucket(stock_rows(spark, source_dir))


def obsolete_rate_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return stockv.obsolete_rate_by_branch(stock_rows(spark, source_dir))


def write_off_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return stockv.write_off_consistency(stock_rows(spark, source_dir))


def stock_value_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return stockv.stock_value_trend(stock_rows(spark, source_dir))


def stock_cover_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return stockv.stock_cover_days(sales_rows(spark, source_dir), stock_rows(spark, source_dir))


def slow_moving_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return stockv.slow_moving_stock(sales_rows(spark, source_dir), stock_rows(spark, source_dir))


def branch_fill_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return stockv.branch_fill_rate(sales_rows(spark, source_dir), stock_rows(spark, source_dir))


def expiry_loss_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    return expiry.expiry_loss_projection(sales_rows(spark, source_dir), stock_rows(spark, source_dir))


def stock_sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconciliation.stock_sales_reconciliation(sales_rows(spark, source_dir), stock_rows(spark, source_dir))


# -- data quality ------------------------------------------------------------

def validate_sales_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return quality.validate_sales_feeds(i.apl_sales, i.kftd_sales)


def validate_stock_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return quality.validate_stock_feeds(i.apl_stock, i.kftd_stock, i.distributors, i.sub_products)


def product_lookup_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    sales_all = sm.sales_rows_flagged(i.apl_sales, i.kftd_sales)
    stock_all = st.stock_rows_flagged(i.apl_stock, i.kftd_stock, i.distributors, i.sub_products)
    return quality.product_lookup_gaps(sales_all, stock_all, i.sub_products)


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return reconciliation.quarantine_summary(
        sm.sales_rows_flagged(i.apl_sales, i.kftd_sales),
        st.stock_rows_flagged(i.apl_stock, i.kftd_stock, i.distributors, i.sub_products))


def roster_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.roster_gaps(sales_rows(spark, source_dir), Inputs(spark, source_dir).employees)


def lookup_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    return quality.lookup_key_violations(i.employees, i.distributors, i.sub_products)


def branch_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.branch_coverage(sales_rows(spark, source_dir), stock_rows(spark, source_dir))


# -- operations on published tables ------------------------------------------

def resume_mart_build(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Rebuild and republish both marts from the raw feeds; safe to rerun
    after a stop at any point. Returns the published sales mart."""
    i = Inputs(spark, source_dir)
    sales, _ = publishing.rebuild_marts(i.apl_sales, i.kftd_sales, i.apl_stock, i.kftd_stock,
                                        i.distributors, i.sub_products, target_dir)
    return sales


def refresh_dashboard_tables(spark: SparkSession, source_dir: str,
                             target_dir: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    return publishing.refresh_dashboard_tables(i.apl_sales, i.kftd_sales, i.apl_stock,
                                               i.kftd_stock, i.employees, i.distributors,
                                               i.sub_products, target_dir)


def metrics_from_published_marts(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish both marts, then compute every dashboard figure from them."""
    resume_mart_build(spark, source_dir, target_dir)
    return dashboard.metrics_from_published_marts(spark, Inputs(spark, source_dir).employees)


def build_star_schema(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish both marts, then their dimensions and facts."""
    resume_mart_build(spark, source_dir, target_dir)
    return star_schema.build_star_schema(spark.table(sm.SALES_TABLE), spark.table(st.STOCK_TABLE), target_dir)


def gross_profit_from_unit_costs(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish the sales mart, then its copy with missing gross profits filled in."""
    sales = build_sales_mart(spark, source_dir, target_dir)
    return costs.gross_profit_from_unit_costs(sales, Inputs(spark, source_dir).unit_costs, target_dir)


def link_sales_to_outlets(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish the sales mart, then its copy with outlet ids."""
    sales = build_sales_mart(spark, source_dir, target_dir)
    return outlets.link_sales_to_outlets(sales, Inputs(spark, source_dir).customer_master, target_dir)


def reconcile_marts_with_feeds(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish both marts, then compare their totals with the raw feeds'."""
    resume_mart_build(spark, source_dir, target_dir)
    i = Inputs(spark, source_dir)
    return reconciliation.reconcile_marts_with_feeds(
        spark, {feed: i.sales_feed(feed) for feed in SALES_FEEDS}, {feed: i.stock_feed(feed) for feed in STOCK_FEEDS})


def sales_target_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    return targets.sales_target_attainment(sales_rows(spark, source_dir), Inputs(spark, source_dir).sales_targets)


def net_sales_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return targets.net_sales_bridge(sales_rows(spark, source_dir))


def stock_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return transfers.stock_transfer_plan(sales_rows(spark, source_dir), stock_rows(spark, source_dir))


def upsert_stock_positions(spark: SparkSession, source_dir: str,
                           target_dir: str | None = None) -> DataFrame:
    i = Inputs(spark, source_dir)
    return positions.upsert_stock_positions(i.apl_stock, i.kftd_stock, target_dir, source=source_dir.rstrip("/"))


# -- streaming ---------------------------------------------------------------

def _feed_files(source_dir: str, table: str) -> str:
    """File pattern a stream watches for one feed: its Parquet files."""
    return table_path(source_dir, table).replace(".parquet", "*.parquet")


def stream_sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.sales_mart_stream(spark, _feed_files(source_dir, "apl_sales_feed"),
                                     _feed_files(source_dir, "kftd_sales_feed"))


def stream_daily_branch_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.daily_branch_sales_stream(spark, _feed_files(source_dir, "apl_sales_feed"),
                                             _feed_files(source_dir, "kftd_sales_feed"))


def stream_stock_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stock_positions_stream(spark, _feed_files(source_dir, "apl_stock_feed"),
                                          _feed_files(source_dir, "kftd_stock_feed"))


def stream_late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.late_arrival_stream(spark, _feed_files(source_dir, "apl_sales_feed"),
                                       _feed_files(source_dir, "kftd_sales_feed"))


# -- models ------------------------------------------------------------------

def demand_forecast_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasting.demand_forecast_model(sales_rows(spark, source_dir))


def smoothed_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasting.smoothed_demand_forecast(sales_rows(spark, source_dir))


def obsolescence_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk scores for stock rows from 2023 on, keyed by ``ID_Stock``."""
    from martlane.sources.tables import stage
    i = Inputs(spark, source_dir)
    scratch = Scratch(spark, "risk")
    keyed = stage(st.keyed_stock_mart(i.apl_stock, i.kftd_stock, i.distributors, i.sub_products,
                                      scratch), scratch, "keyed")
    return forecasting.obsolescence_risk_model(keyed)
