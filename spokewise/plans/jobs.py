"""Runnable jobs: each reads the tables under a data folder and returns its result.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file per
table (``theft_records.parquet``, ``theft_reports.parquet``,
``theft_messages.parquet``). Jobs that write (sinks, side tables, streams) put
their output under the session's checkpoint folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import quality
from spokewise.plans import aliases, cases, feeds, forecast, found_bikes, insights, lag, models, near_repeats, parsing, pipelines, reports, spatial, trends, views
from spokewise.session import checkpoint_root, scratch_path
from spokewise.sources import messages as msg
from spokewise.sources.tables import read_table, write_side_table
from spokewise.streaming import archive
from spokewise.streaming import pipelines as streams
from spokewise.streaming import sources as stream_sources

RECORDS = "theft_records"
REPORTS = "theft_reports"
MESSAGES = "theft_messages"
CASES = "theft_cases"
REPORTING_DATABASE = "default"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table of the data folder."""
    return read_table(spark, data_dir, RECORDS)


# -- reports -------------------------------------------------------------------


def yearly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts per occurrence year 2014-2024 with each year's share of all records."""
    return reports.yearly_share(records(spark, data_dir))


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts and average declared value per occurrence month, busiest first."""
    return reports.peak_months(records(spark, data_dir))


def weekday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts per weekday with the share of records that name a weekday."""
    return reports.weekday_share(records(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest occurrence hours with their broad time period."""
    return reports.peak_hours(records(spark, data_dir))


def premises_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen premises types with most thefts: share, recoveries, recovery rate."""
    return reports.premises_hotspots(records(spark, data_dir))


def location_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts, share and average declared value per location type."""
    return reports.location_risk(records(spark, data_dir))


def division_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts, recovered, still stolen and recovery rate per division, best rate first."""
    return reports.division_recovery(records(spark, data_dir))


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most stolen makes as recorded, with average value and recovery."""
    return reports.top_makes(records(spark, data_dir))


def top_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most stolen colours with their share of records carrying a colour."""
    return reports.top_colours(records(spark, data_dir))


def type_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bike type: count, mean, lowest and highest positive declared value."""
    return reports.type_value_stats(records(spark, data_dir))


def high_value_thefts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most valuable thefts above 1000 dollars."""
    return reports.high_value_thefts(records(spark, data_dir))


def risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen largest day-or-night by location-type cells, as a share of all records."""
    return reports.risk_matrix(records(spark, data_dir))


def seasonal_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premises-by-month cells with more than fifty thefts, labelled with a season."""
    return reports.seasonal_premises(records(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts per year 2014-2024 with the change from the previous year present."""
    return reports.year_over_year(records(spark, data_dir))


def recovery_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-type and division pairs with the best recovery rates among busy pairs."""
    return reports.recovery_factors(records(spark, data_dir))


# -- views ---------------------------------------------------------------------


def vw_hourly_thefts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: thefts for every occurrence hour."""
    return views.vw_hourly_thefts(records(spark, data_dir))


def vw_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: thefts, share and recoveries per premises type."""
    return views.vw_top_locations(records(spark, data_dir))


def vw_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: thefts per year 2014-2024."""
    return views.vw_yearly_trends(records(spark, data_dir))


def vw_monthly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: thefts and average declared value per month."""
    return views.vw_monthly_patterns(records(spark, data_dir))


def vw_bike_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: thefts, average value and recoveries per recorded make."""
    return views.vw_bike_brands(records(spark, data_dir))


def vw_division_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard view: thefts, recoveries and recovery rate per division."""
    return views.vw_division_performance(records(spark, data_dir))


def vw_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with a standard brand, a season and a time-of-day label."""
    return views.vw_master_table(records(spark, data_dir))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the table and its seven views by name; row counts per name."""
    return views.register_views(spark, records(spark, data_dir))


# -- dashboard feeds -------------------------------------------------------------

# The dashboard's standing selection: recent years, summer and fall evenings and nights.
DASHBOARD_SELECTION = {
    "occ_year": [2019, 2020, 2021],
    "status": ["RECOVERED", "STOLEN"],
    "season": ["Summer", "Fall"],
    "time_of_day": ["Evening", "Night"],
}


def dashboard_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table under the dashboard's standing global filters."""
    master = views.vw_master_table(records(spark, data_dir))
    return feeds.dashboard_filter(master, **DASHBOARD_SELECTION)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts per exact coordinate pair, for a map."""
    return feeds.map_points(records(spark, data_dir))


def time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts per year and month with the month's calendar number."""
    return feeds.time_series(records(spark, data_dir))


def theft_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theft counts by division, premises and bike type in one long table."""
    return feeds.theft_breakdown(records(spark, data_dir))


# -- further analyses -------------------------------------------------------------


def brand_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts, average value and recovery rate per standard brand."""
    return insights.brand_recovery(records(spark, data_dir))


def price_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts, share and recovery per declared-value band."""
    return insights.price_band_summary(records(spark, data_dir))


def top_models_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recorded make's three most stolen models."""
    return insights.top_models_per_make(records(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts, share and average declared value per season."""
    return insights.season_summary(records(spark, data_dir))


def season_time_of_day_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts and recoveries per season and time-of-day cell."""
    return insights.season_time_of_day_matrix(records(spark, data_dir))


def division_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per division, thefts per year and the change from its previous year."""
    return insights.division_yearly_trend(records(spark, data_dir))


def multi_bike_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents listing several bikes, with their total value and divisions."""
    return insights.multi_bike_incidents(records(spark, data_dir))


def division_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts per division and occurrence hour."""
    return insights.division_hour_heatmap(records(spark, data_dir))


def hotspot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts and recoveries per 0.01-degree grid cell."""
    return insights.hotspot_grid(records(spark, data_dir))


def approx_distinct_incidents_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact thefts and estimated distinct incidents per division."""
    return insights.approx_distinct_incidents_by_division(records(spark, data_dir))


def approx_cost_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile positive value per bike type."""
    return insights.approx_cost_quantiles_by_type(records(spark, data_dir))


# -- cleaning the raw export ---------------------------------------------------------


def reports_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export of the data folder."""
    return read_table(spark, data_dir, REPORTS)


def parse_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct occurrence or report date text with its parsed timestamp."""
    return parsing.date_parsing(reports_raw(spark, data_dir))


def coerce_report_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct numeric text (per column) with the number it becomes."""
    return parsing.number_parsing(reports_raw(spark, data_dir))


def normalize_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct text (per column) with its normalised form."""
    return parsing.text_normalization(reports_raw(spark, data_dir))


def _cleaned_reports(spark: SparkSession, data_dir: str, profile: bool = True) -> pipelines.CleanRun:
    return pipelines.clean_export(reports_raw(spark, data_dir), scratch_path(spark, "clean-reports"), profile)


def clean_theft_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned export (stored once; missing values per column are reported)."""
    return _cleaned_reports(spark, data_dir).rows


def report_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column left after cleaning the export."""
    return _cleaned_reports(spark, data_dir).null_profile


def quarantine_rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row the cleaner drops, with the reason, written to a side table."""
    rejected = quality.rejected_rows(read_table(spark, data_dir, REPORTS))
    return write_side_table(rejected, scratch_path(spark, "rejected-reports"))


def reporting_lag_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delay per division: count, exact lower median, within a day, after 30 days."""
    return lag.reporting_lag_by_division(_cleaned_reports(spark, data_dir, profile=False).rows)


def load_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows through their CSV export into the typed, year-partitioned analysis table."""
    out = scratch_path(spark, "analysis-table")
    clean = _cleaned_reports(spark, data_dir, profile=False).rows
    return pipelines.load_analysis_table(
        spark, clean, f"{out}/cleaned_csv", table_name="spokewise_theft_records", table_path=f"{out}/table"
    )


def refresh_reporting_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored analysis table and its seven views from the raw export; rows and thefts per name."""
    out = scratch_path(spark, "reporting-database")
    clean = _cleaned_reports(spark, data_dir, profile=False).rows
    pipelines.load_analysis_table(
        spark, clean, f"{out}/cleaned_csv", table_name=f"{REPORTING_DATABASE}.{RECORDS}", table_path=f"{out}/{RECORDS}"
    )
    views.store_views(spark, REPORTING_DATABASE, RECORDS)
    return views.stored_summary(spark.newSession(), REPORTING_DATABASE, RECORDS)


def match_found_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bike handed in as found, with earlier thefts of its make and model."""
    return found_bikes.match_found_bikes(_cleaned_reports(spark, data_dir, profile=False).rows)


def complete_recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts known per month and expected once late reports are in."""
    return trends.complete_recent_months(_cleaned_reports(spark, data_dir, profile=False).rows)


# -- the message topic ------------------------------------------------------------------


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table of the data folder."""
    return read_table(spark, data_dir, MESSAGES)


def decode_theft_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (message, key) of every JSON-object message."""
    return msg.decode_pairs(topic(spark, data_dir))


def normalize_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header spelling in the topic, its normalised name and how many objects carry it."""
    return msg.key_profile(topic(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not JSON objects, with the reason, written to a side table."""
    return write_side_table(msg.quarantine(topic(spark, data_dir)), scratch_path(spark, "bad-messages"))


def _consumed(spark: SparkSession, data_dir: str) -> pipelines.CleanRun:
    out = scratch_path(spark, "consume-export")
    destinations = [f"{out}/local/theft_export_cleaned", f"{out}/object_store/theft_export_cleaned"]
    return pipelines.consume_and_export(spark, topic(spark, data_dir), out, destinations)


def consume_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain and clean the topic, export CSV to two destinations; the cleaned rows."""
    return _consumed(spark, data_dir).rows


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns consumed, decoded and left after cleaning the topic."""
    return pipelines.stage_counts(topic(spark, data_dir), scratch_path(spark, "stage-counts"))


# -- streaming over the topic ------------------------------------------------------------
#
# The data folder is the topic: its message table is the one file the stream
# finds there. Each job call is a fresh consumer (new checkpoint) that drains
# the topic and stops.


#: Bounds a micro-batch, and with it the state updates and rows of one key that meet in a task.
FILES_PER_BATCH = 1000


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's message table as a stream, at most ``FILES_PER_BATCH`` files at a time."""
    return stream_sources.message_stream(
        spark, data_dir, file_glob=f"{MESSAGES}.parquet", max_files_per_trigger=FILES_PER_BATCH
    )


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/checkpoint", f"{base}/output"


def stream_resume_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message delivered exactly once by a resumable stream."""
    checkpoint, output = _stream_dirs(spark, "stream-resume")
    return streams.resume_messages(message_stream(spark, data_dir), checkpoint, output)


def stream_dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct decoded object: first offset, value and copies."""
    checkpoint, output = _stream_dirs(spark, "stream-dedup")
    return streams.dedup_reports(message_stream(spark, data_dir), checkpoint, output)


def stream_clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, de-duplicated rows appended by the streaming clean."""
    checkpoint, output = _stream_dirs(spark, "stream-clean")
    return streams.clean_incidents_to_table(
        message_stream(spark, data_dir), checkpoint, f"{output}/table", f"{output}/quarantine"
    )


def stream_division_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live thefts and recoveries per division over the cleaned stream."""
    checkpoint, output = _stream_dirs(spark, "stream-division-counts")
    return streams.division_counts(message_stream(spark, data_dir), checkpoint, output)


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and bad messages per arrival hour and topic partition."""
    checkpoint, output = _stream_dirs(spark, "stream-arrival-windows")
    return streams.arrival_windows(message_stream(spark, data_dir), checkpoint, output)


#: A run of the archive job takes the topic in about this many batches.
ARCHIVE_BATCHES = 4


def stream_archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic landed in an archive table, a quarter of it per batch at most; the ledger of batches."""
    messages = topic(spark, data_dir)
    limit = max(1, -(-messages.count() // ARCHIVE_BATCHES))
    return archive.archive_messages(messages, limit, scratch_path(spark, "topic-archive"))


# -- spatial, models and alias discovery -----------------------------------------------


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot grid cells grouped into connected regions."""
    checkpoint_root(spark)
    return spatial.hotspot_regions(records(spark, data_dir))


def theft_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks with far more incidents in a division than the same season of earlier years had."""
    return trends.theft_surge_alerts(records(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures for every setting of the dashboard's filters, stored as a table."""
    return write_side_table(feeds.dashboard_cube(views.vw_master_table(records(spark, data_dir))), scratch_path(spark, "dashboard-cube"))


def near_repeat_thefts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per division, how many thefts another one followed within 200 metres and two weeks."""
    return near_repeats.near_repeat_thefts(records(spark, data_dir))


def hotspot_clusters_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theft locations partitioned into k-means clusters, one row per centre."""
    return spatial.hotspot_clusters_kmeans(records(spark, data_dir))


def recovery_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record scored with its probability of recovery."""
    return models.recovery_likelihood_model(records(spark, data_dir))


def cost_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted declared value of records whose cost is missing or zero."""
    return models.cost_imputation_model(records(spark, data_dir))


def theft_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected thefts per division and month of 2024, learned from the years before."""
    return forecast.theft_forecast(records(spark, data_dir))


def make_alias_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed brand groups of raw make spellings."""
    checkpoint_root(spark)
    return aliases.make_alias_discovery(records(spark, data_dir))


def _cases_with_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return cases.with_brand(read_table(spark, data_dir, CASES))


def case_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand behind the make of every case, however it is written."""
    return _cases_with_brand(spark, data_dir).select("case_id", "bike_make", "brand")


def case_value_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely value, with a range, of every bike reported without one."""
    return cases.value_estimates(_cases_with_brand(spark, data_dir))


def case_recovery_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of recovery of every case, judged by other incidents."""
    return cases.recovery_scores(_cases_with_brand(spark, data_dir))


def recovery_against_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recoveries of each division against what its kind of cases lets expect."""
    return cases.recovery_against_expected(_cases_with_brand(spark, data_dir))


def area_thefts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thefts, share and recovery rate per neighbourhood of the cleaned export."""
    return insights.area_thefts(_cleaned_reports(spark, data_dir, profile=False).rows)
