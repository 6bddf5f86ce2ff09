"""Jobs for the analyst dashboard. They read ``detections`` as is, so duplicate and rescored rows are all counted."""

from pyspark.sql import DataFrame, SparkSession

from flowsift.functions.verdicts import CONFIDENCE_THRESHOLD, is_attack
from flowsift.operators import dashboard, sketches
from flowsift.sources.tables import read_table

_KEY_COLUMNS = ("detection_id", "run_id")
_ENDPOINT_COLUMNS = ("src_ip", "dst_ip", "dst_port")
_PREDICTION_COLUMNS = ("predicted_attack_type", "confidence")


def traffic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics: records analysed, benign traffic, and attacks before and after the confidence filter."""
    return dashboard.overview_metrics(_read_detections(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    threshold: float = CONFIDENCE_THRESHOLD,
    top_addresses: int = dashboard.TOP_ADDRESSES,
) -> DataFrame:
    """Build all count panels: attack types, severity, and the top addresses, protocols, services and ports."""
    return dashboard.build_count_panels(
        _read_detections(spark, data_dir), threshold, top_addresses
    )


def confident_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attack that passes the confidence filter, with its severity and parsed start time."""
    attacks = dashboard.filter_attacks(_read_detections(spark, data_dir))
    return attacks.select(
        *_KEY_COLUMNS,
        "started_at",
        *_ENDPOINT_COLUMNS,
        *_PREDICTION_COLUMNS,
        "severity"
    )


def attack_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean confidence and severity breakdown for each detected attack type."""
    return dashboard.attack_types(_read_detections(spark, data_dir))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of attack confidence scores with twenty equal-width bins."""
    return dashboard.confidence_histogram(_read_detections(spark, data_dir))


def confidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of attack confidence scores."""
    return dashboard.confidence_summary(_read_detections(spark, data_dir))


def attack_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks by day, hour or minute, depending on the time range they cover."""
    return dashboard.timeline(_read_detections(spark, data_dir))


def attack_timeline_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an attack timeline for each scoring run, at a granularity based on that run's time range."""
    return dashboard.timeline(_read_detections(spark, data_dir), within=["run_id"])


def top_addresses_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring run's top ten source and top ten destination addresses by attack count."""
    return dashboard.top_addresses_by(_read_detections(spark, data_dir), "run_id")


def most_confident_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten attack detections with the highest confidence."""
    top_attacks = dashboard.top_attacks_by_confidence(
        _read_detections(spark, data_dir), _KEY_COLUMNS
    )
    return top_attacks.select(
        "place",
        *_KEY_COLUMNS,
        "flow_time",
        *_ENDPOINT_COLUMNS,
        "protocol",
        "service",
        *_PREDICTION_COLUMNS
    )


def results_pages(spark: SparkSession, data_dir: str, page_size: int = 25) -> DataFrame:
    """Paginate all predictions that pass the confidence filter, in scoring order."""
    pages = dashboard.paginate(_read_page_columns(spark, data_dir), page_size)
    return pages.drop("scored_at")


def results_page(
    spark: SparkSession, data_dir: str, page_no: int = 2, page_size: int = 25
) -> DataFrame:
    """Return a single page of ``results_pages`` without computing row numbers for the whole table."""
    return dashboard.page(_read_page_columns(spark, data_dir), page_no, page_size).drop(
        "scored_at"
    )


def approx_heavy_attack_sources(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find approximate heavy hitters among attack source addresses, without counting every address."""
    heavy_hitters = sketches.heavy_hitters(
        _read_detections(spark, data_dir).filter(is_attack()), "src_ip", min_share
    )
    return heavy_hitters.selectExpr(
        "src_ip", "records AS attacks_estimate", "total AS total_attacks"
    )


def _read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detections")


def _read_page_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_detections(spark, data_dir).select(
        "scored_at", *_KEY_COLUMNS, *_PREDICTION_COLUMNS
    )
