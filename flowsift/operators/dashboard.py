"""Queries for the analyst dashboard.

Predictions contain ``predicted_attack_type``, ``confidence`` and any connection columns from the upload.
An attack is a non-benign prediction with confidence at or above ``threshold``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    floor,
    hour,
    least,
    lit,
    make_dt_interval,
    minute,
    stddev_samp,
    try_divide,
    when,
)

from flowsift.functions.numeric import double_array, quoted, with_non_inlined_column
from flowsift.functions.text import flow_start
from flowsift.functions.verdicts import CONFIDENCE_THRESHOLD, is_attack, severity
from flowsift.operators.bounded import join_lookup
from flowsift.operators.ordering import top_n, with_rank, with_row_index
from flowsift.operators.percentiles import exact_percentiles
from flowsift.schema import BENIGN
from flowsift.session import checkpoint_dataframe

TOP_ADDRESSES = 10
TOP_ITEMS = 10
TOP_PROTOCOLS_OVERALL = 5
HISTOGRAM_BINS = 20
PAGE_SIZES = (10, 25, 50, 100)
PAGE_ORDER = ("scored_at", "run_id", "detection_id")
# Pages ending within this many rows use a top-N query instead of indexing the whole table.
_SHALLOW_PAGE_ROWS = 10_000


class _Panel(NamedTuple):
    name: str
    column: str
    size: int
    attacks_only: bool = True


def overview_metrics(
    predictions: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return the dashboard's summary metrics as a single row."""
    counts_by_type = predictions.groupBy("predicted_attack_type").agg(
        F.count("*").alias("records"), count_if(is_attack(threshold)).alias("attacks")
    )
    is_benign = col("predicted_attack_type") == BENIGN
    total_count, benign_count, attack_count = (
        coalesce(F.sum(count), lit(0))
        for count in ("records", when(is_benign, col("records")), "attacks")
    )
    return counts_by_type.agg(
        total_count.alias("total_records"),
        benign_count.alias("benign_records"),
        (total_count - benign_count).alias("unfiltered_attacks"),
        attack_count.alias("filtered_attacks"),
        count_if(col("attacks") > 0).alias("attack_types"),
        try_divide(benign_count, total_count).alias("benign_share"),
        try_divide(attack_count, total_count).alias("attack_share"),
    )


def filter_attacks(
    predictions: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Filter to attacks and add ``severity`` and ``started_at`` (null if ``flow_time`` cannot be parsed)."""
    attacks = predictions.filter(is_attack(threshold)).withColumn(
        "severity", severity()
    )
    return with_non_inlined_column(attacks, "started_at", flow_start(col("flow_time")))


def attack_types(
    predictions: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return the count, mean confidence and severity breakdown for each attack type."""
    return (
        predictions.filter(is_attack(threshold))
        .groupBy("predicted_attack_type")
        .agg(
            F.count("*").alias("attacks"),
            avg("confidence").alias("mean_confidence"),
            count_if(severity() == "High").alias("high_severity"),
            count_if(severity() == "Medium").alias("medium_severity"),
        )
    )


def target_summary(
    predictions: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Count benign, attack and uncertain records for each destination IP."""
    total_count = F.count("*")
    attack_count = count_if(is_attack(threshold))
    benign_count = count_if(col("predicted_attack_type") == BENIGN)
    return (
        predictions.filter(col("dst_ip").isNotNull())
        .groupBy("dst_ip")
        .agg(
            total_count.alias("records"),
            benign_count.alias("benign_records"),
            attack_count.alias("attacks"),
            count_if(is_attack(threshold) & (severity() == "High")).alias(
                "high_severity"
            ),
            (total_count - benign_count - attack_count).alias("uncertain_records"),
        )
    )


def build_count_panels(
    predictions: DataFrame,
    threshold: float = CONFIDENCE_THRESHOLD,
    top_addresses: int = TOP_ADDRESSES,
) -> DataFrame:
    """Return ``panel``, ``item``, ``records`` and ``place`` for each count panel whose source column is present."""
    panels = [
        _Panel("all_protocols", "protocol", TOP_PROTOCOLS_OVERALL, attacks_only=False),
        _Panel("sources", "src_ip", top_addresses),
        _Panel("targets", "dst_ip", top_addresses),
        _Panel("protocols", "protocol", TOP_ITEMS),
        _Panel("services", "service", TOP_ITEMS),
        _Panel("ports", "dst_port", TOP_ITEMS),
    ]
    panels = [panel for panel in panels if panel.column in predictions.columns]
    order = [desc("records"), "item"]
    prediction_exprs = {
        "attack_types": col("predicted_attack_type"),
        "severity": severity(),
    }
    full_rankings = with_rank(
        _item_counts(predictions.filter(is_attack(threshold)), prediction_exprs),
        order,
        ["panel"],
    )
    if not panels:
        return full_rankings

    item_exprs = {
        panel.name: when(
            is_attack(threshold) | lit(not panel.attacks_only),
            col(panel.column).cast("string"),
        )
        for panel in panels
    }
    panel_limits = create_map(
        *[lit(part) for panel in panels for part in (panel.name, panel.size)]
    )
    top_items = top_n(
        _item_counts(predictions, item_exprs),
        max(panel.size for panel in panels),
        order,
        ["panel"],
    )
    return full_rankings.unionByName(
        top_items.filter(col("place") <= panel_limits[col("panel")])
    )


def _item_counts(
    predictions: DataFrame, item_exprs: dict[str, Column], within: Sequence[str] = ()
) -> DataFrame:
    """Count ``records`` per panel and non-null ``item`` with a single scan and shuffle."""
    wide = predictions.select(
        *within, *[expr.alias(panel) for panel, expr in item_exprs.items()]
    )
    unpivoted = wide.unpivot(list(within), list(item_exprs), "panel", "item").filter(
        col("item").isNotNull()
    )
    return unpivoted.groupBy(*within, "panel", "item").agg(
        F.count("*").alias("records")
    )


def top_addresses_by(
    predictions: DataFrame,
    key: str,
    threshold: float = CONFIDENCE_THRESHOLD,
    limit: int = TOP_ADDRESSES,
) -> DataFrame:
    """Return the top 'source' and 'destination' addresses by attack count for each value of ``key``."""
    directions = {"source": col("src_ip"), "destination": col("dst_ip")}
    counts = _item_counts(predictions.filter(is_attack(threshold)), directions, [key])
    top_items = top_n(counts, limit, [desc("records"), "item"], [key, "panel"])
    return top_items.selectExpr(
        key, "panel AS direction", "place", "item AS address", "records AS attacks"
    )


def top_attacks_by_confidence(
    predictions: DataFrame,
    tie_breakers: Sequence[str],
    threshold: float = CONFIDENCE_THRESHOLD,
    limit: int = TOP_ITEMS,
) -> DataFrame:
    """Return the highest-confidence attacks, with their rank in ``place``."""
    return top_n(
        predictions.filter(is_attack(threshold)),
        limit,
        [desc("confidence"), *tie_breakers],
    )


def confidence_histogram(
    predictions: DataFrame,
    threshold: float = CONFIDENCE_THRESHOLD,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count attacks in equal-width confidence bins from 0 to 1, including empty bins."""
    bin_no = least(floor(col("confidence") * bins), lit(bins - 1)).cast("int")
    attacks = predictions.filter(is_attack(threshold)).select(
        bin_no.alias("bin_no"), lit(1).alias("attacks")
    )
    empty_bins = predictions.sparkSession.range(bins, numPartitions=1).selectExpr(
        "int(id) AS bin_no", "0 AS attacks"
    )
    return (
        attacks.unionByName(empty_bins)
        .groupBy("bin_no")
        .agg(
            (col("bin_no") / bins).alias("lower_edge"),
            ((col("bin_no") + 1) / bins).alias("upper_edge"),
            F.sum("attacks").alias("attacks"),
        )
    )


def confidence_summary(
    predictions: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of attack confidence."""
    attacks = predictions.filter(is_attack(threshold))
    quartiles = double_array(
        exact_percentiles(attacks, ["confidence"], (0.25, 0.5, 0.75))[
            "confidence"
        ].values
    )
    return attacks.agg(
        F.count("*").alias("attacks"),
        avg("confidence").alias("mean_confidence"),
        stddev_samp("confidence").alias("std_confidence"),
        F.min("confidence").alias("lowest"),
        quartiles[0].alias("lower_quartile"),
        quartiles[1].alias("median_confidence"),
        quartiles[2].alias("upper_quartile"),
        F.max("confidence").alias("highest"),
    )


def timeline(
    predictions: DataFrame,
    threshold: float = CONFIDENCE_THRESHOLD,
    within: Sequence[str] = (),
) -> DataFrame:
    """Count attacks by day (span of 31+ days), hour (2+ days) or minute, optionally grouped by ``within``.

    A single scan aggregates by minute. The time span and granularity are then derived from those aggregates.
    """
    started_at = col("started_at")
    minute_counts = (
        filter_attacks(predictions, threshold)
        .filter(started_at.isNotNull())
        .groupBy(*within, period_start(started_at, lit("minute")).alias("minute"))
        .agg(
            F.count("*").alias("attacks"),
            F.min(started_at).alias("earliest"),
            F.max(started_at).alias("latest"),
        )
    )
    if within:
        window = Window.partitionBy(*within)
        unit = _time_unit(F.max("latest").over(window) - F.min("earliest").over(window))
    else:
        minute_counts = checkpoint_dataframe(minute_counts)
        unit = minute_counts.select(
            _time_unit(F.max("latest") - F.min("earliest"))
        ).scalar()
    return (
        minute_counts.withColumn("time_unit", unit)
        .groupBy(
            *within,
            period_start(col("minute"), col("time_unit")).alias("period_start"),
            "time_unit",
        )
        .agg(F.sum("attacks").alias("attacks"))
    )


def _time_unit(span: Column) -> Column:
    spans_month = span >= F.expr("INTERVAL 31 DAYS")
    spans_two_days = span >= F.expr("INTERVAL 2 DAYS")
    return when(spans_month, "day").when(spans_two_days, "hour").otherwise("minute")


def period_start(timestamp: Column, unit: Column) -> Column:
    """Truncate to the 'day', 'hour' or 'minute'. Avoids ``date_trunc``, which depends on the session time zone."""
    hours = when(unit == "day", 0).otherwise(hour(timestamp))
    minutes = when(unit == "minute", minute(timestamp)).otherwise(0)
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hours, minutes
    )


def paginate(
    predictions: DataFrame,
    page_size: int = 25,
    threshold: float = CONFIDENCE_THRESHOLD,
    order: Sequence[str] = PAGE_ORDER,
) -> DataFrame:
    """Return predictions meeting the threshold (benign included) with ``page_no``, ``line_no`` and ``total_pages``."""
    _check_page_size(page_size)
    indexed, row_count = with_row_index(
        predictions.filter(col("confidence") >= threshold), order
    )
    return indexed.selectExpr(
        f"row_index DIV {page_size} + 1 AS page_no",
        f"int(row_index % {page_size}) + 1 AS line_no",
        f"{-(-row_count // page_size)}L AS total_pages",
        "* EXCEPT (row_index)",
    )


def paginate_by_run(
    predictions: DataFrame, page_size: int = 25, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Add per-run ``page_no`` and ``line_no`` to all predictions. Both are null for rows below the threshold.

    Pages are ordered by ``detection_id``. ``total_pages`` is computed per run and is at least 1.
    """
    _check_page_size(page_size)
    flagged = predictions.withColumn("_hidden", col("confidence") < threshold)
    indexed, _ = with_row_index(flagged, ["run_id", "_hidden", "detection_id"])
    run_stats = indexed.groupBy("run_id").agg(
        F.min("row_index").alias("_first"), count_if(~col("_hidden")).alias("_shown")
    )
    return join_lookup(indexed, run_stats, ["run_id"], "detection_id").selectExpr(
        *map(quoted, predictions.columns),
        f"if(_hidden, NULL, (row_index - _first) DIV {page_size} + 1) AS page_no",
        f"if(_hidden, NULL, int((row_index - _first) % {page_size}) + 1) AS line_no",
        f"greatest((_shown + {page_size - 1}) DIV {page_size}, 1) AS total_pages",
    )


def page(
    predictions: DataFrame,
    page_no: int,
    page_size: int = 25,
    threshold: float = CONFIDENCE_THRESHOLD,
    order: Sequence[str] = PAGE_ORDER,
) -> DataFrame:
    """Return page ``page_no`` (1-based) of ``paginate``, with ``line_no`` and the input columns."""
    _check_page_size(page_size)
    if page_no < 1:
        raise ValueError(f"pages count from 1, not {page_no}")
    if page_no * page_size > _SHALLOW_PAGE_ROWS:
        pages = paginate(predictions, page_size, threshold, order)
        return pages.filter(col("page_no") == page_no).drop("page_no", "total_pages")
    offset = (page_no - 1) * page_size
    top_rows = top_n(
        predictions.filter(col("confidence") >= threshold), offset + page_size, order
    )
    return top_rows.filter(col("place") > offset).selectExpr(
        f"place - {offset} AS line_no", "* EXCEPT (place)"
    )


def _check_page_size(page_size: int) -> None:
    if page_size not in PAGE_SIZES:
        raise ValueError(f"the page size must be one of {PAGE_SIZES}, not {page_size}")
