"""Batch jobs that read the event tables and write their result tables.

Each job computes its outputs and writes them below ``out_dir``: the main result, and
where the job has them, side outputs (quarantined lines, late rows, timeouts) and
outputs routed by status. ``python -m clickflow run NAME --tables DIR --out DIR`` runs one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clickflow.plans import ads, behavior, feeds, logins, marketing, orders, pairs, recommendations, visitors, web
from clickflow.sources.access_log import ingest_access_log
from clickflow.sources.feeds import FEEDS, ingest_feed
from clickflow.sources.sinks import write_results, write_routed
from clickflow.sources.tables import read_table


def _simple(query: Callable) -> Callable[[SparkSession, str, str], None]:
    def run(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
        write_results(query(spark, tables_dir), out_dir)

    return run


def run_hot_pages(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    lines = read_table(spark, tables_dir, "access_log")
    good, bad = ingest_access_log(lines)
    write_results(bad, f"{out_dir}/quarantine")
    write_results(web.hot_pages(good), f"{out_dir}/ranked")
    write_results(web.late_access_rows(good), f"{out_dir}/late")


def run_ingest_access_log(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    good, bad = ingest_access_log(read_table(spark, tables_dir, "access_log"))
    write_results(good, f"{out_dir}/requests")
    write_results(bad, f"{out_dir}/quarantine")


def _run_ingest(feed: str) -> Callable[[SparkSession, str, str], None]:
    def run(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
        good, bad = ingest_feed(read_table(spark, tables_dir, "feed_lines"), feed)
        write_results(good, f"{out_dir}/{feed}")
        write_results(bad, f"{out_dir}/quarantine")

    return run


def run_strict_feed_load(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the load report and one typed table per feed without invalid lines."""
    lines = read_table(spark, tables_dir, "feed_lines")
    write_results(feeds.feed_load_report(lines), f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    for feed in FEEDS:
        if not report.where((F.col("feed") == feed) & (F.col("status") == "loaded")).isEmpty():
            write_results(ingest_feed(lines, feed)[0], f"{out_dir}/{feed}")


def run_ad_click_screening(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_routed(ads.ad_click_screening_query(spark, tables_dir), out_dir, by="status")


def run_order_settlement(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Match orders to payments once, then write what follows from the matches, each to its own place."""
    write_routed(orders.order_pay_matches_query(spark, tables_dir), f"{out_dir}/matches")
    matches = spark.read.parquet(f"{out_dir}/matches")
    write_results(orders.timed_out(matches), f"{out_dir}/timeouts")
    write_results(orders.payments_without_id(matches), f"{out_dir}/payments_without_id")
    settled = orders.settle_matches(matches, read_table(spark, tables_dir, "receipt_log"))
    routed = settled.withColumn("route", F.when(F.col("status") == "matched", "matched").otherwise("unmatched"))
    write_routed(routed, f"{out_dir}/settlement", by="route")


def run_payment_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    rec = orders.payment_reconciliation_query(spark, tables_dir)
    routed = rec.withColumn("route", F.when(F.col("status") == "matched", "matched").otherwise("unmatched"))
    write_routed(routed, out_dir, by="route")


JOBS: dict[str, Callable[[SparkSession, str, str], None]] = {
    "hot_items": _simple(behavior.hot_items_query),
    "item_view_counts": _simple(behavior.item_view_counts_query),
    "hot_categories": _simple(behavior.hot_categories_query),
    "hot_items_by_category": _simple(behavior.hot_items_by_category_query),
    "page_view_traffic": _simple(behavior.page_view_traffic_query),
    "behavior_counts_hourly": _simple(behavior.behavior_counts_hourly_query),
    "item_funnel_daily": _simple(behavior.item_funnel_daily_query),
    "approx_hot_items": _simple(behavior.approx_hot_items_query),
    "category_conversion_daily": _simple(behavior.category_conversion_daily_query),
    "user_sessions": _simple(visitors.user_sessions_query),
    "next_viewed_items": _simple(visitors.next_viewed_items_query),
    "cart_abandonment": _simple(visitors.cart_abandonment_query),
    "unique_visitors": _simple(visitors.unique_visitors_query),
    "landing_pages": _simple(visitors.landing_pages_query),
    "visitor_retention": _simple(visitors.visitor_retention_query),
    "traffic_alarms": _simple(behavior.traffic_alarms_query),
    "attacking_addresses": _simple(logins.attacking_addresses_query),
    "approx_hot_pages": _simple(web.approx_hot_pages_query),
    "hot_pages": run_hot_pages,
    "url_view_counts": _simple(web.url_view_counts_query),
    "access_lateness_classes": _simple(web.access_lateness_classes_query),
    "late_access_rows": _simple(web.late_access_rows_query),
    "top_pages_daily": _simple(web.top_pages_daily_query),
    "ingest_access_log": run_ingest_access_log,
    "marketing_by_channel": _simple(marketing.marketing_by_channel_query),
    "marketing_totals": _simple(marketing.marketing_totals_query),
    "channel_daily_totals": _simple(marketing.channel_daily_totals_query),
    "channel_funnel": _simple(marketing.channel_funnel_query),
    "install_attribution": _simple(marketing.install_attribution_query),
    "item_recommendations": _simple(recommendations.item_recommendations_query),
    "ad_click_screening": run_ad_click_screening,
    "click_fraud_blacklist": _simple(ads.click_fraud_blacklist_query),
    "flagged_clicks_by_province": _simple(ads.flagged_clicks_by_province_query),
    "province_ad_counts": _simple(ads.province_ad_counts_query),
    "login_fail_alerts": _simple(logins.login_fail_alerts_query),
    "login_pattern_alerts": _simple(logins.login_pattern_alerts_query),
    "login_burst_alerts": _simple(logins.login_burst_alerts_query),
    "login_takeover_alerts": _simple(logins.login_takeover_alerts_query),
    "login_events_by_window": _simple(logins.login_events_by_window_query),
    "order_pay_matches": _simple(orders.order_pay_matches_query),
    "order_timeouts": _simple(orders.order_timeouts_query),
    "order_settlement": run_order_settlement,
    "settlement_channel_summary": _simple(orders.settlement_channel_summary_query),
    "order_monitor": _simple(orders.order_monitor_query),
    "order_outcomes_hourly": _simple(orders.order_outcomes_hourly_query),
    "payment_reconciliation": run_payment_reconciliation,
    "payment_reconciliation_by_key": _simple(orders.payment_reconciliation_by_key_query),
    "missing_receipts": _simple(orders.missing_receipts_query),
    "missing_payments": _simple(orders.missing_payments_query),
    "paired_totals": _simple(pairs.paired_totals_query),
    "strict_feed_load": run_strict_feed_load,
    "feed_quarantine": _simple(feeds.feed_quarantine_query),
}
for _feed in FEEDS:
    JOBS[f"ingest_{_feed}_lines" if _feed != "keyed" else "ingest_keyed_value_lines"] = _run_ingest(_feed)


def run_job(spark: SparkSession, name: str, tables_dir: str, out_dir: str) -> None:
    JOBS[name](spark, tables_dir, out_dir)
