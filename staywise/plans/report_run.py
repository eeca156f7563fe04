"""The report script: business reports and the audit over loaded modelled bookings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staywise.operators import quality, reports
from staywise.sources.csv_files import scan_modelled_csv, write_csv_folder


@dataclass
class ReportRun:
    bookings: DataFrame
    top_properties: DataFrame
    monthly_revenue: DataFrame
    channel_stats: DataFrame
    property_rank_in_country: DataFrame
    audit: DataFrame

    def write(self, out_dir: str) -> dict[str, str]:
        """Write every report as a CSV folder under ``out_dir``; returns the folders."""
        out_dir = out_dir.rstrip("/")
        outputs = {
            "top_properties": self.top_properties,
            "monthly_revenue": self.monthly_revenue,
            "channel_stats": self.channel_stats,
            "property_rank_in_country": self.property_rank_in_country,
            "audit": self.audit,
        }
        return {name: write_csv_folder(df, f"{out_dir}/{name}") for name, df in outputs.items()}


def run_reports(spark: SparkSession, modelled_folder: str, property_ids: DataFrame,
                year: int = 2025, top_n: int = 5) -> ReportRun:
    """Load the modelled CSV folder as table 'bookings' and plan all reports over it.

    The audit uses the same seven checks as the load audit, counted over the
    modelled rows.
    """
    bookings = scan_modelled_csv(spark, modelled_folder, view="bookings")
    table = spark.table("bookings")
    return ReportRun(
        bookings=table,
        top_properties=reports.top_properties(table, top_n),
        monthly_revenue=reports.monthly_revenue(table, year),
        channel_stats=reports.channel_stats(table),
        property_rank_in_country=reports.property_rank_in_country(table),
        audit=quality.audit_report(bookings, property_ids),
    )
