"""staywise: booking data-quality and revenue analytics on Spark.

The library cleans raw lodging-booking extracts, quarantines invalid rows with
a reason, converts revenue to one reporting currency, enriches bookings with
property attributes and produces quality summaries and business reports.
Every operator takes and returns Spark DataFrames and never collects the
fact table to the driver.
"""

__version__ = "0.1.0"
