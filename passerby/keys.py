"""Key columns that the jobs group and sort by."""

from collections.abc import Sequence

SENSOR_DEVICE = ["sensor_mac", "device_mac"]
SENSOR_DAY = ["sensor_mac", "visit_date"]
SENSOR_HOUR = [*SENSOR_DAY, "visit_hour"]
VISITOR = [*SENSOR_DAY, "device_mac"]
VISITOR_HOUR = [*VISITOR, "visit_hour"]
SITE_DAY = ["site_id", "seen_date"]
SITE_DEVICE = ["site_id", "device_mac"]

# Sensors send lines in batches that share an arrival time; the receiver's sequence number breaks ties.
ARRIVAL_ORDER = ["received_at", "line_id"]


def order_keys_device_first(keys: Sequence[str]) -> list[str]:
    """Move ``device_mac`` to the front of ``keys`` to speed up window functions and sort-based aggregations.

    Spark compares a prefix of the first sort column first, and sensors from one vendor share a MAC prefix.
    """
    return sorted(keys, key=lambda name: name != "device_mac")
