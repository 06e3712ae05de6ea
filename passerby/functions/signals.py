"""Column expressions for received signal strength (RSSI, in dBm)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from passerby.functions.numbers import ColumnOrName, as_column

# Readings outside this range (0, 127, -128) are sensor faults.
VALID_RSSI_RANGE = (-120, -1)

# Indoor log-distance path loss model: RSSI at one metre, and the loss in dB per tenfold increase in distance.
RSSI_AT_ONE_METRE = -40
PATH_LOSS_PER_DECADE = 30


def is_valid_rssi(rssi: ColumnOrName) -> Column:
    return as_column(rssi).between(*VALID_RSSI_RANGE)


def max_valid_rssi() -> Column:
    """Aggregate sightings to their maximum valid ``rssi``, or null if there is none."""
    return F.max(when(is_valid_rssi("rssi"), col("rssi"))).alias("rssi")


def rssi_to_amplitude(rssi: ColumnOrName) -> Column:
    return F.pow(10.0, as_column(rssi) / 20)


def rssi_to_metres(rssi: ColumnOrName) -> Column:
    return F.pow(10.0, (RSSI_AT_ONE_METRE - as_column(rssi)) / PATH_LOSS_PER_DECADE)


def strongest_sighting(*columns: str) -> Column:
    """Aggregate to the sighting with the highest ``rssi``, as a struct including ``sensor_mac`` and ``columns``.

    Null RSSI values rank last. Ties are broken by the smallest sensor MAC address.
    """
    rssi = col("rssi").cast("long")
    return F.min(
        struct(
            rssi.isNull().alias("unmeasured"),
            (-rssi).alias("loss"),
            "sensor_mac",
            *columns
        )
    )
