"""Process erasure requests and export visits with pseudonymized MAC addresses."""

import logging

from pyspark.sql import DataFrame, SparkSession

from passerby.operators import privacy
from passerby.operators.lines import line_field
from passerby.sinks.files import resolve_output_dir, write_table
from passerby.sources.tables import read_table, read_tables

SECRET_CONFIG_KEY = "spark.passerby.export.secret"
TRIAL_SECRET = "example-secret"

_log = logging.getLogger(__name__)


def opt_out_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive, history and feed without opted-out devices, verify the output, and return a receipt.

    A MAC address is erased regardless of its formatting, even from otherwise invalid lines. The receipt counts
    the rows removed per table and device. The caller is responsible for replacing the originals with the copies.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    tags = read_table(spark, data_dir, "device_tags")
    opted_out_keys = write_table(privacy.opted_out_keys(tags), target_dir, "opted_out")
    removed_rows = {}
    for table_name, device_column, receipt_column in (
        ("sightings", "device_mac", "sightings_removed"),
        ("device_history", "device_mac", "history_removed"),
        ("feed_lines", line_field("device_mac"), "lines_removed"),
    ):
        source_df = read_table(spark, data_dir, table_name)
        cleaned_df = write_table(
            privacy.erase(source_df, device_column, opted_out_keys),
            target_dir,
            table_name,
        )
        if not privacy.traces(cleaned_df, device_column, opted_out_keys).isEmpty():
            raise RuntimeError(
                f"an opted-out device remains in the copy of {table_name} in {target_dir}"
            )
        removed_rows[receipt_column] = privacy.traces(
            source_df, device_column, opted_out_keys
        )
    return privacy.erasure_receipt(opted_out_keys, removed_rows)


def pseudonymous_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily visits per site, pseudonymized with the secret in ``spark.passerby.export.secret``.

    The setting is required when ``output_dir`` is given. A trial run without it falls back to a public secret.
    """
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if secret is None:
        if output_dir is not None:
            raise ValueError(f"set {SECRET_CONFIG_KEY} before exporting")
        _log.warning(
            "%s is not set; this trial export uses a public secret", SECRET_CONFIG_KEY
        )
        secret = TRIAL_SECRET
    visits = privacy.pseudonymous_visits(
        *read_tables(spark, data_dir, "sightings", "sensors"), secret
    )
    return write_table(
        visits, resolve_output_dir(spark, output_dir), "pseudonymous_visits"
    )
