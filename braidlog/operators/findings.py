"""Report per-consumer errors and warnings.

A job serves many consumers, so one consumer's failure must not stop it. Failures are written to a
findings table, and the application log gets one line per cause.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from braidlog.sources.folder import Folder
from braidlog.sources.tables import BatchTable

SCHEMA = "consumer_id bigint, severity string, cause string, message string"

_logger = logging.getLogger(__name__)


def build_findings(
    df: DataFrame, cause: str, message: Column, fatal: Column | bool = True
) -> DataFrame:
    """Build one finding per row: an error where ``fatal`` is true, otherwise a warning."""
    return df.select(
        "consumer_id",
        F.when(F.lit(fatal), "error").otherwise("warning").alias("severity"),
        F.lit(cause).alias("cause"),
        F.format_string("Consumer %d: %s", "consumer_id", message).alias("message"),
    )


def table(work_dir: Folder) -> BatchTable:
    """Return the table that holds the last run's findings in a job's work folder."""
    return BatchTable(work_dir / "findings", SCHEMA)


def report_findings(work_dir: Folder, *findings: DataFrame) -> None:
    """Overwrite the findings table and log a count and an example for each cause."""
    findings_table = table(work_dir)
    findings_table.replace(reduce(DataFrame.unionByName, findings))
    summary = (
        findings_table.read()
        .groupBy("severity", "cause")
        .agg(F.count("*"), F.min("message"))
    )
    for severity, cause, count, example in sorted(summary.collect()):
        level = logging.ERROR if severity == "error" else logging.WARNING
        _logger.log(
            level,
            "%s: %d found, listed in %s. %s",
            cause,
            count,
            findings_table.folder,
            example,
        )
