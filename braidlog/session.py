"""SparkSession builder with the library's default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit.

    The library works with any classic session, and no result depends on these settings.
    """
    builder = SparkSession.builder.appName("braidlog").config(
        map={**_DEFAULT_CONFIG, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
