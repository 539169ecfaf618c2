"""SparkSession factory with defaults tuned for these jobs. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Capturing a Python call site for every column expression makes building a plan several times slower,
    # and the streaming jobs rebuild their plans for each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One sync pass generates more classes than the default codegen cache holds, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillbridge").config(
        map={**_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
