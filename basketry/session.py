"""A SparkSession tuned for these jobs, for scripts and local runs.

On a cluster the session usually comes from the platform; the settings that
matter there are the same: adaptive execution (runtime coalescing, skew-join
splitting, and broadcast only when a side measures small), UTC timestamps,
and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "basketry",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (``extra`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
