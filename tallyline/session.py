"""SparkSession setup for the CLI. Library functions accept any session and never modify it."""

from pyspark.sql import SparkSession


def create_session(app_name: str, config: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session, taking its master and resources from ``spark-submit`` or ``config``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "WARN",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column expression slows down building plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (config or {}))
        .getOrCreate()
    )
