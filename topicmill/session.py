"""SparkSession builders for the CLI, and library-specific session configuration."""

from pyspark.sql import DataFrame, SparkSession

MAX_BROADCAST_BYTES = "spark.topicmill.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 256 << 20
MAX_SETTING_ROWS = "spark.topicmill.maxSettingRows"
DEFAULT_MAX_SETTING_ROWS = 100_000


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the size limit in bytes for broadcasting an entire vocabulary or model."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES)))


def auto_broadcast_bytes(spark: SparkSession) -> int:
    """Return Spark's automatic broadcast join threshold in bytes (negative if disabled)."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def session_builder(app_name: str = "topicmill") -> SparkSession.Builder:
    """Return a session builder that leaves master, memory and parallelism to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(
        "spark.sql.session.timeZone", "UTC"
    )


def local_session(cores: int, memory: str = "4g") -> SparkSession:
    """Get or create a local session with minimal logging and one shuffle partition per core."""
    return (
        session_builder()
        .master(f"local[{cores}]")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
