"""Value quality: flag readings whose value cannot be right for their capability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.values import normalized_name, numeric_value
from sensorlake.operators.timeseries import location_points
from sensorlake.plans import inputs

# The error code some sensors send instead of a measurement.
ERROR_CODE = -999.0

# Values accepted for a boolean capability.
BOOLEAN_TEXTS = ("true", "false", "1", "0")


def flag_bad_values(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Every reading with ``is_bad`` and the first matching ``reason``.

    The capability is matched to the capability list after trimming and
    lower-casing, and the value is judged by the listed value type:
    numbers must be decimal text, whole for ``long``, not the error code and
    inside the valid range; booleans one of true/false/1/0; locations a JSON
    object with numeric lat in [-90, 90] and lon in [-180, 180]; text not
    blank. Readings of unlisted capabilities are flagged as such.
    """
    listed = (
        specs.select(F.col("capability").alias("_spec"), "value_type", "min_value", "max_value")
    )
    typed = (
        location_points(readings)
        .withColumn("_norm", normalized_name("capability"))
        .withColumn("_v", numeric_value("value"))
    )
    joined = typed.join(listed, typed["_norm"] == listed["_spec"], "left")
    kind = F.col("value_type")
    numeric_kind = kind.isin("double", "long")
    v = F.col("_v")
    reason = (
        F.when(F.col("value").isNull(), "missing")
        .when(F.col("_spec").isNull(), "unknown_capability")
        .when(numeric_kind & v.isNull(), "not_numeric")
        .when(numeric_kind & (v == ERROR_CODE), "error_code")
        .when((kind == "long") & (v != F.floor(v)), "not_whole")
        .when(numeric_kind & ((v < F.col("min_value")) | (v > F.col("max_value"))), "out_of_range")
        .when((kind == "boolean") & ~F.lower(F.trim("value")).isin(*BOOLEAN_TEXTS), "not_boolean")
        .when(
            (kind == "location")
            & (
                F.col("lat").isNull()
                | F.col("lon").isNull()
                | (F.abs("lat") > 90)
                | (F.abs("lon") > 180)
            ),
            "bad_location",
        )
        .when((kind == "text") & (F.trim("value") == ""), "blank_text")
    )
    return joined.select(
        "uuid", "capability", "timestamp", "value", reason.isNotNull().alias("is_bad"), reason.alias("reason")
    )


def detect_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived reading with a bad-value flag and its reason."""
    return flag_bad_values(inputs.archive(spark, data_dir), inputs.specs(spark, data_dir))
