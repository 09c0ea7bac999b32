"""Column groups, status values and table schemas for the turbine fleet."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HEALTHY = "healthy"
DAMAGED = "damaged"

# Encoded values of the `status_forecast` column.
FORECAST_HEALTHY = "0.0"
FORECAST_DAMAGED = "1.0"

# The health classifier's name in the model registry and its tag in the run log.
HEALTH_MODEL = "turbine_health_gbt"
HEALTH_TAG = "turbine_gbt"

CHANNELS = ("an3", "an4", "an5", "an6", "an7", "an8", "an9", "an10")
MEASURES = (*CHANNELS, "speed")
RAW_MEASURES = (*MEASURES, "torque")
POWER_MEASURES = ("power", "wind_speed", "theoretical_power_curve", "wind_direction")

READING_KEY = ("id", "ts")
READING = (*READING_KEY, *MEASURES)
LABELLED_READING = (*READING, "status")
BRIEF_READING = (*READING_KEY, "an3", "speed")

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
FLOAT = FloatType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_READING = {"id": BIGINT, "ts": TIMESTAMP, **dict.fromkeys(MEASURES, DOUBLE)}
_POWER = {"turbine_id": BIGINT, "ts": TIMESTAMP, **dict.fromkeys(POWER_MEASURES, FLOAT)}
_ORIGIN = {"file_name": STRING, "line_no": BIGINT, "landed_at": TIMESTAMP}

ORIGIN = tuple(_ORIGIN)
LANDING_LINES = build_schema(**_ORIGIN, payload=STRING)

# `status_fix` and `change_id` are null until a repair or correction updates the row.
GOLD = build_schema(**_READING, status=STRING, status_fix=STRING, change_id=BIGINT)

SOURCE_TABLES = {
    "sensor_landing": LANDING_LINES,
    "power_landing": LANDING_LINES,
    "extract_lines": build_schema(
        file_name=STRING, line_no=BIGINT, extract_name=STRING, line_text=STRING
    ),
    "sensor_readings": build_schema(
        **_READING, torque=DOUBLE, rescued_data=STRING, landed_at=TIMESTAMP
    ),
    "power_readings": build_schema(**_POWER, landed_at=TIMESTAMP),
    "turbine_status": build_schema(
        id=BIGINT, status=STRING, file_name=STRING, landed_at=TIMESTAMP
    ),
    "labelled_readings": build_schema(row_id=BIGINT, **_READING, status=STRING),
    "reading_corrections": build_schema(
        change_id=BIGINT,
        change_kind=STRING,
        **_READING,
        status=STRING,
        landed_at=TIMESTAMP
    ),
    "status_forecasts": build_schema(
        id=BIGINT,
        ts=TIMESTAMP,
        version_no=BIGINT,
        status=STRING,
        status_forecast=STRING,
        damage_score=DOUBLE,
        landed_at=TIMESTAMP,
    ),
    "model_runs": build_schema(
        run_id=STRING,
        model_tag=STRING,
        run_status=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        max_depth=INT,
        precision_1=DOUBLE,
        accuracy=DOUBLE,
        f1=DOUBLE,
    ),
    "model_versions": build_schema(
        model_name=STRING,
        version_no=BIGINT,
        run_id=STRING,
        stage=STRING,
        created_at=TIMESTAMP,
    ),
}
