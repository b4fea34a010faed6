"""Schemas for API records, stored tables and file formats."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING, TIMESTAMP = StringType(), TimestampType()


def build_schema(*parts: StructType, **field_types: DataType) -> StructType:
    """Build a schema from ``parts``, then ``field_types``. Repeating a field overrides its type."""
    merged = {
        field.name: field.dataType for part in parts for field in part
    } | field_types
    return StructType(
        [StructField(name, data_type) for name, data_type in merged.items()]
    )


PACE_ZONES = (1, 2, 3, 4, 5)
ZONE_COLUMNS = [f"z{zone}" for zone in PACE_ZONES]
ZONE_SHARE_COLUMNS = [f"pct_z{zone}" for zone in PACE_ZONES]

# Activity fields selected from the API response, in column order.
ACTIVITY_FIELDS = build_schema(
    id=LONG,
    athlete=LONG,
    name=STRING,
    type=STRING,
    start_date_local=STRING,
    distance=DOUBLE,
    moving_time=LONG,
    total_elevation_gain=DOUBLE,
    sport_type=STRING,
    workout_type=INT,
    timezone=STRING,
    utc_offset=DOUBLE,
    achievement_count=INT,
    kudos_count=INT,
    comment_count=INT,
    average_speed=DOUBLE,
    max_speed=DOUBLE,
    average_cadence=DOUBLE,
    average_watts=DOUBLE,
    max_watts=DOUBLE,
    weighted_average_watts=DOUBLE,
    kilojoules=DOUBLE,
    device_watts=BOOLEAN,
    has_heartrate=BOOLEAN,
    average_heartrate=DOUBLE,
    max_heartrate=DOUBLE,
    elev_high=DOUBLE,
    elev_low=DOUBLE,
    upload_id_str=STRING,
    external_id=STRING,
    pr_count=INT,
    total_photo_count=INT,
    suffer_score=DOUBLE,
)

# Lap fields selected from the API response, in column order.
LAP_FIELDS = build_schema(
    id=LONG,
    activity=LONG,
    athlete=LONG,
    lap_index=INT,
    split=INT,
    start_index=INT,
    end_index=INT,
    moving_time=LONG,
    start_date_local=STRING,
    distance=DOUBLE,
    average_speed=DOUBLE,
    max_speed=DOUBLE,
    total_elevation_gain=DOUBLE,
    average_cadence=DOUBLE,
    average_watts=DOUBLE,
    average_heartrate=DOUBLE,
    max_heartrate=DOUBLE,
    pace_zone=INT,
)

TITLE_COUNTERS = build_schema(
    week_no=INT, plan_weeks=INT, session_no=INT, sessions_per_week=INT
)

# Columns that cannot be recomputed: source fields (distance in km, speed in km/h) and the plan id.
BASE_ACTIVITIES = build_schema(ACTIVITY_FIELDS, prepa_id=LONG)

TRANSFORMED_ACTIVITIES = build_schema(
    ACTIVITY_FIELDS,
    build_schema(
        numero_semaine_prepa=STRING,
        numero_seance_semaine=STRING,
        type_seance=STRING,
        prepa_name=STRING,
    ),
    build_schema(
        average_pace=DOUBLE, moving_time_minute=DOUBLE, moving_time_hour=DOUBLE
    ),
    TITLE_COUNTERS,
    prepa_id=LONG,
    **dict.fromkeys(ZONE_COLUMNS + ZONE_SHARE_COLUMNS, DOUBLE),
)

# The three tables of a store.
ACTIVITIES = build_schema(
    TRANSFORMED_ACTIVITIES, cumul_weekly_volume=DOUBLE, total_weekly_volume=DOUBLE
)
LAPS = build_schema(LAP_FIELDS, **dict.fromkeys(ZONE_COLUMNS, DOUBLE))
LEDGER = build_schema(id=LONG)

# Raw API responses in the landing zone, with the body unparsed.
_RESPONSE_FIELDS = build_schema(fetched_at=TIMESTAMP, status=INT, body=STRING)
ACTIVITY_PAGES = build_schema(
    build_schema(page_id=LONG, run_id=LONG, athlete=LONG, page_no=INT), _RESPONSE_FIELDS
)
LAP_PAYLOADS = build_schema(
    build_schema(payload_id=LONG, activity_id=LONG), _RESPONSE_FIELDS
)

# Parsed records in arrival order; may contain duplicate ids.
_ARRIVAL_FIELDS = build_schema(arrival=LONG, fetched_at=TIMESTAMP)
ACTIVITY_FEED = build_schema(_ARRIVAL_FIELDS, ACTIVITY_FIELDS)
LAP_FEED = build_schema(_ARRIVAL_FIELDS, LAP_FIELDS)

DEVICE_LISTING = build_schema(
    activity_id=LONG,
    athlete=LONG,
    start_time_local=STRING,
    activity_type=STRING,
    export_csv=STRING,
)
DEVICE_FILES = build_schema(file_name=STRING, athlete=LONG, content=STRING)

# Possible columns of a device export; each file may contain any subset, in any order.
DEVICE_LAP = build_schema(
    lap=INT,
    duration=STRING,
    distance_km=DOUBLE,
    avg_hr=DOUBLE,
    max_hr=DOUBLE,
    ascent_m=DOUBLE,
    cadence=DOUBLE,
    power_w=DOUBLE,
    note=STRING,
)

CSV_ARCHIVE = build_schema(file_path=STRING, athlete=LONG, kind=STRING, content=STRING)
ACTIVITY_FIXES = build_schema(
    fix_id=LONG, activity_id=LONG, fix_kind=STRING, prepa_id=LONG
)
PLAN_ALIASES = build_schema(prepa_name=STRING, prepa_id=LONG)

# Stored weekly columns are grouped by plan id, which several names may share; reports group by name.
PLAN_WEEK = ["athlete", "prepa_id", "week_no"]
