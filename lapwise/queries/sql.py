"""DuckDB SQL fragments shared by the ``*_SQL`` statements in this package."""

from lapwise import schemas

ACTIVITY_FIELDS = ", ".join(f'"{name}"' for name in schemas.ACTIVITY_FIELDS.names)
LAP_FIELDS = ", ".join(f'"{name}"' for name in schemas.LAP_FIELDS.names)
TRANSFORMED_FIELDS = ", ".join(
    f'"{name}"' for name in schemas.TRANSFORMED_ACTIVITIES.names
)
ZONES = ", ".join(schemas.ZONE_COLUMNS)
ZONES_AND_SHARES = ", ".join(schemas.ZONE_COLUMNS + schemas.ZONE_SHARE_COLUMNS)

LAP_ZONES = ", ".join(
    f"CASE WHEN pace_zone = {z} THEN distance ELSE 0 END AS z{z}"
    for z in schemas.PACE_ZONES
)
ZONE_SUMS = ", ".join(
    f"coalesce(sum(distance) FILTER (pace_zone = {z}), 0) AS z{z}"
    for z in schemas.PACE_ZONES
)
ZONE_SHARES = ", ".join(
    f"100 * z{z} / nullif(sum(distance), 0) AS pct_z{z}" for z in schemas.PACE_ZONES
)

WEEK_TOTAL = """CASE WHEN prepa_id IS NOT NULL THEN
    coalesce(sum(distance) OVER (PARTITION BY athlete, prepa_id, week_no), 0)
    END AS total_weekly_volume"""
WEEK_RUNNING_TOTAL = """CASE WHEN prepa_id IS NOT NULL AND distance IS NOT NULL THEN
    sum(distance) OVER (PARTITION BY athlete, prepa_id, week_no
                        ORDER BY session_no, start_date_local NULLS LAST, id)
    END AS cumul_weekly_volume"""

WEEKLY_MEASURES = """min(start)::DATE AS date,
    coalesce(sum(distance), 0) AS total_weekly_volume,
    coalesce(sum(total_elevation_gain), 0) AS total_weekly_elevation,
    coalesce(sum(moving_time), 0)::BIGINT AS total_weekly_time,
    avg(average_speed) AS average_weekly_speed,
    count(*) AS total_weekly_activities,
    coalesce(sum(suffer_score), 0) AS intensity"""

IS_VALID_RESPONSE = (
    "coalesce(status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY', false)"
)


def parse_local_timestamp(column: str, separator: str = "T", suffix: str = "Z?") -> str:
    """Return SQL that parses a date and time joined by ``separator``, yielding null if invalid."""
    pattern = rf"\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d{suffix}"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}')
        THEN try_strptime(left({column}, 19), '%Y-%m-%d{separator}%H:%M:%S') END"""


def with_title_fields(source: str) -> str:
    """Return SQL that adds the parsed title fields, counters and ``start`` to ``source``."""

    def extract_counter(column: str, prefix: str, group: int) -> str:
        digits = f"regexp_extract({column}, '{prefix}([0-9]+)/([0-9]+)', {group})"
        return f"coalesce(try_cast({digits} AS INT), 0)"

    return f"""(SELECT *,
        string_split(name, ' - ')[1] AS numero_semaine_prepa,
        string_split(name, ' - ')[2] AS numero_seance_semaine,
        string_split(name, ' - ')[3] AS prepa_name,
        string_split(name, ' - ')[4] AS type_seance,
        {extract_counter("numero_semaine_prepa", "S", 1)} AS week_no,
        {extract_counter("numero_semaine_prepa", "S", 2)} AS plan_weeks,
        {extract_counter("numero_seance_semaine", "", 1)} AS session_no,
        {extract_counter("numero_seance_semaine", "", 2)} AS sessions_per_week,
        {parse_local_timestamp("start_date_local")} AS start
    FROM {source})"""


def convert_units(source: str) -> str:
    """Return SQL that converts activity distance to km and average speed to km/h."""
    return f"""(SELECT * REPLACE (distance / 1000 AS distance,
        round_even(average_speed * 3.6::DOUBLE * 100, 0) / 100 AS average_speed) FROM {source})"""


def zone_profiles(laps: str) -> str:
    """Return SQL that aggregates ``laps`` into pace zone totals and shares per activity."""
    return f"""(SELECT activity, count(*) AS laps, coalesce(sum(distance), 0) AS metres,
        {ZONE_SUMS}, {ZONE_SHARES} FROM {laps} GROUP BY activity)"""


def with_derived_columns(activities: str, laps: str) -> str:
    """Return SQL that adds pace, duration and zone columns to ``activities`` with parsed titles."""
    return f"""(SELECT *, 60 / nullif(average_speed, 0) AS average_pace,
        moving_time / 60 AS moving_time_minute, moving_time / 3600 AS moving_time_hour
    FROM {activities} LEFT JOIN {zone_profiles(laps)} ON id = activity)"""


def resolve_plan_ids_by_name(new_activities: str, history: str) -> str:
    """Return SQL that resolves one plan id per athlete and plan name. Requires parsed titles."""
    return f"""(SELECT athlete, prepa_name,
        coalesce(stored_id, coalesce(highest_id, 0) + row_number() OVER (
            PARTITION BY athlete, stored_id IS NULL
            ORDER BY first_start NULLS LAST, prepa_name NULLS LAST)) AS prepa_id,
        stored_id IS NOT NULL AS known, sessions
    FROM (SELECT n.*, max(h.prepa_id) AS highest_id,
              max(h.prepa_id) FILTER (h.prepa_name IS NOT DISTINCT FROM n.prepa_name) AS stored_id
          FROM (SELECT athlete, prepa_name, min(start_date_local) AS first_start,
                    count(*) AS sessions FROM {new_activities} GROUP BY ALL) n
          LEFT JOIN {history} h USING (athlete) GROUP BY ALL))"""


def with_plan_ids(new_activities: str, history: str) -> str:
    """Return SQL that adds plan ids to ``new_activities``. Requires parsed titles."""
    return f"""(SELECT a.*, p.prepa_id FROM {new_activities} a JOIN {resolve_plan_ids_by_name(new_activities, history)} p
        ON a.athlete = p.athlete AND a.prepa_name IS NOT DISTINCT FROM p.prepa_name)"""


def records(responses: str) -> str:
    """Return SQL that explodes valid responses into rows of ``record``, ``position`` and ``id``."""
    return f"""(SELECT *, (record ->> 'id')::BIGINT AS id
    FROM (SELECT * EXCLUDE (body, items), unnest(items) AS record,
              unnest(range(len(items)))::INT AS position
          FROM (SELECT *, CASE WHEN {IS_VALID_RESPONSE} THEN json_extract(body, '$[*]') END AS items
                FROM {responses})))"""


def extract_record_fields(schema) -> str:
    """Return SQL that extracts and casts the fields of ``schema`` from a JSON ``record``."""
    return ", ".join(
        f"(record ->> '$.{field.name}{'.id' if field.name in ('activity', 'athlete') else ''}')"
        f'::{field.dataType.simpleString()} AS "{field.name}"'
        for field in schema
    )


STORED_ACTIVITIES = with_title_fields("stored_activities")
EMPTY_HISTORY = f"(SELECT * FROM {STORED_ACTIVITIES} WHERE false)"
DEDUPLICATED_ACTIVITIES = """(SELECT * FROM activity_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival) = 1)"""
DEDUPLICATED_LAPS = """(SELECT * FROM lap_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival) = 1)"""
UNSYNCED_ACTIVITIES = f"(SELECT * FROM {DEDUPLICATED_ACTIVITIES} WHERE id NOT IN (SELECT id FROM sync_ledger))"
FETCHED_ACTIVITIES = with_title_fields(convert_units(DEDUPLICATED_ACTIVITIES))
NEW_ACTIVITIES = with_title_fields(
    convert_units(
        f"(SELECT * FROM {UNSYNCED_ACTIVITIES} WHERE id NOT IN (SELECT id FROM stored_activities))"
    )
)
NEW_LAPS = f"""(SELECT * FROM {DEDUPLICATED_LAPS}
    WHERE activity IN (SELECT id FROM {UNSYNCED_ACTIVITIES}) AND id NOT IN (SELECT id FROM stored_laps))"""
