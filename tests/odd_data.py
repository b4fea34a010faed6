"""A small, fully synthetic test dataset covering the edge cases that the schemas allow."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from lapwise import schemas
from lapwise.queries.dashboard import PLANS
from lapwise.sources.dataset import TABLES, table_path
from tests.support import make_arrow_table

ATHLETES = [7, 7, 7, 8, 9, -1, 2**62]
STARTS = [
    *(
        f"2024-03-10T02:3{minute}:{second}Z"
        for minute in range(4)
        for second in ("00", "30")
    ),
    "2024-03-10T02:30:00",
    "2024-01-10T00:00:00Z",
    "2024-01-09T23:59:59Z",
    "2024-12-18T23:59:59Z",
    "2024-12-19T00:00:00",
    "1969-12-31T23:59:40Z",
    "2024-02-30T08:00:00Z",
    "2024-05-05T24:30:00Z",
    "2024-05-05 08:00:00",
    "2024-05-05T08:00:00+02:00",
    "2024-05-05T08:00:00Z\n",
    "2024-05-05",
    "",
    None,
]
WEEKS = [
    "S1/8",
    "S1/8",
    "S2/8",
    "S3/8",
    "xS05/8 S6/8",
    "s2/8",
    "S99999999999/8",
    "S٣/8",
    "",
]
SESSIONS = ["1/3", "1/3", "2/3", "3/3", "5/4", "1/99999999999", "2-3", ""]
PLAN_NAMES = [
    *PLANS[:2],
    PLANS[0].upper(),
    "Pre\u0301pa",
    "Prépa ",
    "\uffee",
    "😀",
    "None",
    "",
]
SESSION_TYPES = [
    "Footing",
    "FOOTING",
    "Vite vite lent",
    "Côtes 5x400",
    "Co\u0302tes",
    "D+",
    "a_b ÉTÉ",
    "",
]
FREE_TEXT = [
    None,
    "",
    ' Soir, "vent"\r\nfort \\ ',
    "S2/8",
    "S2/8-1/3-Plan",
    " - ",
    " - - - - ",
]
BAD_BODIES = [
    None,
    "",
    "null",
    "<html>",
    '{"id": 3}',
    '[{"id": 3}, {"id',
    '[{"id": 3}] tail',
]


def write_dataset(folder, tables) -> str:
    """Write the tables as a Parquet dataset. Omitted tables are written with no rows."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_row(schema) -> dict:
        generators = {
            schemas.DOUBLE: lambda: choice(
                [0.0, 150.0, *(round(rng.uniform(1, 200), 3),) * 4]
            ),
            schemas.INT: lambda: rng.randrange(7),
            schemas.LONG: lambda: rng.randrange(5000),
            schemas.BOOLEAN: lambda: choice([True, False]),
            schemas.STRING: lambda: choice(["Run", "", " x "]),
        }
        row = {
            f.name: generators[f.dataType]() if rng.random() > 0.2 else None
            for f in schema
        }
        return row | {"athlete": choice(ATHLETES), "start_date_local": choice(STARTS)}

    def make_activity(activity_id: int | None) -> dict:
        parts = [
            choice(WEEKS),
            choice(SESSIONS),
            choice(PLAN_NAMES),
            choice(SESSION_TYPES),
            "piste",
            "",
        ]
        title = " - ".join(parts[: choice([2, 3, 4, 4, 4, 4, 4, 6])])
        name = title if rng.random() > 0.15 else choice(FREE_TEXT)
        return make_row(schemas.ACTIVITY_FIELDS) | {"id": activity_id, "name": name}

    def make_lap(lap_id: int | None, activity_id: int) -> dict:
        return make_row(schemas.LAP_FIELDS) | {"id": lap_id, "activity": activity_id}

    def make_timestamp(offset_hours: int) -> datetime:
        return datetime(2025, 3, 8, 22, 0, 0, 123456, UTC) + timedelta(
            hours=offset_hours
        )

    def add_feed_metadata(rows: list[dict]) -> list[dict]:
        arrivals = rng.sample(range(-50, 5 * len(rows)), len(rows))
        metadata_rows = [
            {"arrival": n, "fetched_at": make_timestamp(n // 9)} for n in arrivals
        ]
        return [row | metadata for row, metadata in zip(rows, metadata_rows)]

    def make_response(rows: list[dict]) -> dict:
        records = [
            {
                k: {"id": v} if k in ("athlete", "activity") else v
                for k, v in row.items()
            }
            for row in rows
        ]
        records = [
            {k: v for k, v in row.items() if rng.random() > 0.1} for row in records
        ]
        valid_body = json.dumps(
            records, indent=choice([None, 2]), ensure_ascii=choice([True, False])
        )
        return {
            "fetched_at": make_timestamp(rng.randrange(99)),
            "status": choice([200] * 8 + [429, None]),
            "body": f" {valid_body}\n" if rng.random() > 0.2 else choice(BAD_BODIES),
        }

    def make_activity_page(page_id: int) -> dict:
        route = {"summary_polyline": choice(["a\\b", ""])}
        location = {"map": route, "start_latlng": choice([[], [4.5, 2]])}
        activity_ids = [
            choice([None, *range(190, 250)]) for _ in range(choice([0, 3, 9]))
        ]
        metadata = {
            "run_id": choice([1, 2, 3]),
            "athlete": choice([7, 8]),
            "page_no": rng.randrange(5),
        }
        return {
            "page_id": page_id,
            **metadata,
            **make_response([make_activity(n) | location for n in activity_ids]),
        }

    def make_lap_payload(payload_id: int) -> dict:
        requested_id = rng.randrange(190, 260)
        lap_ids = [None, *range(590, 620)]
        laps = [
            make_lap(choice(lap_ids), choice([requested_id, 3]))
            for _ in range(choice([0, 2, 7]))
        ]
        return {
            "payload_id": payload_id,
            "activity_id": requested_id,
            **make_response(laps),
        }

    def make_listing_entry(activity_id: int) -> dict:
        nearby_start = (
            f"2024-03-10 02:{rng.randrange(28, 36)}:{choice(['00', '15', '30', '31'])}"
        )
        edge_case_starts = [
            "1970-01-01 00:00:10",
            "2025-06-30 23:59:59",
            "2025-07-01 00:00:00",
            "soon",
            None,
        ]
        return {
            "activity_id": activity_id,
            "athlete": choice(ATHLETES),
            "start_time_local": choice(
                [nearby_start, nearby_start, choice(edge_case_starts)]
            ),
            "activity_type": choice(["running"] * 4 + ["Running", None]),
            "export_csv": choice(["lap,note\n1,été\n", "", None]),
        }

    listing = [make_listing_entry(activity_id) for activity_id in range(60)]
    return {
        "stored_activities": [
            make_activity(n) | {"prepa_id": choice([None, -4, 1, 1, 2, 5])}
            for n in range(200)
        ],
        "stored_laps": [
            make_lap(n, choice([3, rng.randrange(-5, 220)])) for n in range(600)
        ],
        "sync_ledger": [{"id": rng.randrange(210)} for _ in range(350)],
        "activity_feed": add_feed_metadata(
            [
                make_activity(choice([250, *rng.sample(range(150, 350), 2)]))
                for _ in range(400)
            ]
        ),
        "lap_feed": add_feed_metadata(
            [
                make_lap(rng.randrange(500, 1100), rng.randrange(140, 360))
                for _ in range(900)
            ]
        ),
        "activity_pages": [make_activity_page(n) for n in rng.sample(range(500), 50)],
        "lap_payloads": [make_lap_payload(n) for n in rng.sample(range(500), 90)],
        "device_listing": listing + listing[:9],
        "device_files": device_files(listing),
        "csv_archive": CSV_ARCHIVE,
        "activity_fixes": [
            {
                "fix_id": n,
                "activity_id": rng.randrange(160, 210),
                "fix_kind": choice(
                    ["delete", "set_plan", "set_plan", "set_plan", "DELETE"]
                ),
                "prepa_id": choice([None, 1, 9]),
            }
            for n in rng.sample(range(900), 80)
        ],
        "plan_aliases": [
            {"prepa_name": name, "prepa_id": plan_id}
            for name, plan_id in [
                (PLANS[0], 1),
                (PLANS[1], 1),
                ("", 2),
                ("Semi - Ville", 3),
            ]
        ],
    }


def device_files(listing: list[dict]) -> list[dict]:
    contents = [
        "lap,duration,distance_km\n1,5:01,1.00\n2,4:53,--\n",
        '\ufeffnote,lap,avg_hr\r\n"feu, ""rouge""\r\nlacet",1,150\r\n\r\n  spaced ,2.0,NaN\r\n\r\n',
        '\n"lap","note",temp_c,LAP,date\n3,5" stride,21,x,y\nx,\\o/,,,\n4.5\n,,,,,too many',
        "power_w,max_hr,ascent_m,cadence\n1e2,1d,-.5,0x10\n",
        "lap,duration\n",
        "",
    ]
    names = [
        f"{entry['activity_id']}_{entry['start_time_local']}.csv"
        for entry in listing[:24]
    ]
    suffixes = (".CSV", ".csv.tmp", " (1).csv", "_bis.csv")
    names += [f"90_2024-03-10 02:30:00{suffix}" for suffix in suffixes]
    names += ["_2024-03-10 02:30:00.csv", ".csv", "a/b.csv", "été+%41 [1]*?.csv"]
    names += ["😀.csv", "\uffee.csv"]
    return [
        {"file_name": name, "athlete": 7, "content": contents[n % (6 if n < 24 else 4)]}
        for n, name in enumerate(names)
    ]


CSV_ARCHIVE = [
    {"file_path": path, "athlete": athlete, "kind": kind, "content": content}
    for path, athlete, kind, content in [
        (
            "7/activities.csv",
            7,
            "activities",
            ",name,id,Numéro de semaine,distance,has_heartrate,total_weekly_volume,"
            "total_weekly_volume\r\n"
            '0," Soir, ""vent""\nfort\\",9007199254740993.0,2.0,"10,5",True,1,2\r\n'
            "1,None,2,3000000000,7.25,yes,1,2\r\n"
            "2,again,2.0,1,1,False,1,2\r\n"
            "3,no id,,1,1,False,1,2\r\n"
            "4,half an id,2.5,1,1,False,1,2\r\n",
        ),
        (
            "10/activities.csv",
            10,
            "activities",
            "prepa_name,id,Seance/semaine\nPrépa,2,4\nx,5,\n",
        ),
        ("8/activities.csv", 8, "activities", "id,name\n"),
        (
            "7/laps.csv",
            7,
            "laps",
            "pace_zone,x,id,activity\n2.0,x,1,2\n3,x,1,2\n,x,à revoir,2\n",
        ),
        ("8/laps.csv", 8, "laps", ""),
        (
            "7/ledger.csv",
            7,
            "ledger",
            f",id\r\n0,2\r\n1,2.0\r\n2,None\r\n3,{2**63}\r\n",
        ),
        ("7/old/ledger.csv", 7, "ledger", "id\n2\n\n-3\n"),
        ("8/ledger.csv", 8, "ledger", "ID\n4\n"),
    ]
]
