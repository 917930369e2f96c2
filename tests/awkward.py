"""Generate small landing tables dense in edge cases: ties, nulls, duplicates and boundary values.

All people, phone numbers and malformed lines are synthetic test data.
"""

import json
import math
import random

from stridelake.functions.instants import DAY, HOUR, MINUTE
from stridelake.schemas import FEEDS
from stridelake.sources.landing import CUTOFF

EMAILS = [f"p{index}@example.test" for index in range(28)]
EDGE_CASE_EMAILS = [
    "",
    " ",
    " p1@example.test",
    "P2@EXAMPLE.TEST",
    "\u00e9@example.test",
    "e\u0301@example.test",
]
EDGE_CASE_EMAILS += [
    "\u00c9@example.test",
    "\U0001f600@example.test",
    "\uffff@example.test",
    "\tp3@example.test",
    None,
]
SERIALS = [f"s{index}" for index in range(14)] + ["", "S1", None]
PHONES = [
    None,
    "",
    "n/a",
    "000-000",
    *(
        template.format(n)
        for n in range(60)
        for template in ("555-01{:02}", "(555) 01{:02}")
    ),
]

SESSION_STARTS = [
    -2_000,
    CUTOFF - 3 * DAY - 1_000,
    CUTOFF - HOUR - 61_000,
    CUTOFF - 900,
    CUTOFF + 8 * DAY - MINUTE,
]
READING_INTERVALS = [
    0,
    1,
    100,
    200,
    200,
    200,
    200,
    200,
    201,
    1_000,
    5_000,
    5_001,
    MINUTE,
    MINUTE + 1,
]
ARRIVAL_DELAYS = [-2 * DAY, 0, 0, MINUTE, DAY, DAY + 1, 9 * DAY]
DISTANCES = [None, -1, 0, 100, 100, 249, 250, 350, 351, 450, 450, 4000, 4001, 8190]
EDGE_CASE_AXIS_VALUES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 78.453]

EDGE_CASE_LINES = [
    "",
    " \t\r",
    "{}",
    " { } ",
    "null",
    "17",
    '"text"',
    "[]",
    '[{"x":1}]',
    "{",
    "}",
    "not json",
    "\u00a0",
    '{"x":1}{"x":2}',
    ' {"a":"}{"} \t{"b":{"c":[{},{}]},"d":"\\"}{"}{}\r',
    '{"x":1},{"x":2}',
    '{"x":1}{"x":',
    '{"x":1}{"x":2} 3',
    '{"a":[{}{}]}',
    '{"x":1} junk',
    '{"x":1}]}',
    '{"x":1},{"end":0}]}',
    '{"x":1,}',
    "{'x':1}",
    '{"x":NaN}',
    '{"x":Infinity}',
    '{"x":01}',
    '{"x":1.}',
    '{"x":+1}',
    '{"other":"tab\there"}',
    '{"other":"\\q"}',
    '{"x":1e999,"y":-0.0,"z":12345678901234567890123}',
    '{"x":-1e999,"y":-0.0,"z":1E+2,"nested":{"x":"no"}}',
    '{"x":"1","y":true,"z":[1],"user":7,"email":{},"serialNumber":false}',
    '{"x":"NaN"}',
    '{"timestamp":"12","registrationDate":"12","distanceFromObject":"12"}',
    '{"timestamp":12.0,"registrationDate":12.0,"distanceFromObject":12.0}',
    '{"timestamp":1e3,"registrationDate":1e3,"distanceFromObject":1e3}',
    '{"timestamp":9223372036854775807,"lastUpdateDate":-9223372036854775808,"distanceFromObject":-2147483648}',
    '{"timestamp":9223372036854775808,"lastUpdateDate":-9223372036854775809,"distanceFromObject":2147483648}',
    '{"timestamp":"bad","TIMESTAMP":5,"email":1,"EMAIL":"last","distanceFromObject":1.5,"distancefromobject":-0}',
    '{"timestamp":5,"timeStamp":"bad","email":"first","Email":1,"serialNumber":"a","serialNumber":2}',
    '{"user":"gone","USER":null,"email":"gone","email":null,"serialnumber":"gone","serialNumber":null}',
    '{"user":"null","email":"","serialNumber":"s"}',
    '{"x":1null,"lastUpdateDate":1null,"distanceFromObject":1null}',
    '{"\\u0075ser":"\\"q\\" \\u00e9\\ud83d\\ude00\\n","\\u0065mail":"\\\\","serial\\u004eumber":" \\/ "}',
    '{"u\u017fer":1,"\u00c9":1,"\u00e9":"x","":null,"end":0,"a,b":true}',
    '{ "user" : "spaced" ,\n "phone" : "1" , "sensorReadingTime" : 3 }',
]


def _generate_customer(rng, email):
    timestamps = [
        None,
        -1,
        0,
        CUTOFF - 40 * DAY,
        CUTOFF - HOUR,
        CUTOFF - 700,
        CUTOFF,
        CUTOFF + 9 * DAY,
    ]
    return {
        "customername": rng.choice(
            [None, "", "Ada {x}", 'Bo "B"', "\u00d8", "\U0001f600", "\uffff"]
        ),
        "email": email,
        "phone": rng.choice(PHONES if rng.random() < 0.6 else PHONES[:4]),
        "birthday": rng.choice([None, "", "1990-02-30"]),
        "serialnumber": (
            rng.choice(SERIALS) if rng.random() < 0.25 else _default_serial(email)
        ),
        "registrationdate": rng.choice(
            [None, -1, CUTOFF - 14 * DAY - 1, CUTOFF - 14 * DAY, CUTOFF - 14 * DAY]
        ),
        "lastupdatedate": rng.choice(timestamps),
        "sharewithresearchasofdate": rng.choice([None, None, None, *timestamps]),
        "sharewithpublicasofdate": rng.choice([None, None, 1, 2]),
        "sharewithfriendsasofdate": rng.choice([None, None, 0]),
        "landedat": CUTOFF + rng.choice([-5 * DAY, -1, 0, 3 * DAY, 12 * DAY]),
    }


def _default_serial(email):
    return SERIALS[(EMAILS + EDGE_CASE_EMAILS).index(email) % 16]


def _customers(rng, emails):
    records = [
        _generate_customer(rng, email)
        for email in emails
        for _ in range(rng.choice([1, 1, 2, 3, 6]) if email else 6)
    ]
    return records + rng.sample(records, 8)


def _generate_arrival_time(rng, event_time):
    base_time = event_time if event_time > DAY else CUTOFF
    return (
        base_time + rng.choice(ARRIVAL_DELAYS)
        if rng.random() < 0.5
        else (base_time // HOUR + rng.choice([1, 2, 200])) * HOUR
    )


def _generate_readings(rng):
    def randomly_nullify(value):
        return None if rng.random() < 0.03 else value

    motion, trainer, labels = [], [], []
    for user in EMAILS[:24] + EDGE_CASE_EMAILS + [EMAILS[0]] * 12:
        serial = rng.choice(
            [_default_serial(user)] * 5 + ["stray", "other stray", " s2", "S3"]
        )
        for event_time in rng.sample(SESSION_STARTS, 2):
            clock_skew = rng.choice([0, 0, 0, 0, -100, 101, 1_000])
            is_sensor_stuck = rng.random() < 0.3
            for _ in range(rng.randint(1, 30)):
                event_time += (
                    200
                    if is_sensor_stuck and rng.random() < 0.8
                    else rng.choice(READING_INTERVALS)
                )
                axes = [
                    (
                        rng.choice(EDGE_CASE_AXIS_VALUES)
                        if rng.random() < 0.04
                        else round(rng.gauss(5, 2), 1)
                    )
                    for _ in "xyz"
                ]
                motion.append(
                    (
                        user,
                        randomly_nullify(event_time),
                        *axes,
                        _generate_arrival_time(rng, event_time),
                    )
                )
                distance = 300 if is_sensor_stuck else rng.choice(DISTANCES)
                reading = (
                    randomly_nullify(event_time + clock_skew),
                    randomly_nullify(serial),
                    distance,
                )
                trainer.append((*reading, _generate_arrival_time(rng, event_time)))
                if user is not None and rng.random() < 0.6:
                    labels.append((user, event_time, rng.choice([0, 0, 1, 1, 2, None])))
    motion += rng.sample(motion, 40) + [
        ("unknown@example.test", CUTOFF, 1.0, 1.0, 1.0, CUTOFF)
    ]
    motion += [
        ("P1@example.test ", CUTOFF, 1.0, 1.0, 1.0, CUTOFF),
        (EMAILS[24], None, None, None, None, CUTOFF),
    ]
    trainer += rng.sample(trainer, 40) + [
        (None, "timeless stray", 1, CUTOFF),
        (77, "lonely stray", 1, CUTOFF),
    ]
    return motion, trainer, labels


def _generate_json_line(rng, feed, row):
    values = list(row.values()) if isinstance(row, dict) else row
    members = [
        (rng.choice([key, key, key, key.lower(), key.upper()]), value)
        for key, value in zip(feed.keys, values)
    ]
    members += rng.choice(
        [
            [],
            [],
            [],
            [("battery", 1)],
            [("battery", 0.5)],
            [("debug", {"a": [1]})],
            [("debug", [])],
        ]
    )
    rng.shuffle(members)
    return json.dumps(
        dict(members),
        ensure_ascii=rng.random() < 0.5,
        separators=rng.choice([(",", ":"), None]),
    )


def _generate_raw_lines(rng, tables):
    lines_by_file = {}
    for name, feed in FEEDS.items():
        lines = [_generate_json_line(rng, feed, row) for row in tables[feed.table]]
        sample = lines[:3]
        file_contents = [
            lines[::2],
            lines[1::2] + EDGE_CASE_LINES,
            sample,
            sample,
            sample,
            sample[::-1],
            sample + [""],
            ["", "x"],
        ]
        file_contents.append(['{"ts":1}', '{"ts":null,"X":2}'])
        lines_by_file |= {
            (name, f"{name}/{index}.json"): content
            for index, content in enumerate(file_contents)
        }
    lines_by_file["weather", "weather/0.json"] = EDGE_CASE_LINES
    lines_by_file["weather", "weather/1.json"] = ["", "x"]
    lines_by_file["silent", "silent/0.json"] = ["", " "]

    rows = []
    for (feed, path), content in lines_by_file.items():
        line_number_step = rng.choice([1, 1, 50_000])
        for index, line in enumerate(content):
            rows.append(
                (
                    path,
                    1 + index * line_number_step,
                    feed,
                    line,
                    CUTOFF + rng.choice([0, 0, DAY, 2 * DAY]),
                )
            )
    return rows


def generate_edge_case_tables(seed=7):
    """Return generated rows for every landing table, keyed by table name."""
    rng = random.Random(seed)
    customers = _customers(rng, EMAILS[:26] + EDGE_CASE_EMAILS)
    unchanged_customers = [row for row in customers if row["email"] in EMAILS[:10]]
    export = [
        row | {"landedat": CUTOFF + 20 * DAY}
        for row in unchanged_customers
        + _customers(rng, EMAILS[15:] + EDGE_CASE_EMAILS[3:])
    ]
    motion, trainer, labels = _generate_readings(rng)
    tables = {
        "customer_landing": customers,
        "customer_refresh": export,
        "accelerometer_landing": motion,
        "step_trainer_landing": trainer,
        "step_labels": labels,
    }
    tables["landing_lines"] = _generate_raw_lines(rng, tables)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
