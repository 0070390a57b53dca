"""Test tables sampled from small value pools to force key collisions and edge cases.

All data is synthetic, including the malformed messages and files.
"""

import base64
import json
import math
import random
from datetime import datetime, timedelta, timezone

from spokeflow import schemas
from spokeflow.catalog import STORED_FEATURES
from spokeflow.sources.tables import table_path
from tests.builders import (
    at,
    body,
    make_event,
    feature,
    make_message,
    make_station,
    write_parquet_file,
)

STATIONS = [
    "dk-hub",
    "dk-hub",
    "dk-hub",
    "a",
    "b",
    "A",
    "a ",
    "",
    "ünï",
    "\U0001f6b2",
    "～",
    None,
]
KINDS = (
    ["pickup"] * 4
    + ["dropoff"] * 4
    + ["Pickup", "", 'fault, "x"\r\ny', " ", "#\\", None]
)
DOUBLE_VALUES = [0.0, 1.0, 2.0, 2.0, -3.5, math.nan, math.inf, None]
TIME_OFFSETS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 420_000_000)
]
BASE_TIMESTAMPS = [
    at("18:00"),
    at("16:00"),
    at("13:00"),
    at("00:00"),
    at("18:00", 22),
    at("00:00", 11),
]

MESSAGE_BODIES = [
    *(body(ts_iso=f'"2025-09-24 {hour}:59:59.999999-07:00"') for hour in (10, 16, 23)),
    *(
        body(delta=delta, kind='"dropoff"')
        for delta in ('"+3"', "-1.9", "true", '"1.9"', "[1]")
    ),
    *(
        body(**{field: None})
        for field in ("event_id", "station_id", "ts_iso", "event_date")
    ),
    body(station_id='"12"', city_id="12"),
    body(station_id="12"),
    body(city_id='"c\\u00e9"', event_date='"2024-02-29"'),
    body(event_date='"2025-02-29"'),
    body() + b" trailing",
    body()[:-5],
    b"\xff\xfe{}",
    b"",
    b"[]",
]

FILE_CONTENTS = {
    "raw": [
        b"\r\n".join(MESSAGE_BODIES[:-3]).decode(),
        body().decode() + "\n\n" + body().decode(),
        "",
    ],
    "handoff": [
        'id,label,created_at\r\n1,"a\r\nb",x\r\n\r\n+2,"c,""d""",\r\n3,,\r\n4,a\r\n5,a,b,\r\n',
        'id,"la,bel", created_at\n\n 6,a,b\n7, NA ,\\\n7, NA ,\\\n#8,a,b\n99999999999999999999,a,b',
        "id,label,created_at",
        "\n\n",
        "",
    ],
    "notes": ["", " two\r\nlines \n", "﻿ünï", "plain"],
    "rosters": [
        '{"number": 2, "people": [null, {"name": "N", "craft": "C"}, {"name": 1, "craft": "C"}]}',
        '{"number": "2", "people": [{"name": "%s", "craft": ""}, {"name": "%s", "craft": ""}]}',
        '{"number": 2.5, "people": [[], {"Name": "N", "craft": "C"}, {"name": "1", "craft": "2"}]}',
        '{"people": {"name": "N", "craft": "C"}}',
        '{"people": [{"name": "N", "craft": "C"}]} {}',
    ],
    "facts": [
        '{"fact": ""}',
        '{"fact": "7"}',
        '{"fact": 7}',
        '{"Fact": "x"}',
        '{"fact":"x"}]',
        "",
    ],
    "models": [
        json.dumps(
            {"env": "dev", "trained_at": "2025-09-24T01:02:03.5+05:30"}, indent=2
        ),
        '{"env": 1, "description": "d", "trained_at": "2025-09-24T01:02:03", "validation_date": 5}',
        '{"validation_date": "2025-09-23", "nested": {"env": "x"}}',
        '[{"env": "dev"}]',
        "",
    ],
    "status": [
        'a,active\r\n\r\n"x,active",1\n,active,,\na,active\nactive\na, active\nb,active',
        "",
    ],
}
FILE_NAMES = [
    "plain.txt",
    "dt=1/a b+c%20.txt",
    "_hidden/.dot",
    "ünï:*?[x].gz",
    "../up",
    "a//b",
]


def write_edge_case_tables(data_dir: str, seed: int = 1) -> None:
    """Generate all edge-case tables and write them to ``data_dir`` as Parquet."""
    rng = random.Random(seed)
    messages = [
        make_message(message_id, rng.choice(MESSAGE_BODIES), _random_timestamp(rng))
        for message_id in range(150)
    ]
    envelopes = [
        {**row, "data": _random_base64_payload(rng, row["body"])} for row in messages
    ]
    tables = {
        "raw_events": _with_duplicates([_random_event(rng) for _ in range(1500)]),
        "sensor_messages": _with_duplicates(messages),
        "push_envelopes": _with_duplicates(envelopes),
        "stations": [
            make_station("dk-hub"),
            make_station("a"),
            make_station("idle"),
            make_station("b", "c2", None),
            make_station("", "c2", "North/East"),
            make_station("ünï", "", "007"),
        ],
        "station_features": _with_duplicates([_feature(rng) for _ in range(2500)]),
        "staged_features": _with_duplicates(
            [_feature(rng) for _ in range(900)], every=60
        ),
        "station_predictions": _with_duplicates(
            [_random_prediction(rng) for _ in range(150)]
        ),
        "training_rows": [
            _random_training_row(rng, row_id) for row_id in range(-50, 450)
        ],
        "scoring_rows": [_random_training_row(rng, row_id) for row_id in range(60)],
        "class_samples": [_random_sample(rng, sample_id) for sample_id in range(200)],
        "model_runs": [_model(rng, model_id) for model_id in range(30)],
        "bucket_objects": list(_generate_bucket_objects(rng)),
    }
    for table_name, rows in tables.items():
        write_parquet_file(
            table_path(data_dir, table_name), rows, schemas.TABLES[table_name]
        )


def _with_duplicates(rows, every=10):
    return rows + rows[::every]


def _random_timestamp(rng):
    return (
        rng.choice(BASE_TIMESTAMPS)
        + timedelta(minutes=30 * rng.randint(-2, 2))
        + rng.choice(TIME_OFFSETS)
    )


def _random_event(rng):
    ts = _random_timestamp(rng)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 45, 0, 500, tzinfo=timezone.utc)
    return make_event(
        rng.choice(STATIONS),
        rng.choice([ts] * 20 + [None, pre_epoch_ts]),
        rng.choice(KINDS),
        rng.choice([1, 1, 5, 0, -2, None]),
        event_id=rng.choice([str(rng.randrange(900))] * 9 + [None]),
        city_id=rng.choice(["1.5", "-2e3", "", None]),
        event_date=rng.choice([ts.date()] * 8 + [None, at("00:00", 2).date()]),
        ingested_at=ts
        + timedelta(minutes=rng.choice([0, 0, 5, 120, 150, 180, 4000, -1800])),
    )


def _feature(rng):
    feature_spec = rng.choice([*STORED_FEATURES, *STORED_FEATURES[:2] * 3])
    return feature(
        rng.choice(STATIONS),
        rng.choice(DOUBLE_VALUES),
        rng.choice([_random_timestamp(rng)] * 20 + [None]),
        rng.choice([feature_spec.name] * 20 + ["other", None]),
        rng.choice([feature_spec.window_len] * 20 + ["120m", None]),
        city_id=rng.choice(["c9", None]),
        event_date=rng.choice([at("00:00").date(), None]),
        batch_id=rng.randrange(-5, 250),
    )


def _random_base64_payload(rng, payload):
    encoded = base64.b64encode(payload).decode()
    return rng.choice(
        [encoded] * 8 + [encoded.rstrip("="), encoded + "\n", " " + encoded[1:], None]
    )


def _random_prediction(rng):
    tz = timezone(timedelta(minutes=rng.choice([0, 330])))
    iso_timestamp = (
        (rng.choice(BASE_TIMESTAMPS[:4]) + rng.choice(TIME_OFFSETS))
        .astimezone(tz)
        .isoformat()
    )
    invalid_timestamps = [
        "",
        "2025-09-31T00:00:00Z",
        "2025-09-24T12:00:00",
        "2025-09-24T12:00:00Z\n",
    ]
    return {
        "station_id": rng.choice(STATIONS[:-1]),
        "net_change": rng.randint(-3, 3),
        "prediction_time": rng.choice(
            [iso_timestamp] * 12 + ["2025-09-24T12:00:00Z", *invalid_timestamps]
        ),
    }


def _random_training_row(rng, row_id):
    city = rng.choice(["c1"] * 6 + ["flat", "collinear", "constant target", "", None])
    a = rng.gauss(1000, 1)
    c = 3 if city == "flat" else rng.randrange(6)
    b = 2 * a + c if city == "collinear" else rng.uniform(-1, 1)
    target = (
        0.1 if city == "constant target" else 3 * a - 2 * b + c / 2 + rng.gauss(0, 1)
    )
    row = {"feature_a": a, "feature_b": b, "feature_c": c, "target": target}
    if rng.random() < 0.1:
        row[rng.choice(["feature_a", "target"])] = rng.choice(
            [None, math.nan, -math.inf]
        )
    observed_at = rng.choice([_random_timestamp(rng)] * 20 + [None])
    return {**row, "row_id": row_id, "city_id": city, "observed_at": observed_at}


def _random_sample(rng, sample_id):
    return {
        "sample_id": sample_id,
        "label": rng.choice([0, 1, 1, 7, None]),
        "logged_class": rng.choice([0, 1, -4, None]),
        "logged_score": rng.choice([*DOUBLE_VALUES, -0.0, rng.random()]),
    }


def _model(rng, model_id):
    valid_coef = [rng.choice([3.0, 2.9]), -2.0, 0.5]
    env = rng.choice(["prod", "Prod", "dev", "local", "idle"])
    invalid_coefs = [
        None,
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        valid_coef + valid_coef,
        [],
    ]
    return {
        "model_id": model_id,
        "run_id": model_id // 3,
        "env": env,
        "label": f"model{model_id % 3}",
        "version": "1.0",
        "trained_at": at("01:00"),
        "published_at": (
            None if env == "idle" else rng.choice([at("02:00"), at("03:00")])
        ),
        "r2": rng.random(),
        "coef": (
            valid_coef
            if env == "prod"
            else rng.choice([valid_coef] * 5 + invalid_coefs)
        ),
        "intercept": 0.0,
    }


def _generate_bucket_objects(rng):
    cutoff = at("19:57:57", 20)
    for folder, contents in FILE_CONTENTS.items():
        for i, content in enumerate(contents * 3):
            yield {
                "object_name": f"{folder}/{i}/{FILE_NAMES[i % len(FILE_NAMES)]}",
                "folder": folder,
                "created_at": _random_timestamp(rng),
                "updated_at": rng.choice(
                    [cutoff + rng.choice(TIME_OFFSETS), _random_timestamp(rng)]
                ),
                "content": content,
            }
