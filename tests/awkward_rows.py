"""Edge-case rows for the input tables. All data is synthetic, including the malformed text."""

import json
from datetime import timedelta

from tests.support import (
    parse_timestamp,
    make_api_call,
    make_weather_json,
    make_log_event,
    make_receipt_line,
    make_weather_payload,
    make_product,
    make_api_response,
    make_store,
)

LARGEST_INT = 2**31 - 1
LARGEST_PRICE = "99999999.99"
EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    '"',
    '""',
    "a,b",
    'say "hi"',
    "two\nlines",
    "a\r\nb",
    "#1",
    "\\",
    "\\N",
    "null",
    "🌧",
    "～",
]

STORES = [
    make_store(
        901,
        store_name=' "Corner", shop ',
        store_type="discount",
        opening_date="2026-04-18",
    ),
    make_store(902, store_name="Twin"),
    make_store(903, store_name="Twin", opening_date="2026-05-01"),
    make_store(904, store_name="", city_name="Zeroville", city_id=2),
    make_store(905, is_active=None),
    make_store(906, store_name="Never sold"),
]
PRODUCTS = [
    make_product(1, "🌧"),
    make_product(2, "～"),
    make_product(3, "", is_active=False),
]
ALIASES = [("Нортхэм", "Northam"), ("Northam Hill", "Нортхэм")]

LINES = [
    {"imported_at": "2026-04-20 23:00"},
    *(
        make_receipt_line(store_id=901, **{name: None})
        for name in ("transaction_id", "product_id", "quantity", "transaction_date")
    ),
    *(
        make_receipt_line(store_id=901, transaction_id=text, product_id=3)
        for text in [*EDGE_CASE_STRINGS, "🌧" * 50, "🌧" * 51]
    ),
    *(
        make_receipt_line(
            store_id=902,
            transaction_id=txn_id,
            quantity=LARGEST_INT,
            unit_price=LARGEST_PRICE,
        )
        for txn_id in "AB"
    ),
    make_receipt_line(
        store_id=902,
        transaction_id="C",
        quantity=-LARGEST_INT - 1,
        unit_price="-" + LARGEST_PRICE,
    ),
    *(make_receipt_line(store_id=903, product_id=product_id) for product_id in (1, 2)),
    make_receipt_line(
        store_id=903,
        product_id=77,
        unit_price=None,
        transaction_date="2026-04-19 23:59:59.999999",
    ),
    make_receipt_line(
        store_id=903, transaction_id="january", transaction_date="2026-01-05 12:00"
    ),
    *(
        make_receipt_line(
            store_id=904,
            unit_price=0,
            transaction_id=f"Z{n}",
            transaction_date=f"2026-04-{n:02} 10:00",
        )
        for n in range(1, 21)
    ),
    make_receipt_line(store_id=905),
    *(
        make_receipt_line(store_id=901, transaction_id=t, transaction_date=t)
        for t in ("0001-01-01 00:00", "9999-12-31 23:59:59")
    ),
    make_receipt_line(
        store_id=901, transaction_id="epoch", transaction_date="1969-12-31 23:59:59.5"
    ),
    make_receipt_line(store_id=None, transaction_date="2026-04-02 10:00"),
    make_receipt_line(
        store_id=901,
        transaction_id="moved",
        transaction_date="1999-12-31 10:00",
        imported_at="2026-01-01 00:00",
    ),
    make_receipt_line(
        store_id=901, transaction_id="moved", quantity=5, imported_at="2026-04-14 12:00"
    ),
    make_receipt_line(
        store_id=901, transaction_id="at night", imported_at="2026-04-21 02:00"
    ),
    make_receipt_line(
        store_id=901,
        transaction_id="after now",
        transaction_date="2026-03-03 10:00",
        imported_at="2026-05-01 00:00",
    ),
    *(
        make_receipt_line(
            store_id=901, transaction_id=t, transaction_date=f"2026-04-21 {t}"
        )
        for t in ("12:00", "13:00")
    ),
    *(
        make_receipt_line(
            store_id=901, transaction_id=t, transaction_date=f"2026-04-19 {t}"
        )
        for t in ("03:00", "09:00", "09:00:00.000001")
    ),
]

DOCUMENTS = [
    *(
        make_weather_json(temp=value)
        for value in (
            None,
            "-0.005",
            0.005,
            999.994,
            999.995,
            "1e2",
            "warm",
            "",
            True,
            [1],
        )
    ),
    *(
        make_weather_json(humidity=value)
        for value in (64, 65, 65.0, "65", LARGEST_INT, LARGEST_INT + 1)
    ),
    *(make_weather_json(sky=value) for value in (None, "", "🌧" * 50, "x" * 51)),
    *(
        make_weather_json(weather=value)
        for value in (
            [],
            None,
            "Rain",
            {"main": "Rain"},
            [{"main": "Rain"}, 5],
            [5, {"main": "Rain"}],
        )
    ),
    *(make_weather_json(main=value) for value in (5, "", [], {})),
    *(make_weather_json(name=value) for value in (None, "", "x" * 51)),
    *(
        make_weather_json(temp=n, _metadata={"extraction_timestamp": timestamp})
        for n, timestamp in enumerate(
            [
                "2026-04-20T12:00:00+03:00",
                "2026-04-20T09:00:00",
                "2026-04-20T09:00:00Z",
                "noon",
                None,
            ]
        )
    ),
    json.dumps(json.loads(make_weather_json()), indent=2) + "\n",
    *("{}", "[]", "5", "null", f"[{make_weather_json()}]"),
    *(
        "",
        " ",
        make_weather_json()[:-1],
        make_weather_json() + "}",
        make_weather_json() * 2,
        "{'a': 1}",
    ),
]
PAYLOADS = [
    *(
        make_weather_payload(9000 + n, raw_json=text)
        for n, text in enumerate(DOCUMENTS)
    ),
    make_weather_payload(
        9100, "2026-04-19 03:00", make_weather_json(temp=-0.01), city_name="Нортхэм"
    ),
    make_weather_payload(
        9101,
        "2026-04-19 03:00",
        make_weather_json(temp=-0.01),
        city_name="Нортхэм",
        ingested_at="2026-04-21 11:00",
    ),
    make_weather_payload(
        9102, "2026-04-19 03:00", make_weather_json(temp=0, sky="Rain")
    ),
    make_weather_payload(9103, "2026-04-19 03:00", city_name="Northam Hill"),
    make_weather_payload(
        9107, "0001-01-01 00:00", city_name="Oldtown", ingested_at="2026-04-20 12:00"
    ),
    make_weather_payload(9104, "2026-03-22 00:00", "{}"),
    make_weather_payload(9105, "2026-03-21 23:59:59.999999"),
    make_weather_payload(
        9106, "2026-03-21 23:59:59.999999", ingested_at="2026-04-20 12:00"
    ),
    *(
        make_weather_payload(
            9200 + n,
            f"2026-04-{n:02} 09:00",
            make_weather_json(temp=0.1),
            city_name="Zeroville",
        )
        for n in range(1, 21)
    ),
]


def forecast_json(*slots: object) -> str:
    return json.dumps({"list": list(slots)})


NINE_AM_EPOCH = 1776675600
SLOTS = [
    {
        "dt": NINE_AM_EPOCH,
        "main": {"temp": "1.005", "humidity": 5.5},
        "rain": {"3h": 0.5},
        "snow": {"3h": "0.5"},
    },
    {
        "dt": NINE_AM_EPOCH,
        "main": {"temp": 1000},
        "rain": {"3h": "wet"},
        "snow": {"3h": 1},
        "weather": [],
    },
    {"dt": "soon", "main": 5, "weather": [{"main": "Rain"}, 5], "wind": {"speed": 2}},
    None,
    5,
    {},
]
THROTTLED_REPLY = make_api_response("{}", 429)
CALLS = [
    *(
        make_api_call(9000 + n, [make_api_response(text)], "city")
        for n, text in enumerate(DOCUMENTS)
    ),
    *(
        make_api_call(9100 + n, [make_api_response(text)], "coords", lat=1.5)
        for n, text in enumerate(DOCUMENTS)
    ),
    make_api_call(9200, None),
    make_api_call(9201, [], "coords"),
    make_api_call(
        9202,
        [
            None,
            make_api_response(None),
            make_api_response(make_weather_json(), when=None),
        ],
    ),
    make_api_call(
        9203,
        [
            THROTTLED_REPLY,
            make_api_response("{}", 429, retry_after_s=0),
            THROTTLED_REPLY,
            make_api_response(make_weather_json()),
        ],
    ),
    make_api_call(
        9204,
        [make_api_response("{}", 429, retry_after_s=LARGEST_INT)] * 2
        + [make_api_response(make_weather_json()), THROTTLED_REPLY],
        city_requested=None,
    ),
    *(
        make_api_call(
            9300 + n, [make_api_response(forecast_json(*SLOTS))], "forecast", cnt=cnt
        )
        for n, cnt in enumerate((None, -1, 0, 1, 99))
    ),
    make_api_call(
        9310,
        [make_api_response(forecast_json(*[SLOTS[0]] * 45), when=None)],
        "forecast",
        cnt=99,
    ),
    *(
        make_api_call(9320 + n, [make_api_response(text)], "forecast")
        for n, text in enumerate(("{}", '{"list": 5}', '{"list": {}}', forecast_json()))
    ),
]

# Point-of-sale CSV records, most of them intentionally malformed.
RECORDS = [
    "header",
    "T1,1,2,3,4.5,2026-04-20 10:00:00",
    '"a ""b"", c","-1","007","-0","-99999999.99","2024-02-29 23:59:59"',
    " T1 ,9223372036854775807,1,2147483647,0,2026-04-20 10:00:00",
    '"""",1,2,3,4,2026-04-20 10:00:00',
    "#\\,1,2,3,4,2026-04-20 10:00:00",
    "🌧" * 50 + ",1,2,3,4,2026-04-20 10:00:00",
    "🌧" * 51 + ",1,2,3,4,2026-04-20 10:00:00",
    '"T1,1,2,3,4,2026-04-20 10:00:00',
    'T1,1,2,3,4,"2026-04-20 10:00:00',
    '"T"1,1,2,3,4,2026-04-20 10:00:00',
    '"",1,2,3,4,2026-04-20 10:00:00',
    "T1,9223372036854775808,2,3,4,2026-04-20 10:00:00",
    *(
        f"T1,1,2,{quantity},4,2026-04-20 10:00:00"
        for quantity in ("2147483648", "+3", " 3", "٣", "3.0", "")
    ),
    *(
        f"T1,1,2,3,{price},2026-04-20 10:00:00"
        for price in ("100000000", "4.", ".5", "4.555", "1e2")
    ),
    *(
        f"T1,1,2,3,4,2026-{timestamp_suffix}"
        for timestamp_suffix in (
            "02-29 10:00:00",
            "04-20 24:00:00",
            "04-20 10:00:60",
            "04-20T10:00:00",
            "04-20",
        )
    ),
    *("T1,1,2,3,4,2026-04-20 10:00:00" + suffix for suffix in (",", " ", "\r")),
    *(" ", ",,,,,", "", None),
]


def _timestamp_after(start: str, **elapsed: float):
    return parse_timestamp(start) + timedelta(**elapsed)


EDGE_CASE_EVENTS = [
    *(
        make_log_event(9000 + n, _timestamp_after("2026-04-14 11:58", seconds=s))
        for n, s in enumerate((0, 0, 120, 300, 300.000001, 600))
    ),
    make_log_event(
        9010,
        "2026-04-14 12:00",
        task_id="other",
        execution_date="2026-04-13 00:00",
        error_message="a\nb",
    ),
    make_log_event(
        9011,
        "2026-04-14 12:00",
        "STARTED",
        task_id="other",
        execution_date="2026-04-13 00:00",
    ),
    *(
        make_log_event(9020 + n, "2026-04-15 00:00", status)
        for n, status in enumerate(("failed", "FAILED ", "", "WARNING"))
    ),
    *(
        make_log_event(9030 + n, "2026-04-15 00:00", dag_id="ы" * length)
        for n, length in enumerate((100, 101))
    ),
    *(
        make_log_event(
            9040 + n,
            _timestamp_after("2026-04-15 00:00", hours=n),
            "SUCCESS",
            dag_id="one hour",
        )
        for n in range(2)
    ),
    *(
        make_log_event(
            9050 + n,
            _timestamp_after("2026-04-12 00:00", hours=hours),
            "SUCCESS",
            dag_id="quiet",
            rows_affected=1,
        )
        for n, hours in enumerate((0, 25, 50.001, 204, 229, 300))
    ),
]
EDGE_CASE_MEASUREMENTS = [
    (
        9000 + n,
        "flow",
        f"check {n % 3}",
        _timestamp_after("2026-04-20 00:00", seconds=300 * (n // 2)),
        *rule,
    )
    for n, rule in enumerate(
        [
            (None, "nonsense", 1),
            (1, " eq", 1),
            (1, None, 1),
            (1, "BETWEEN", 1, 1),
            (1, "between", 0, None, None, False),
            (1, "lt", None, None, None, False),
            (1, "lte", "0.99", None, 5),
            (1, "eq", 1, None, -1),
            ("1.25", "Eq", 1, None, "0.25"),
            ("9999999999999999.99", "eq", "-9999999999999999.99"),
        ]
    )
]
EDGE_CASE_STORE_UPDATES = [
    make_store(950, is_active=None)
    | {"update_id": 9002, "received_at": "2026-04-01 00:00"},
    make_store(950, store_name="Earlier", city_id=7, store_type="discount")
    | {"update_id": 9001, "received_at": "2026-04-01 00:00"},
    make_store(950, store_type="Discount")
    | {"update_id": 9000, "received_at": "2026-04-02 00:00"},
    make_store(901, store_name="ы" * 100, city_id=8)
    | {"update_id": 9003, "received_at": "2020-01-01 00:00"},
    make_store(902, city_name="ы" * 51)
    | {"update_id": 9004, "received_at": "2026-04-01 00:00"},
]
EDGE_CASE_PRODUCT_UPDATES = [
    make_product(1, base_price=None, subcategory="new")
    | {"update_id": 9000, "received_at": "2026-04-01 00:00"},
    make_product(2, subcategory="ы" * 101)
    | {"update_id": 9001, "received_at": "2026-04-01 00:00"},
    make_product(None) | {"update_id": 9002, "received_at": "2026-04-01 00:00"},
]

EDGE_CASE_TABLES = {
    "receipt_lines": LINES,
    "sales_csv_lines": [
        ("odd.csv", n, text, "2026-04-20 23:00:00.9")
        for n, text in enumerate(RECORDS, start=1)
    ],
    "stores": STORES,
    "products": PRODUCTS,
    "store_updates": EDGE_CASE_STORE_UPDATES,
    "product_updates": EDGE_CASE_PRODUCT_UPDATES,
    "city_aliases": ALIASES,
    "weather_raw": PAYLOADS,
    "weather_calls": CALLS,
    "etl_log": EDGE_CASE_EVENTS,
    "check_measurements": EDGE_CASE_MEASUREMENTS,
}
