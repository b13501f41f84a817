"""Generate small raw input tables from pools of edge-case values. All names, addresses and documents are synthetic.

Only the source guarantees hold: ids and load times are non-null, and ids are unique except for exact
duplicate rows. Any other value may be null, tied, out of order or at the boundary of its type.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martspark.sources.inputs import SCHEMAS

Record = dict[str, Any]

TEXTS = [
    "Alder",
    "alder",
    " Alder ",
    "",
    " ",
    "Žiema šalta",
    "日本 😀",
    "ｚ",
    'say "hi"; then, go',
    "two\nlines",
    "back\\slash\\",
    "tab\there",
    "#hash",
    "NULL",
    '"',
    "x" * 101,
    "line\r\nend",
]
NAMES = [
    "anna",
    " JEAN-luc ",
    "o'neil",
    "Õie  Mari Kask",
    "é",
    "",
    " ",
    "x y\tz",
    "2nd 😀son",
    " Lead Space",
]
CITIES = ["Aston", "aston", "Brill ", "", "Čadca"]
EMAILS = [
    "a@x.example",
    " A@X.example ",
    "Ä@x.example",
    "ä@x.example",
    "b@x.example",
    "c@@y.example",
    "no-at-sign",
    "",
    " ",
    "d@x.e",
    "@",
    "e😀@x.example",
]
PHONES = [
    "+999 500 111",
    "999-500-111",
    "+999  5001112",
    "1234",
    "12345",
    "none",
    "",
    "+1 2 3 4 5 6 7",
]
ISO_TIMESTAMPS = [
    "2026-03-08T02:30:00Z",
    "2026-03-29T03:30:00+03:00",
    "2026-02-01T00:00:00.250-05:30",
    "2026-11-01T06:30:00.123456Z",
    "2026-02-30T10:00:00Z",
    "2026-03-01T10:00:00",
    "2026-03-01 10:00:00Z",
    "2026-03-01T10:00Z",
    "pending",
    "",
]
MONEY_AMOUNTS = [
    Decimal(amount)
    for amount in (
        "0.00",
        "0.01",
        "0.05",
        "-3.35",
        "2.50",
        "5.00",
        "19.99",
        "99999999.99",
    )
]
QUANTITIES = [1, 1, 2, 3, 0, -1, 2**31 - 1, -(2**31)]
DOUBLES = [
    0.0,
    -1.0,
    0.004,
    0.995,
    1.0,
    1.005,
    2.0,
    2.49,
    2.5,
    2.675,
    5.0,
    5.01,
    10.0,
    10.5,
    50.0,
    50.5,
    1e9,
]
DOUBLES += [math.nan, math.inf, -math.inf]
STORE_IDS = ["SH-1", "sh-1", " SH-1 ", "SH-2", "ŠH-3", "šh-3", ""]
PRODUCT_IDS = ["ART-1", "art-1 ", "ART-2", "ART-3"]
LOAD_TIMES = [
    datetime(2026, 1, 31, 23),
    datetime(2026, 2, 28, 23, 59, 59, 999_999),
    datetime(2026, 3, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 15),
    datetime(2026, 3, 15, 11),
    datetime(2026, 3, 15, 12),
    datetime(2026, 3, 15, 12, 0, 0, 1),
    datetime(2026, 3, 25, 9),
    datetime(2026, 3, 31, 23, 59),
    datetime(2026, 4, 1),
    datetime(2026, 4, 3, 8),
    datetime(2026, 4, 8, 18),
]
SHOP_DAYS = [
    date(2026, *month_day)
    for month_day in (
        (1, 31),
        (2, 1),
        (3, 8),
        (3, 24),
        (3, 25),
        (3, 31),
        (4, 3),
        (4, 9),
        (4, 10),
    )
]
RETAIL_DAYS = [
    date(2024, 12, 30),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 3, 9),
    date(2025, 3, 30),
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2026, 1, 2),
    date(2026, 1, 8),
    date(2026, 12, 31),
    date(2027, 1, 1),
]
TRIP_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2016, 1, 1),
    datetime(2016, 1, 1, 0, 0, 0, 900_000),
    datetime(2016, 1, 1, 0, 0, 3, 100_000),
    datetime(2016, 1, 2, 8),
    datetime(2016, 2, 29, 23, 59, 59),
    datetime(2016, 3, 1),
    datetime(2016, 3, 13, 1, 50),
    datetime(2016, 3, 13, 2, 30),
    datetime(2016, 3, 13, 3, 10),
    datetime(2038, 1, 19, 3, 14, 8, 1),
]
COUNTRY_CODES = ["XAA", "xaa", "XAB", "XAC", ""]
JSON_NUMBERS = [
    0,
    0.4,
    -0.05,
    0.15,
    1,
    12.25,
    -7.75,
    99.99996,
    1000,
    9999.95,
    123456.785,
    1e7,
    1e30,
    None,
    "n/a",
    True,
    [1],
]
COORDINATES = [
    Decimal(degrees) for degrees in ("0.0000", "12.3457", "-180.0000", "59.4370")
]
MALFORMED_JSON = [
    "null",
    "",
    "[]",
    '[{"cca3": "XAA"}]',
    "5",
    "<html>",
    '{"cca3": "XAA"',
    '{"cca3": "XAA"} trailing',
    "{'cca3': 'XAA'}",
    '{"daily": {"time": ["2026-02-01"]}',
    " {} ",
]


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one_of(self, values: Sequence[Any]) -> Any:
        return self.random.choice(values)

    def maybe(self, values: Sequence[Any], null_rate: float = 0.08) -> Any:
        return None if self.random.random() < null_rate else self.one_of(values)

    def fields(self, null_rate: float = 0.08, **pools: Sequence[Any]) -> Record:
        return {name: self.maybe(pool, null_rate) for name, pool in pools.items()}

    def several(self, values: Sequence[Any], max_size: int = 4) -> list[Any]:
        return self.random.choices(values, k=self.random.randint(0, max_size))

    def numbered(
        self, id_column: str, count: int, make_record: Callable[[], Record]
    ) -> list[Record]:
        ids = self.random.sample([*range(-2, 2 * count), 2**62], count)
        return [{id_column: record_id, **make_record()} for record_id in ids]

    def with_copies(self, records: list[Record], *key_columns: str) -> list[Record]:
        distinct = list(
            {
                tuple(record[column] for column in key_columns): record
                for record in records
            }.values()
        )
        with_duplicates = (
            distinct
            + self.random.choices(distinct, k=len(distinct) // 5)
            + distinct[:1] * 30
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def with_repeats(self, records: list[Record], id_column: str) -> list[Record]:
        duplicates = self.random.choices(records[:8], k=16)
        return records + [
            {**record, id_column: -10 - offset}
            for offset, record in enumerate(duplicates)
        ]

    def document(self, **fields: Any) -> str | None:
        if self.random.random() < 0.2:
            return self.maybe(MALFORMED_JSON)
        sampled_fields = {
            name: value for name, value in fields.items() if self.random.random() > 0.1
        }
        return json.dumps(sampled_fields, ensure_ascii=self.one_of([True, False]))


def _generate_shop_tables(gen: _RandomDataGenerator) -> dict[str, list[Record]]:
    def make_delivery() -> Record:
        order_date = gen.maybe(SHOP_DAYS, 0.02)
        values = gen.fields(
            0.04 if order_date in SHOP_DAYS[:4] else 0.0,
            order_id=["hot"] * 25
            + ["W-1 ", "w-1", *(f"W-{number}" for number in range(60))],
            store_id=STORE_IDS * 4 + ["SH-9"],
            product_id=PRODUCT_IDS * 3 + ["ART-9"],
            quantity=QUANTITIES,
            unit_price_eur=MONEY_AMOUNTS,
            source_updated_at=ISO_TIMESTAMPS,
        )
        return {
            "fetched_at": gen.one_of(LOAD_TIMES),
            "order_date": order_date,
            **values,
        }

    def make_log_entry() -> Record:
        required_fields = gen.fields(
            0.0,
            run_id=["r1", "r2", "R2"],
            step_name=["build_analytics", "Build_Analytics", "load_orders"],
            attempt_no=[1, 1, 2, 3],
            status=["success", "error", "skipped", "Success"],
            rows_loaded=[0, 5],
            started_at=LOAD_TIMES,
            finished_at=LOAD_TIMES,
        )
        return required_fields | gen.fields(logical_date=SHOP_DAYS, message=TEXTS)

    deliveries = gen.with_repeats(
        gen.numbered("delivery_id", 240, make_delivery), "delivery_id"
    )
    product_pools = {
        "product_id": PRODUCT_IDS,
        "product_name": TEXTS,
        "category": TEXTS,
        "base_price_eur": MONEY_AMOUNTS,
    }
    store_pools = {
        "store_id": STORE_IDS,
        "store_name": TEXTS,
        "store_city": CITIES,
        "store_region": CITIES,
    }
    return {
        "order_feed": gen.with_copies(deliveries, "delivery_id"),
        "shop_products": gen.numbered(
            "line_no", 14, lambda: gen.fields(0.2, **product_pools)
        ),
        "shop_stores": gen.numbered(
            "line_no", 24, lambda: gen.fields(0.2, **store_pools)
        ),
        "run_log": gen.numbered("log_id", 70, make_log_entry),
    }


def _generate_retail_tables(gen: _RandomDataGenerator) -> dict[str, list[Record]]:
    export_pools = {
        "order_id": [*range(1, 70), -5, 1_234_567, 2**62],
        "order_date": RETAIL_DAYS,
        "order_hour": [-1, 0, 5, 6, 7, 8, 11, 12, 13, 14, 17, 18, 22, 23, 24],
        "store_name": TEXTS[:8],
        "store_city": CITIES,
        "store_region": [*CITIES, None],
        "product_name": TEXTS,
        "product_category": [*TEXTS[:3], None],
        "product_brand": [*TEXTS[:8], None],
        "customer_id": [1] * 30 + [*range(2, 8)] * 3 + [*range(8, 60), 2**62],
        "customer_name": NAMES,
        "customer_segment": [*CITIES, None],
        "customer_city": CITIES[:3],
        "payment_type": ["card", "card", "cash", "gift card", "Card", ""],
        "campaign_name": TEXTS[:4],
        "campaign_type": TEXTS[:3],
        "traffic_source": TEXTS[6:8],
        "quantity": QUANTITIES,
        "unit_price": MONEY_AMOUNTS,
        "total_amount": MONEY_AMOUNTS[:-1] * 9 + MONEY_AMOUNTS,
    }
    keys = range(-2, 16)
    operational_specs = {
        "customer": (
            "c_custkey",
            {"c_name": NAMES, "c_nationkey": range(4), "c_mktsegment": CITIES},
        ),
        "supplier": ("s_suppkey", {"s_name": NAMES[:3], "s_nationkey": range(4)}),
        "part": (
            "p_partkey",
            {"p_name": TEXTS[5:8], "p_type": CITIES[:2], "p_brand": CITIES},
        ),
        "orders": (
            "o_orderkey",
            {
                "o_custkey": keys,
                "o_orderdate": TRIP_TIMES,
                "o_orderpriority": TEXTS[:8],
            },
        ),
    }
    line_item_pools = {
        "l_partkey": keys,
        "l_suppkey": keys,
        "l_linenumber": [1, 2],
        "l_quantity": DOUBLES,
        "l_extendedprice": DOUBLES,
    }
    line_items = [
        {"l_orderkey": gen.one_of(keys), **gen.fields(**line_item_pools)}
        for _ in range(120)
    ]
    return {
        "retail_export": gen.with_repeats(
            gen.numbered("line_no", 300, lambda: gen.fields(0.02, **export_pools)),
            "line_no",
        ),
        "lineitem": line_items + line_items[:10],
        "nation": [
            {"n_nationkey": key, "n_name": f"Land {key}", "n_regionkey": key}
            for key in range(3)
        ],
        "region": [{"r_regionkey": key, "r_name": f"Zone {key}"} for key in range(2)],
        **{
            table: [{id_column: key, **gen.fields(0.12, **pools)} for key in keys[:-2]]
            for table, (id_column, pools) in operational_specs.items()
        },
    }


def _generate_people_tables(gen: _RandomDataGenerator) -> dict[str, list[Record]]:
    def make_user_pull() -> Record:
        user_id = gen.one_of([1] * 8 + list(range(2, 40)))
        street = gen.maybe(
            [gen.fields(0.05, house_no=[1] * 9 + [2], street_name=["Elm Row"])]
        )
        address = gen.fields(
            0.05,
            city=["Aston"] * 9 + CITIES,
            state=["S"],
            country=[" Q "],
            postcode=["01", "02"],
        )
        return {"user_id": user_id, "loaded_at": gen.one_of(LOAD_TIMES)} | gen.fields(
            login=[gen.fields(uuid=[f"u{user_id}"] * 4 + ["shared"], username=NAMES)],
            person=[gen.fields(first_name=NAMES, last_name=NAMES)],
            email=(
                EMAILS
                if user_id < 20
                else [f"link{user_id + offset}@x.example" for offset in (0, 1)]
            ),
            phone=PHONES if user_id < 12 else ["none", ""],
            address=[{"street": street, **address}],
            company_name=TEXTS + EMAILS,
            registered=ISO_TIMESTAMPS,
        )

    def make_post() -> Record:
        required_fields = gen.fields(
            0.0,
            post_id=range(150),
            user_id=[1] * 20 + list(range(2, 45)),
            loaded_at=LOAD_TIMES,
        )
        return required_fields | gen.fields(
            0.15,
            title=TEXTS + PHONES,
            body=TEXTS + [f"write\nto {email}" for email in EMAILS],
        )

    common_pools = {
        "email": [*EMAILS, "stranger@x.example"],
        "updated_at": SHOP_DAYS[:2],
    }
    state_pools = common_pools | {"account_status": CITIES, "source_system": CITIES}
    preference_pools = common_pools | {
        "newsletter_opt_in": [True, False],
        "preferred_channel": TEXTS,
    }
    closed_accounts = [
        {"email": email, "account_status": "closed"}
        for email in (" B@x.example", "link30@x.example", " ")
    ]
    event_pools = {"user_id": [1, 2, 3], "event_type": CITIES, "ts": LOAD_TIMES}
    return {
        "user_pulls": gen.with_copies(
            [make_user_pull() for _ in range(200)], "user_id", "loaded_at"
        ),
        "post_feed": gen.with_copies(
            [make_post() for _ in range(220)], "post_id", "loaded_at"
        ),
        "account_states": [gen.fields(0.25, **state_pools) for _ in range(22)]
        + closed_accounts,
        "contact_prefs": [
            *(gen.fields(0.25, **preference_pools) for _ in range(22)),
            {},
        ]
        * 2,
        "events": [
            {"event_id": gen.one_of(range(30)), **gen.fields(0.2, **event_pools)}
            for _ in range(80)
        ],
    }


def _generate_weather_tables(gen: _RandomDataGenerator) -> dict[str, list[Record]]:
    def make_country() -> Record:
        currency_entries = [{"name": " crown "}, {"name": None}, {}, None, 5]
        currencies = {
            code: gen.one_of(currency_entries) for code in gen.several([" qz", "QA"])
        }
        payload = gen.document(
            cca3=gen.maybe(
                [*COUNTRY_CODES[:3], *(f"Y{number}" for number in range(30))]
            ),
            name=gen.one_of([{"common": gen.maybe(NAMES)}] * 4 + ["flat", None]),
            capital=gen.one_of([gen.several([*NAMES, None])] * 4 + ["flat"]),
            latlng=gen.several(JSON_NUMBERS),
            population=gen.one_of(
                [*JSON_NUMBERS, *range(1000, 1010), -(2**63), 2**63 - 1, 2**63]
            ),
            area=gen.one_of([*JSON_NUMBERS, 8, 200]),
            currencies=currencies,
        )
        return {"world_region": gen.maybe(NAMES), "payload": payload}

    def make_body(endpoint: str) -> str | None:
        if endpoint == "position":
            position = gen.fields(
                latitude=["0", "12.34565", "-180", "180.00001", "n/a"],
                longitude=["59.437", "0.0", "1e999"],
            )
            return gen.document(
                timestamp=gen.maybe(
                    [0, -1, 1.5, 1e18, "soon", *range(1772955000, 1772955020)]
                ),
                position=position,
            )
        if endpoint == "current":
            return gen.document(
                current=gen.fields(
                    **dict.fromkeys(
                        ["temperature_2m", "wind_speed_10m", "weather_code"],
                        JSON_NUMBERS,
                    )
                )
            )
        metrics = [
            "temperature_2m_max",
            "temperature_2m_min",
            "precipitation_sum",
            "wind_speed_10m_max",
        ]
        days = gen.several(
            [
                "2026-02-01",
                "2026-02-02",
                "2026-03-08",
                "2026-02-30",
                "2026-2-1",
                "2026-02-01T00:00",
                None,
                5,
            ]
        )
        series = {
            metric: gen.one_of([gen.several(JSON_NUMBERS, 6)] * 6 + [None, 7])
            for metric in metrics
        }
        return gen.document(elevation=1, daily={"time": days, **series})

    def make_response() -> Record:
        endpoint = gen.one_of(["daily", "daily", "position", "current"])
        required_fields = {
            "request_id": gen.one_of([0] * 40 + list(range(150))),
            "fetched_at": gen.one_of(LOAD_TIMES),
        }
        return {
            "endpoint": endpoint,
            "body": make_body(endpoint),
            **required_fields,
        } | gen.fields(
            city_name=CITIES[:3],
            country_code=COUNTRY_CODES,
            latitude=COORDINATES,
            longitude=COORDINATES,
            http_status=[200] * 16 + [302, 404, 429, 500, 503],
        )

    return {
        "country_docs": gen.numbered("doc_no", 90, make_country),
        "api_responses": gen.numbered("response_id", 480, make_response),
    }


def _generate_trip_tables(gen: _RandomDataGenerator) -> dict[str, list[Record]]:
    trip_pools = {
        "tpep_pickup_datetime": TRIP_TIMES,
        "tpep_dropoff_datetime": TRIP_TIMES,
        "passenger_count": [
            "1",
            " 2 ",
            "\t+3\n",
            "-0",
            "1.0",
            ".5",
            "2.",
            "1e1",
            "1,0",
            "NaN",
            "1e999",
            "2147483648",
            "٣",
            "",
            "1d",
        ],
        "trip_distance": DOUBLES,
        "fare_amount": DOUBLES,
        "total_amount": DOUBLES,
        "payment_type": ["1", "4", "4", " 4", "CASH", "", 'a,"b"\nc'],
        "pickup_zip": [1, 1, 2, -3],
        "dropoff_zip": [1, 2],
    }
    return {
        "taxi_trips": gen.with_repeats(
            gen.numbered("trip_id", 400, lambda: gen.fields(**trip_pools)), "trip_id"
        )
    }


def _generate_order_api_tables(gen: _RandomDataGenerator) -> dict[str, list[Record]]:
    def make_order() -> Any:
        numbers = [*JSON_NUMBERS, "2", "-2.999", "+1.005", "1e2", " 1", 2**31]
        fields = gen.fields(
            order_id=["W-1", "W-1", "w-1", "W-2", "W-3", "", 4, {"id": "W-1"}],
            store_id=[*STORE_IDS, 1],
            product_id=[*TEXTS, ["ART-1"]],
            quantity=numbers,
            unit_price_eur=numbers,
            source_updated_at=[*ISO_TIMESTAMPS, False],
        )
        return gen.one_of([fields] * 6 + [{"extra": 1}, None, "W-1", [fields]])

    def make_response() -> Record:
        orders = gen.one_of(
            [[make_order() for _ in range(gen.one_of(range(4)))]] * 5
            + [None, {}, "none", make_order()]
        )
        request_fields = gen.fields(
            0.0,
            request_id=range(70),
            logical_date=SHOP_DAYS[:4],
            store_id=STORE_IDS[:3],
            fetched_at=LOAD_TIMES,
        )
        status = gen.maybe([200] * 9 + [302, 404, 429, 503])
        return {
            **request_fields,
            "http_status": status,
            "body": gen.document(orders=orders, is_final=True),
        }

    return {"order_api_answers": gen.numbered("response_id", 200, make_response)}


def _generate_loyalty_tables(gen: _RandomDataGenerator) -> dict[str, list[Record]]:
    snapshot_pools = {
        "email": EMAILS,
        "loyalty_tier": TEXTS[:8],
        "risk_level": CITIES,
        "snapshot_date": SHOP_DAYS[:2],
    }
    return {
        "loyalty_snapshot": [gen.fields(0.25, **snapshot_pools) for _ in range(25)] * 2
    }


def write_inputs(data_dir: Path, tables: dict[str, list[Record]]) -> str:
    """Write every raw input to ``data_dir`` as Parquet. Inputs missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    gen = _RandomDataGenerator(seed)
    tables = (
        _generate_shop_tables(gen)
        | _generate_retail_tables(gen)
        | _generate_people_tables(gen)
        | _generate_weather_tables(gen)
        | _generate_trip_tables(gen)
    )
    return tables | _generate_order_api_tables(gen) | _generate_loyalty_tables(gen)
