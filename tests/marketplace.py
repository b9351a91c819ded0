"""Generate a small synthetic marketplace dataset with nulls, duplicates, malformed values and key skew.

A third of the orders share the same seller, buyer and purchase timestamp. Delivery delay depends only on the
seller and the product weight, so tests know which signals a model should learn.
"""

import json
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from parcelcast.sources.schemas import EXPORT_SCHEMAS

Exports = dict[str, list[list]]

STATES = ["SP", "SP", "RJ", "MG", "sp", "BA", None]
CATEGORIES = [
    "toys",
    "toys",
    "Toys",
    "home & garden",
    "v2.0 `kits`",
    "it's art",
    "móveis",
    "",
    None,
]
PAYMENT_TYPES = [
    "credit_card",
    "credit_card",
    "boleto",
    "BOLETO",
    "voucher",
    "not_defined",
    "e-wallet",
    "élo",
    None,
]
COMMENTS = [
    None,
    "",
    " ",
    "NA",
    'said "fine", twice',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "ótimo 🎉",
]
MODELS = ["linear", "boosted_baseline", "boosted_tuned"]
SELLERS, PRODUCTS, PREFIXES = 12, 40, 15
HEAVY_GRAMS = 5000


def _format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp:%Y-%m-%d %H:%M:%S}"


class _MarketplaceGenerator:
    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.exports: Exports = defaultdict(list)

    def mostly(self, default, *edge_cases):
        return (
            self.chance.choice(edge_cases) if self.chance.random() < 0.04 else default
        )

    def amount(self, max_amount: float):
        return self.mostly(
            round(self.chance.uniform(1, max_amount), 2), None, 0.0, math.nan
        )

    def address(self) -> list:
        city = self.chance.choice(["são paulo", "sao paulo", "sao paulo ", "Rio", None])
        return [
            self.mostly(self.chance.randrange(PREFIXES + 1), None),
            city,
            self.chance.choice(STATES),
        ]

    def add_catalogue(self) -> None:
        rng, exports = self.chance, self.exports
        exports["sellers"] = [[f"s{i}", *self.address()] for i in range(SELLERS - 1)]
        for i in range(PRODUCTS - 1):
            weight = self.mostly(HEAVY_GRAMS * (i % 2) + 100.0 + i, 0.0, None)
            dimensions = [float(rng.randint(10, 12)) for _ in range(3)]
            exports["products"].append(
                [f"p{i}", rng.choice(CATEGORIES), weight, *dimensions]
            )
        exports["category_translation"] = [
            ["toys", "toys"],
            ["móveis", "furniture"],
            ["Toys", None],
        ]
        for _ in range(120):
            zip_prefix, city, state = self.address()
            coordinates = [
                self.mostly(rng.uniform(low, low + 30), None) for low in (-30, -65)
            ]
            if zip_prefix != PREFIXES:
                exports["geolocation"].append([zip_prefix, *coordinates, city, state])

    def add_order(
        self, export_name: str, order_id: str, purchased_at: datetime
    ) -> None:
        rng, exports = self.chance, self.exports
        seller = rng.randrange(SELLERS)
        product = rng.randrange(PRODUCTS)
        buyer = f"b{rng.randrange(300)}"
        if rng.random() < 1 / 3:
            seller = 0
            buyer = "wholesaler"
            purchased_at = datetime(purchased_at.year, 3, 12, 2, 30)
        estimated_date = purchased_at.replace(hour=0, minute=0, second=0) + timedelta(
            days=rng.randint(8, 20)
        )
        days_late = self.mostly(
            seller % 4 + 4 * (product % 2) - 2 + rng.gauss(0, 0.7),
            -25,
            -3,
            0,
            1,
            13,
            45,
        )
        approved_at = purchased_at + timedelta(hours=rng.uniform(0, 30))
        shipped_at = approved_at + timedelta(days=rng.uniform(-0.5, 4))
        event_times = (
            self.mostly(purchased_at, estimated_date + timedelta(days=9)),
            approved_at,
            shipped_at,
        )
        timestamps = [
            _format_timestamp(ts)
            for ts in (
                *event_times,
                estimated_date + timedelta(days=days_late),
                estimated_date,
            )
        ]
        if rng.random() < 0.1:
            # Intentionally inject a null or malformed timestamp.
            timestamps[rng.randrange(5)] = rng.choice(
                [None, "pending", "2023-02-30 10:00:00", "2023-03-01"]
            )
        status = self.mostly("delivered", "Delivered", "delivered ", "shipped", None)
        exports[export_name].append(
            [order_id, self.mostly(f"c{order_id}", None, "nobody"), status, *timestamps]
        )
        exports["customers"].append(
            [f"c{order_id}", self.mostly(buyer, None), *self.address()]
        )

        for item_id in range(3, 3 + self.mostly(rng.randint(1, 3), 0, 25)):
            foreign_keys = [
                self.mostly(f"p{product}", None),
                self.mostly(f"s{seller}", None),
            ]
            deadline = self.mostly(_format_timestamp(shipped_at), "soon", None)
            exports["order_items"].append(
                [
                    order_id,
                    item_id,
                    *foreign_keys,
                    deadline,
                    self.amount(700),
                    self.amount(60),
                ]
            )
            seller = rng.choice([seller, rng.randrange(SELLERS)])
            product = rng.randrange(PRODUCTS)
        for payment_seq in range(self.mostly(rng.randint(1, 2), 0, 6)):
            installments = self.mostly(rng.randint(1, 10), 0, None)
            payment = [rng.choice(PAYMENT_TYPES), installments, self.amount(900)]
            exports["order_payments"].append([order_id, payment_seq, *payment])
        for review_id in rng.sample(range(2000), self.mostly(1, 0, 3)):
            comments = [rng.choice(COMMENTS), rng.choice(COMMENTS)]
            exports["order_reviews"].append(
                [
                    f"r{review_id}",
                    order_id,
                    self.mostly(rng.randint(1, 5), None),
                    *comments,
                ]
            )
        for _ in range(rng.randint(0, 3)):
            forecast = self.mostly(
                round(days_late + rng.gauss(0, 2), 1), None, math.nan, 0.0, 5.0, 4000.0
            )
            scored_at = purchased_at + timedelta(hours=rng.randint(1, 2))
            exports["forecast_log"].append(
                [order_id, rng.choice(MODELS), scored_at, forecast]
            )

    def add_metric_files(self) -> None:
        def generate_metrics() -> dict:
            return {
                metric: self.chance.choice([None, 2, self.chance.random()])
                for metric in ("mae", "rmse", "r2")
            }

        for run_id in range(8):
            run = {
                model: {"train": generate_metrics(), "test": generate_metrics()}
                for model in ("boosted", "Boosted", "ridge v1.2")
            }
            run |= {
                "timestamp": "noon",
                "cross_validation": {"n_samples": 9},
                "retired": None,
            }
            payload = json.dumps(run, indent=1)
            path = f"runs/{run_id}/model_metrics_2023060{1 + run_id // 2}_120000.json"
            self.exports["metric_files"].append([path, payload])
        # Intentionally invalid file names and contents.
        self.exports["metric_files"] += [
            ["runs/model_metrics_20230230_120000.json", payload],
            ["runs/notes.json", payload],
            ["runs/model_metrics_20230701_120000.json", payload[:-20]],
            ["runs/model_metrics_20230702_120000.json", f"[{payload}]"],
            ["runs/model_metrics_20230703_120000.json", ""],
        ]


def generate_edge_case_exports(n_orders: int = 900, seed: int = 7) -> Exports:
    """Generate rows for every export, duplicating 10% of the rows in each except the metric files."""
    generator = _MarketplaceGenerator(seed)
    rng, exports = generator.chance, generator.exports
    generator.add_catalogue()
    for export_name, year, count in (
        ("shop_orders", 2023, n_orders),
        ("recent_orders", 2024, n_orders // 5),
    ):
        for i in range(count):
            purchased_at = datetime(year, 1, 1) + timedelta(
                seconds=rng.randrange(340 * 86400)
            )
            generator.add_order(export_name, f"{year}-{i}", purchased_at)
    for order_id, customer_id, _, *event_times, _, estimated_date in exports[
        "shop_orders"
    ][:40]:
        exports["recent_orders"].append(
            [
                order_id,
                customer_id,
                "delivered",
                *event_times,
                estimated_date,
                estimated_date,
            ]
        )
    for rows in exports.values():
        rows += rng.sample(rows, math.ceil(len(rows) / 10))
        rng.shuffle(rows)
    generator.add_metric_files()
    return dict(exports)


def write_exports(exports: Exports, output_dir: Path) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in exports.items():
        write_export(name, rows, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_export(name: str, rows: list[list], path: Path) -> None:
    schema = EXPORT_SCHEMAS[name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
