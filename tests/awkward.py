"""Generate small input tables with many edge cases.

All data is synthetic, including the malformed dates and CSV lines. Keys are skewed: about a third
of the rows share one product, supplier, date or order. Numeric values reach their types' limits.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from freightloom.schemas import RAW_TABLE_FIELDS
from freightloom.sources.exports import EXPORT_KINDS

MAX_INT = 2**31 - 1
MAX_DECIMAL = Decimal("99999999999999.9999")
HIGH_VOLUME_DATE = date(2025, 11, 3)
INVALID_DATES = (
    None,
    "",
    "  ",
    "TBD",
    "2024-02-30",
    "2025-13-01",
    "0000-01-01",
    "2025",
    "2025-1-5",
    "\t2025-01-05",
    "+025-01-05",
    "٢٠٢٥-01-05",
    "45292",
)
MALFORMED_NUMBERS = (
    "many",
    "1e3",
    " 5",
    "5 ",
    "1.5.",
    "--1",
    '""',
    "99999999999999999999",
    "0x10",
)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one_of(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases, chance=0.12):
        return (
            self.random.choice(edge_cases) if self.random.random() < chance else default
        )

    def key(self, prefix: str, cardinality: int):
        number = (
            1 if self.random.random() < 1 / 3 else self.random.randint(1, cardinality)
        )
        return self.mostly(
            f"{prefix}{number}",
            None,
            "",
            f"{prefix.lower()}1",
            f"{prefix}1 ",
            chance=0.06,
        )

    def code(self, *choices: str):
        value = self.one_of(*choices)
        variant = self.one_of(value, value.upper(), f"  {value.title()} ")
        return self.mostly(variant, None, "", " ", f"{value}\t", f"\u00a0{value}")

    def whole(self, max_value: int):
        return self.mostly(self.random.randint(1, max_value), None, 0, -3)

    def amount(self, max_value: int):
        return self.mostly(
            Decimal(self.random.randint(1, max_value * 10_000)) / 10_000, None, 0, -2
        )

    def date_text(self, day: date):
        formatted = self.mostly(
            day.isoformat(), f" {day} ", f"{day} 00:00:00", f"{day}T10:00", f"{day}9"
        )
        return self.mostly(formatted, *INVALID_DATES, chance=0.08)

    def day(self) -> date:
        base_date = self.one_of(HIGH_VOLUME_DATE, date(2024, 12, 25), date(2024, 2, 20))
        return self.mostly(
            base_date + timedelta(self.random.randint(-12, 12)),
            HIGH_VOLUME_DATE,
            chance=0.3,
        )

    def product(self) -> dict:
        return {
            "product_id": self.mostly(f"P{self.random.randint(1, 24)}", "P1", "", "Pé"),
            "product_name": self.one_of(
                None, ' Fan, 12" ', "C:\\new\\", "標準 " * 700, '""', "Kettle"
            ),
            "product_category": self.code("kitchen", "télévision"),
            "product_sub_category": self.code("fan", "узел"),
            "brand_name": self.code("norvik", "lumé"),
            "unit_cost": self.amount(200),
            "unit_price": self.mostly(self.amount(400), 50, 250, MAX_DECIMAL),
            "reorder_point": self.whole(90),
            "safety_stock_level": self.whole(30),
            "lead_time_days": self.whole(30),
            "is_perishable": self.one_of(True, False, None),
            "storage_requirement": self.code("dry", "cold"),
            "weight_kg": self.amount(30),
            "dimensions_cm": self.one_of("1x2x3", None, ""),
            "supplier_id": self.key("S", 14),
        }

    def supplier(self) -> dict:
        return {
            "supplier_id": self.mostly(
                f"S{self.random.randint(1, 12)}", "S1", "", "P1"
            ),
            "supplier_name": self.code("corvel, ltd"),
            "supplier_category": self.code("maker", "trader"),
            "supplier_country": self.code("ardenvia", "belmorra", "nuvéria"),
            "supplier_city": self.code(
                "o'dell-bay", "3rd ave", "éast_dock/ö", "st. mira"
            ),
            "supplier_rating": self.one_of(None, 0, 1, Decimal("4.5"), 5, 6),
            "contract_status": self.code("active"),
            "payment_terms": self.code("net 60"),
            "risk_score": self.one_of(None, -1, 0, 25, 26, 65, 66, 100, 101),
            "lead_time_variance_days": self.one_of(None, None, -1, 2, 3, 4, 9),
            "on_time_delivery_rate": self.one_of(
                None, -1, *map(Decimal, ("0.88", "0.9599", "0.96")), 97
            ),
            "minimum_order_quantity": self.whole(50),
        }

    def order(self) -> dict:
        day = self.day()
        promised, actual = (
            day + timedelta(self.random.randint(-3, 12)) for _ in range(2)
        )
        return {
            "order_id": self.mostly(
                f"O{self.random.randint(1, 900)}", "O1", None, "", "o1"
            ),
            "product_id": self.key("P", 27),
            "supplier_id": self.key("S", 13),
            "order_date": self.date_text(day),
            "promised_delivery_date": self.date_text(
                self.mostly(promised, date.min, date.max, chance=0.02)
            ),
            "actual_delivery_date": self.date_text(actual),
            "quantity_ordered": self.mostly(
                self.whole(40), MAX_INT, -MAX_INT - 1, chance=0.01
            ),
            "quantity_received": self.mostly(self.whole(40), -MAX_INT, chance=0.02),
            "quantity_damaged": self.mostly(self.one_of(0, 0, 1, None), 50, MAX_INT),
            "order_status": self.code(
                "delivered", "delivered", "pending", "cancelled", "in_transit"
            ),
            "shipping_mode": self.code("sea", "road"),
            "carrier_name": self.code("hale & sons", "övra"),
            "shipping_cost": self.amount(300),
            "tracking_number": self.one_of(None, "T1", "T1,T2"),
            "customs_clearance_status": self.code(
                "cleared", "delayed", "pending_inspection"
            ),
        }

    def snapshot(self) -> dict:
        return {
            "snapshot_date": self.date_text(self.day()),
            "product_id": self.key("P", self.one_of(5, 30)),
            "stock_on_hand": self.mostly(
                self.whole(150), 0, 0, 0, 0, MAX_INT, chance=0.4
            ),
            "stock_allocated": self.whole(20),
            "stock_in_transit": self.mostly(self.whole(40), MAX_INT, chance=0.02),
            "maximum_capacity_stock": self.whole(200),
            "days_of_supply_remaining": self.amount(30),
        }

    def incident(self) -> dict:
        return {
            "incident_id": self.mostly(
                f"I{self.random.randint(1, 600)}", None, "", chance=0.05
            ),
            "order_id": self.key("O", self.one_of(12, 950)),
            "incident_date": self.date_text(
                self.day() + timedelta(self.one_of(0, 0, 90, 91))
            ),
            "financial_loss_amount": self.mostly(
                self.amount(900), 100, 100, MAX_DECIMAL
            ),
            "impact_level": self.code("low", "high"),
            "root_cause_category": self.code("weather", "unknown", "theft", "émeute"),
        }

    def loaded(self, records: list[dict]) -> list[dict]:
        load_seqs = self.random.sample(range(-1000, 400_000), len(records))
        return [
            {"load_seq": load_seq} | record
            for load_seq, record in zip(load_seqs, records)
        ]

    def logged(self, records: list[dict]) -> list[dict]:
        """Build a change log around a DST gap, with timestamp ties, late events and duplicates."""
        changes = []
        for seq, record in enumerate(records):
            offset = timedelta(
                minutes=20 * self.random.randint(0, 12),
                microseconds=self.one_of(0, 0, 999_999),
            )
            changed_at = datetime(2026, 3, 8, 0, 0) + offset
            delay = timedelta(
                hours=self.one_of(0, 1, 48, 300), microseconds=self.one_of(0, 1)
            )
            change = {
                "change_seq": seq,
                "changed_at": changed_at,
                "received_at": changed_at + delay,
            }
            changes += [change | record] * self.mostly(1, 2, 3)
        return changes

    def csv_field(self, value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value is not None and (text == "" or "," in text or '"' in text)
        quoted = '"{}"'.format(text.replace('"', '""'))
        return (
            quoted if needs_quotes or (text and self.random.random() < 0.05) else text
        )

    def csv_line(self, record: dict):
        fields = [self.csv_field(value) for value in record.values()]
        if self.random.random() < 0.15:
            edge_case = self.one_of(
                *MALFORMED_NUMBERS,
                "+7",
                "007",
                "2147483648",
                "1.23455",
                'a"b',
                '"a"b',
                '"a',
            )
            fields[self.random.randrange(len(fields))] = edge_case
        line = ",".join(fields)
        return self.mostly(
            line, None, "", " ", line[:20], line + ",", "END OF FILE", chance=0.06
        )


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    table_specs = {
        "raw_products": (generator.product, 70),
        "raw_suppliers": (generator.supplier, 40),
        "raw_orders": (generator.order, 1100),
        "raw_inventory": (generator.snapshot, 900),
        "raw_incidents": (generator.incident, 400),
    }
    tables = {
        name: generator.loaded([make_row() for _ in range(n)])
        for name, (make_row, n) in table_specs.items()
    }
    tables["order_changes"] = generator.logged(
        [
            generator.order()
            | {"order_id": generator.key("O", generator.one_of(30, 1000))}
            for _ in range(400)
        ]
    )
    tables["product_changes"] = generator.logged(
        [
            generator.product()
            | {"product_id": generator.mostly(generator.key("P", 30), None)}
            for _ in range(30)
        ]
    )

    lines = []
    for kind, name in [*EXPORT_KINDS.items(), ("returns", "raw_incidents")]:
        make_row, row_count = table_specs[name]
        for file_name in (f"{kind}_2.csv", f"{kind}_1.csv", "from site/b: 100%.txt"):
            header = ",".join(field.name for field in RAW_TABLE_FIELDS[name])
            file_lines = [
                header,
                *(
                    generator.csv_line(make_row())
                    for _ in range(min(row_count, 200) // 3)
                ),
            ]
            lines += [
                {
                    "source_table": kind,
                    "file_name": file_name,
                    "line_no": line_no,
                    "line_text": text,
                }
                for line_no, text in enumerate(file_lines, start=1)
            ]
    return tables | {"export_lines": generator.loaded(lines)}
