"""Generate small random tables with nulls, duplicates, ties, orphaned foreign keys and hot keys.

All names, keys and malformed documents are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from dockflow.sources.schemas import COLLECTIONS

# Shortly before the hour skipped by daylight saving time in the test session's time zone.
START = datetime(2024, 3, 10, 1, 30)
MAX_BIGINT_ID = 2**63 - 1
VALID_INVOICE_KEY = "0" * 42 + "19"

TEXTS = [
    "",
    " ",
    "Arroz",
    "arroz ",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE} Forte",
    "CAFE\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE} forte",
    'com "aspas", e \\ barra',
    "duas\r\nlinhas\n",
    "None",
    "\N{PACKAGE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
]
INVOICE_KEYS = [
    "",
    VALID_INVOICE_KEY,
    f"{VALID_INVOICE_KEY}\n",
    f" {VALID_INVOICE_KEY}",
    *(f"{number:044d}" for number in range(10**40, 10**40 + 25)),
]
SUPPLIER_LISTS = [
    "",
    "[]",
    "null",
    '"none"',
    '{"suppId": 1}',
    '[{"suppId": 1}',
    '[{"suppId": 1}] trailing',
    '[{"suppId": 2}, {"suppId": 1}, {"suppId": 2}]',
    '[{"suppId": null}, null, 3, {}, {"suppId": "4"}, {"suppId": 0}]',
    '[{"suppId": 3.0}, {"suppid": 3}, {"a": {"suppId": 3}}, [{"suppId": 3}], {"suppId": 99}]',
    '[{"suppId": 9223372036854775808}, {"suppId": 5}, {"suppId": 4}]',
]
MALFORMED_LINES = [
    None,
    "",
    "null",
    "{}",
    '[{"_id": 1}]',
    '{"_id": 1',
    '{"_id": 1} {"_id": 2}',
    '{"_id": 1}, "x"',
    '{"_id": 1}]',
    "{'_id': 1}",
    '{"_ID": 1, "": true}',
    '{"_id": null, "prodId": "x"}',
    '{"_id": "1"}',
    '{"_id": 1, "qttChek": 7.0}',
    '{"_id": 1, "qttChek": 1e2, "collDateTime": "x"}',
    '{"_id": 1, "busUn": [1]}',
    '{"_id": 9223372036854775808}',
    '{"_id": 1, "collDateTime": 1714640400000}',
    '{"_id": 1, "collDateTime": "2024-02-30T08:15:00Z"}',
    '{"_id": 1, "collDateTime": "2024-03-01T24:00:00"}',
    '{"_id": 1, "loadCrDateTime": "2024-03-01T08:00:00\\n"}',
    ' {"_id": -5, "nested": {"qttChek": "x"}, "collDateTime": "2024-03-10 02:30:00-00:30"} ',
]


class _RandomDataGenerator(random.Random):
    def pick(self, values):
        """Return None (10%), the first value (30%) or a uniformly random value (60%)."""
        values, draw = list(values), self.random()
        return None if draw < 0.1 else values[0] if draw < 0.4 else self.choice(values)

    def time(self):
        offsets = [
            0,
            0.000001,
            59.999999,
            60,
            300,
            1800,
            3599.5,
            3600,
            7200,
            self.random() * 9000,
        ]
        seconds = self.pick(offsets)
        days = self.choice([0, 0, 0, 1, 2, 8, 25])
        return None if seconds is None else START + timedelta(days, seconds)

    def rows(self, count, row_factory):
        """Generate ``count`` rows and append another 20% as random duplicates."""
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 5)

    def numbered(self, rows):
        """Prepend a unique ID to each row, shuffled so that IDs are independent of file order."""
        return [
            (row_id, *row)
            for row_id, row in zip(self.sample(range(len(rows)), len(rows)), rows)
        ]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    pick = rng.pick
    generate_rows = rng.rows
    add_ids = rng.numbered
    load_ids = [*range(25), MAX_BIGINT_ID, -1]
    types = ["TRUCK", " truck", "TRUCK\N{NO-BREAK SPACE}", "VUC", "SECA", ""]
    statuses = ["FINALIZADA", "CANCELADA", "NAO_COMPARECEU", "cancelada"]
    prices = [
        Decimal(text)
        for text in ("0.30", "0.10", "0.90", "0.91", "0", "-2", "1250000.50")
    ]

    def make_scan():
        ids = pick(load_ids), pick(range(12)), pick(range(5))
        return *ids, pick([3, 0, -2, 1, 40]), rng.time(), pick([START, rng.time()])

    def make_booking():
        dock_slot = pick(range(6)), rng.time()
        details = pick(range(9)), pick(types), pick(types), pick(range(9))
        return *dock_slot, *details, pick(types), pick([5, 0, 70]), pick(statuses)

    def make_invoice_item():
        product_fields = pick(TEXTS[2:] + TEXTS[:2]), pick(["CX", "cx", ""])
        return pick(range(45)), *product_fields, pick([2, 0, -1, 40]), pick(prices)

    def make_dock_attribute():
        attribute_type = rng.choice(["tipo_veiculo", "tipo_carga", "caracteristica"])
        return pick(range(5)), attribute_type, pick(types)

    def make_delivery_link(values):
        return rng.choice([None, *range(65)]), pick(values)

    scans = add_ids(generate_rows(150, make_scan))
    exported_scans = rng.sample(scans, 5) + generate_rows(
        25, lambda: (rng.randrange(170, 195), *make_scan())
    )
    fields = COLLECTIONS["load_verification"][1]
    lines = MALFORMED_LINES + [
        json.dumps(dict(zip(fields, row)), default=str) for row in exported_scans
    ]
    order_numbers = ["", "007", " 007", *map(str, range(20))]
    return {
        "load_verification": scans,
        "scan_export": add_ids([(line,) for line in lines]),
        "product_doc": add_ids(
            generate_rows(
                20,
                lambda: (
                    pick(range(9, -1, -1)),
                    pick(TEXTS),
                    pick(SUPPLIER_LISTS[::-1]),
                ),
            )
        ),
        "supplier_doc": add_ids(
            generate_rows(25, lambda: (pick(range(15)), pick(TEXTS[4:] + TEXTS[:4])))
        ),
        "business_unit": add_ids(
            generate_rows(6, lambda: (pick(range(3, -1, -1)), pick(TEXTS)))
        ),
        "inv_received_load": add_ids(
            generate_rows(
                45, lambda: (pick(load_ids), pick(INVOICE_KEYS), pick(range(9)))
            )
        ),
        "entrega": add_ids(generate_rows(50, make_booking)),
        "nota_fiscal": add_ids(generate_rows(35, lambda: (pick(INVOICE_KEYS),))),
        "entrega_nota_fiscal": generate_rows(50, lambda: make_delivery_link(range(45))),
        "entrega_pedido": generate_rows(40, lambda: make_delivery_link(order_numbers)),
        "nota_fiscal_item": add_ids(generate_rows(150, make_invoice_item)),
        "doca_atributo": add_ids(generate_rows(30, make_dock_attribute)),
    }
