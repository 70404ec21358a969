"""Generate a small edge-case dataset with nulls, ties, duplicates and hot keys.

All data is synthetic, including the deliberately corrupted names and CSV files.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from tests.helpers import HEADER, arrow_table, line

_LONG_PRODUCT_NAME = "Chaqueta " + "revisar forro y botón " * 8

PRODUCTS = [
    *(
        None,
        "",
        " \t",
        "外套",
        "Pantalón",
        " PANTALON",
        "Pantalo\u0301n",
        "pantalin",
        "pantalins",
        "Falda",
        "Ｆａｌｄａ",
    ),
    *(
        "falda larga",
        "Vestido\xa0",
        "vestid",
        "ﬁno ¾",
        "weiß",
        'talla 32"',
        "azul, blanco",
        "dos\nlíneas",
        "\\N",
    ),
    *(
        "Gorra",
        "Camiseta",
        "camisetas",
        "camisota",
        _LONG_PRODUCT_NAME,
        _LONG_PRODUCT_NAME + "x",
        _LONG_PRODUCT_NAME.replace("forro", "foro", 1),
    ),
]
DATES = [
    *(
        None,
        "",
        "sin fecha",
        "0000-01-01",
        "2021-02-30",
        "2021-1-5",
        " 2021-01-04",
        "2021-01-04\n",
    ),
    *(
        "2021-01-04 24:00:00",
        "2020-01-03",
        "2020-12-31",
        "2021-01-03",
        "2021-01-04",
        "2021-01-04T00:00:00",
    ),
    *(
        "2021-01-31",
        "2021-02-01",
        "2021-03-14 02:30:00",
        "2022-01-05",
        "2022-06-20",
        "2022-06-26T23:59:59",
    ),
    *("2022-07-03", "2022-07-04", "2032-03-01"),
]
_INVOICES = [
    None,
    "",
    "sin número",
    "A-B-7",
    "A-B-0009",
    "-3",
    "-8",
    "t-5",
    "T-5 ",
    "T-" + "9" * 18,
    "T-" + "1" * 19,
]
_PRICES = [None, 0, 10, 10, 10, -10, -10, 19.99, 0.01, 100, 123456.78]
_COSTS = [None, 0, -3, 4, 4, 4, 4.01, 4.01, 12, 1.33, 71, 999]
_UNITS = [None, 0, 1, 1, 2, 3, 40, -1, -1, -2]
_START = datetime(2022, 6, 1)


def generate_edge_case_lines(count=900, seed=1):
    """Generate skewed lines: about a third share one invoice, a third share one product, and a tenth are duplicates."""
    rng = random.Random(seed)
    lines = []
    for line_id in rng.sample(range(-50, 50 * count), count):
        invoice = rng.choice(
            ["T-000001", f"T-{rng.randrange(60) * 150:06}", rng.choice(_INVOICES)]
        )
        product = rng.choice(["Pantalón", *rng.sample(PRODUCTS, 2)])
        amounts = map(rng.choice, (_PRICES, _COSTS, _UNITS))
        record = line(
            product,
            *amounts,
            rng.choice(DATES),
            invoice,
            shop_id=rng.choice([None, 1, 1, 2, 3, 99]),
        )
        if lines and rng.random() < 0.1:
            record = rng.choice(lines)
        lines.append(
            record | {"line_id": line_id, "received_at": _random_timestamp(rng)}
        )
    return lines


def generate_edge_case_corrections(lines, count=240, seed=2):
    """Generate out-of-order corrections with tied timestamps, duplicates, invalid change kinds and unknown line IDs."""
    rng = random.Random(seed)
    target_ids = [record["line_id"] for record in lines[:60]] + [10**12, -(10**12)]
    corrections = [
        record
        | {
            "correction_id": correction_id,
            "line_id": rng.choice([target_ids[0], *rng.sample(target_ids, 2)]),
            "change_kind": rng.choice(
                ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT", None]
            ),
            "changed_at": datetime(2022, 7, 4) + timedelta(days=rng.randint(-2, 2)),
        }
        for correction_id, record in enumerate(generate_edge_case_lines(count, seed))
    ]
    return corrections + rng.sample(corrections, count // 8)


def generate_edge_case_csv(rng):
    spanish_header = HEADER.replace("product", '"producto"')
    headers = [
        HEADER,
        HEADER,
        f"\N{BYTE ORDER MARK}{HEADER},note",
        spanish_header,
        f"{HEADER},producto",
        "",
    ]
    texts = ["Falda", " Pantalón ", '"a, ""b"""', 'x"y', '""', "NA", '"NULL"', " NA"]
    texts += ['"open', '"a"b', "", "a\rb", "Vestido"]
    numbers = [
        "1",
        "2",
        "-3",
        " +4 ",
        '"5"',
        "007",
        "1.005",
        "-1.005",
        "",
        "nan",
        "1.",
        "1e3",
        "9" * 20,
        "٣",
        '"1,5"',
    ]

    def generate_record():
        fields = [*rng.choices(texts, k=2), rng.choice(DATES[8:])]
        fields += rng.choices(numbers[:6] * 3 + numbers, k=3)
        return ",".join(
            [*fields, "extra", "more"][: rng.choice([0, 3, 6, 6, 6, 6, 6, 7, 8])]
        )

    lines = [
        rng.choice(headers),
        *(generate_record() for _ in range(rng.choice([0, 5, 30, 30]))),
    ]
    return "".join(text + rng.choice(["\n", "\r\n"]) for text in lines) + rng.choice(
        ["", "T-9,last"]
    )


def generate_edge_case_deliveries(count=40, seed=3):
    rng = random.Random(seed)
    texts = [
        None,
        "",
        "\N{BYTE ORDER MARK}",
        *(generate_edge_case_csv(rng) for _ in range(count - 3)),
    ]
    return [
        {
            "delivery_id": delivery_id,
            "shop_id": rng.choice([1, 2, 99]),
            "file_name": rng.choice(["a.csv", "A.csv", "caja 1+2.csv", "año.csv"]),
            "delivered_at": _START + timedelta(days=rng.randrange(3)),
            "csv_text": text,
        }
        for delivery_id, text in zip(rng.sample(range(1000), count), texts, strict=True)
    ]


def write_deliveries(output_dir, deliveries):
    output_dir.mkdir(parents=True, exist_ok=True)
    for delivery in deliveries:
        name = (
            "{shop_id}_{delivery_id}_{delivered_at:%Y%m%dT%H%M%S}_{file_name}".format(
                **delivery
            )
        )
        (output_dir / name).write_bytes((delivery["csv_text"] or "").encode())


def write_tables(output_dir, empty=False):
    for name, records in _tables().items():
        pq.write_table(
            arrow_table(name, [] if empty else records), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_timestamp(rng):
    """Return a random timestamp, favouring ties and gaps of 30 minutes, 1 day or 30 days (exact or one second over)."""
    days = rng.choice([0, 1, 2, 4, 29, 30, 31, 33, 61])
    minutes = rng.choice([0, 0, 30, 60])
    return _START + timedelta(
        days=days, minutes=minutes, seconds=rng.choice([0, 0, 0, 1])
    )


def _tables():
    rng = random.Random(4)
    lines = generate_edge_case_lines()
    doubles = [
        None,
        float("nan"),
        float("inf"),
        1e17,
        1.005,
        -1.005,
        2.675,
        0.004,
        1e-7,
        12.5,
        -7.9,
    ]
    legacy_dates = [
        *DATES,
        "03/04/2021",
        "13/04/2021",
        "31/02/2021",
        "2021/08/21",
        "20210821",
        "21 Aug 2021",
        "3/4/2021",
    ]
    legacy_rows = [
        (
            *map(rng.choice, (_INVOICES, PRODUCTS)),
            day,
            *rng.choices(doubles, k=2),
            rng.choice(_UNITS),
            None,
        )
        for day in legacy_dates * 4
    ]
    rename_chain = ["Gorra", *(f"modelo {i}" for i in range(30)), "weiß"]
    renames = [
        *zip(rename_chain, rename_chain[1:], strict=False),
        *(
            ("Falda", "vestido"),
            ("Vestido", "Pantalón"),
            ("pantalon", "VESTIDO"),
            ("camisota", "Camisota"),
        ),
        *(
            ("Camiseta", "camisota"),
            ("Camiseta", "camisetas"),
            ("Camiseta", None),
            ("Camiseta", "外套"),
            ("", "Falda"),
        ),
    ]
    segments = [
        (1, "all", None, True, None),
        (2, "nothing", None, False, []),
        (3, "legs", 2, False, ["PANTALÓN", "Falda", "falda ", None, "never sold"]),
        (4, "dresses", 3, False, ["Vestido", "Falda", ""]),
        (5, "ring a", 6, True, ["Falda", "Gorra", "Vestido", None]),
        (6, "ring b", 5, True, ["Falda", "Gorra", "Camiseta"]),
        (7, "into the ring", 6, False, ["gorra"]),
        (8, "own parent", 8, False, ["weiß"]),
        (9, "lost", 77, True, ["Pantalon"]),
    ]
    classes = ["upper", "lower", "both", "other", "?", None]
    return {
        "invoice_lines": lines,
        "line_corrections": generate_edge_case_corrections(lines),
        "ledger_files": generate_edge_case_deliveries(),
        "legacy_ledger": legacy_rows + legacy_rows[:9],
        "product_renames": [
            (i, *names, date(2021, 1, 1)) for i, names in enumerate(renames)
        ],
        "product_labels": [
            (
                i,
                rng.choice(PRODUCTS),
                rng.choice(classes),
                date(2022, rng.choice([1, 2, 3, 5]), 1),
            )
            for i in range(40)
        ],
        "shops": [
            (1, "Uno", "Norte", "a/b"),
            (2, "Dos", None, "a/b"),
            (3, "Tres", "Norte", None),
            (4, "Vacía", "Sur", " "),
        ],
        "product_segments": segments,
        "lineitem": [
            (
                i // 3,
                rng.choice([None, *range(32)]),
                rng.choice(doubles[:3] + doubles[4:]),
                None,
            )
            for i in range(200)
        ],
        "part": [(i, rng.choice(PRODUCTS), rng.choice(doubles)) for i in range(30)],
    }
