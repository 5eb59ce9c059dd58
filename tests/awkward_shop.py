"""A small shop dataset covering edge cases. All data, including the malformed export lines, is synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

HOT_CUSTOMER = 1
HOT_PRODUCT = 10
NEW_CUSTOMERS = (90, 91)
WITHDRAWN_PRODUCT = 6_000_000_099
# Tables with string values that contain line breaks.
MULTI_LINE = ("products", "purchases")

CUSTOMERS = [
    (1, True, "UK", 1990, False),
    (2, False, "France", 1985, True),
    (3, True, None, 2000, None),
    (4, None, "", None, False),
    (5, True, "uk", 1899, False),
    (6, False, " France", 1910, False),
    (7, True, "Other", 2010, False),
    (8, True, "Unknown", 1960, True),
    (9, False, 'Korea, "Republic" of', None, False),
    (10, True, "Côte d'Ivoire", 1999, False),
    (11, False, "United States", 1980, False),
    (12, True, "Denmark", 2009, False),
    (13, True, "Germany", 1971, False),
    (14, None, "#Spain", 1984, None),
]

PRODUCTS = [
    (10, "1", "7", "19.99", True, "2016-12-01 00:00:00"),
    (11, "1", "7", "30.00", False, "2016-12-03 00:00:01"),
    (12, "1", "8", "10.00", True, "\\N"),
    (13, "2", "8", "0.00", None, "\\N"),
    (14, "3", "9", "600.00", True, "2017-01-31 12:00:00"),
    (15, "7", "1", "0.10", False, "2016-10-16 00:30:00.5"),
    (16, "7", "1", "0.10", False, "2016-10-16 00:30:01.5"),
    (17, "7", "1", "0.10", True, "2016-02-30 00:00:00"),
    (18, None, "7", "45.50", True, "2016-12-31 23:59:59.999999"),
    (19, None, None, "12.00", False, None),
    (20, "4", None, "99.99", True, "0000-00-00 00:00:00"),
    (21, "4", "8", "5.00", True, "2017-02-10 08:00:00"),
    (22, "4", "7", "70.00", False, "2016-11-05"),
    (23, "5", "7", "19.99", False, "2016-11-05 10:00:00.1234567"),
    (24, "5", "8", "8.00", True, " \\N "),
    (25, "6", "8", "21.00", True, "2016-09-09 09:09:09\n"),
    (26, "6", "8", "22.00", False, "2016-09-09 09:09:09.25"),
    (27, "8", "10", "3.00", False, "2016-09-10 24:00:00"),
]

PURCHASE_HEADER = "customerId,productId,purchasePrice,discountType,date"
EXPORT_FILES = {
    "purchases_1.txt": [
        PURCHASE_HEADER,
        "1,10,19.99,,2017-02-01 10:00:00",
        "1,10,19.99,,2017-02-01 10:00:00",
        '2,11,7,"App Only, ""15%"" Off ",2017-02-01 10:00:00.123456',
        f'"3","12","0.5","{"long, " * 2000}","2017-02-01 10:00:00.5"',
        "9223372036854775807,1,9999999999.99, ,2016-02-29 23:59:59",
        "9223372036854775808,1,1,,2017-02-01 10:00:00",
        "1,10,1.234,,2017-02-01 10:00:00",
        "1,10,12345678901,,2017-02-01 10:00:00",
        "1,10,1,,2017-02-29 10:00:00",
        "1,10,1,2017-02-01 10:00:00",
        "1,10,1,,2017-02-01 10:00:00,",
        '1,10,1,"open,2017-02-01 10:00:00',
        "",
        PURCHASE_HEADER,
    ],
    "purchases_2.txt": [
        "date,discountType,purchasePrice,productId,customerId",
        "2017-02-02 00:00:00,冬,3.1,14,5",
    ],
    "purchases_3.txt": [PURCHASE_HEADER + ",note", "1,10,1,,2017-02-01 10:00:00,x"],
    "views_1.txt": [
        "zoomOuts,customerId,productId,date,viewOnly,imageZoom,a,a1,Z",
        "007,1,10,2017-02-01 10:00:00,1,0,1,2,3",
        ",1,10,2017-02-01 10:00:00,1,0,,,",
        "2147483648,1,10,2017-02-01 10:00:00,1,0,,,",
        "x,1,10,2017-02-01 10:00:00,1,0,,,",
        "1,1,10,2017-02-01 10:00:00,,0,,,",
    ],
    "views_2.txt": [
        "imageZoom,viewOnly,date,productId,customerId",
        "1,0,2017-02-03 01:02:03.4,11,2",
    ],
    "views_3.txt": [
        "customerId,productId,date,viewOnly,imageZoom,a,a",
        "1,10,2017-02-01 10:00:00,1,0,1,1",
    ],
    "views_4.txt": ["customerId,productId,date,viewOnly", "1,10,2017-02-01 10:00:00,1"],
    "notes.txt": ["nothing to load"],
}


def edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    new_year = datetime(2017, 1, 1)
    customer_ids = [HOT_CUSTOMER] * 7 + [*range(2, 14), *NEW_CUSTOMERS]
    product_ids = [HOT_PRODUCT] * 8 + [*range(11, 27), WITHDRAWN_PRODUCT]
    discounts = [
        None,
        None,
        "",
        "No Discount",
        "Other",
        "two\nlines",
        "back\\slash",
        *(f"Code {i}" for i in range(9)),
    ]

    views = []
    for _ in range(360):
        ts = new_year + timedelta(
            days=rng.choice([0, 0, 1, 12, 29, 30]), minutes=10 * rng.randrange(24)
        )
        counters = (
            rng.randrange(2),
            rng.randrange(2),
            rng.choice([0, 0, 3, 300, None]),
            None,
            2,
        )
        views.append((rng.choice(customer_ids), rng.choice(product_ids), ts, *counters))
    views += [views[0]] * 11
    session_start = datetime(2017, 1, 20, 9, 15)
    for minutes, micros in ((0, 0), (30, 0), (60, 1)):
        views.append(
            (
                2,
                11,
                session_start + timedelta(minutes=minutes, microseconds=micros),
                1,
                0,
                0,
                None,
                2,
            )
        )

    purchases = []
    for _ in range(90):
        ts = datetime(2016, 10, 9) + timedelta(
            days=rng.randrange(80), hours=rng.randrange(2)
        )
        price = Decimal(rng.randrange(5000)) / 100
        purchases.append(
            (
                rng.choice(customer_ids[:-3]),
                rng.choice(product_ids),
                price,
                rng.choice(discounts),
                ts,
            )
        )
    purchases += [purchases[0]] * 12
    purchases += [
        (customer, product, Decimal("19.99"), None, ts)
        for customer, product, ts, *_ in views[:360:9]
    ]
    purchases += [
        (2, 12, Decimal(0), None, new_year - timedelta(microseconds=1)),
        (2, 11, Decimal(0), "", new_year),
        (2, 11, Decimal(0), "", new_year),
        (NEW_CUSTOMERS[0], 13, Decimal(1), None, datetime(2016, 12, 21)),
    ]

    purchased = {
        (customer, product) for customer, product, *_, ts in purchases if ts >= new_year
    }
    pairs = sorted({view[:2] for view in views})
    predict_pairs = [pair for pair in pairs if pair[0] in (3, 6, 12, NEW_CUSTOMERS[1])]
    training_pairs = [pair for pair in pairs if pair not in predict_pairs] + [(2, 27)]
    coarse_scores = [0.0, 0.2, 0.29, 0.5, 0.5, 0.6, 1.0, None, float("nan"), 1.5, -0.1]
    scores = [(*pair, "coarse", rng.choice(coarse_scores)) for pair in pairs]
    scores += [(*pair, "fine", rng.random()) for pair in pairs]
    scores += [
        (*next(pair for pair in pairs if pair not in purchased), "no buyers", 0.7),
        (2, 11, "only buyers", 0.3),
    ]

    return {
        "customers": CUSTOMERS,
        "products": [(*row[:3], Decimal(row[3]), *row[4:]) for row in PRODUCTS],
        "purchases": purchases,
        "product_views": views,
        "labels_training": [(*pair, pair in purchased) for pair in training_pairs],
        "labels_predict": [(*pair, None) for pair in [*predict_pairs, (2, 11)]],
        "logged_scores": scores,
        "export_lines": [
            *(
                (name, line_no, text)
                for name, lines in EXPORT_FILES.items()
                for line_no, text in enumerate(lines, 1)
            ),
            ("purchases_headless.txt", 2, "1,10,1,,2017-02-01 10:00:00"),
        ],
    }
