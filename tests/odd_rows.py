"""Edge-case rows for every rule. All names and malformed CSV lines are synthetic test data."""

from __future__ import annotations

from datetime import date

from starloom.plans.warehouse import DELIVERY_TABLES, LINE_ARCHIVE
from starloom.sources.feeds import Feed
from tests.support import january_timestamp, make_sales_row

LONG_NAME = "Ångström-" * 200
BIG_ID, INT_MAX = 2**63 - 1, 2**31 - 1
DAY, NEXT_DAY = date(2022, 3, 1), date(2022, 3, 2)

CUSTOMERS = [
    (None,) * 7,
    (1, "K1", " Ada ", "Quill\t", " s ", "f", DAY),
    (1, "K1", "Ada", None, "Single", "Male", DAY),
    (1, "K0", "Undated", "Quill", "M", "M", None),
    (2, " k1 ", "ada", "Quil\t", None, None, DAY),
    (3, "K3", "Line\nbreak", 'Quote " and \\ and \\" and ,', "m", "x", DAY),
    (4, "K4", LONG_NAME, "🙂 Vale", "S", "M", DAY),
    (5, "K5", LONG_NAME[1:], "🙃 Vale", "S", "F", DAY),
    (6, "   ", "   ", "Ends with \\", "S", "M", date(1500, 1, 1)),
    (-BIG_ID, "K4", "#", "\r\n", "S", "M", date(9999, 12, 31)),
    (BIG_ID, None, None, None, None, None, None),
]
PRODUCTS = [
    (None,) * 7,
    (None,) * 7,
    (1, "ZZ-AA-P1", " Padded", None, "r ", None, DAY),
    (2, "ZZ-AA-P1", "Twin", -1, "M", DAY, None),
    (2, "ZZ-AA-P1", "Twin", -1, "M", DAY, None),
    (3, "ZZ-BB-P1", "Moved", INT_MAX, "x", NEXT_DAY, None),
    (4, "ZZ", "Short key", 0, "S", DAY, None),
    (5, "ZZ-AA-P2", "Undated", 5, "T", None, None),
    (6, "ZZ-AA-P2", "Undated too", 6, "T", None, None),
    (BIG_ID, "ZZ-AA-" + "L" * 150, LONG_NAME, 7, None, date(9999, 12, 31), None),
]
SALES = [
    (None,) * 9,
    ("O1", *(None,) * 8),
    make_sales_row("O2"),
    make_sales_row("O2"),
    make_sales_row("O2", "P2", 2, order_dt=20220301, sales=1, quantity=49, price=None),
    make_sales_row("o2", "P1 ", BIG_ID, order_dt=20230231, ship_dt=0, due_dt=-2023011),
    make_sales_row(
        "O3",
        customer=4,
        order_dt=20230228,
        sales=None,
        quantity=INT_MAX,
        price=-INT_MAX - 1,
    ),
    make_sales_row("O3", customer=5, order_dt=20230301, quantity=-2, price=0),
    make_sales_row(
        "O4", customer=-BIG_ID, order_dt=10000101, ship_dt=None, due_dt=99991231
    ),
    make_sales_row(
        "O5", "L" * 100, 3, order_dt=99991231, ship_dt=INT_MAX, due_dt=20241301
    ),
    make_sales_row("O6", "P9", 9, quantity=0, price=None),
    make_sales_row("O7", "P9", 99, order_dt=20241220, ship_dt=20241220),
]
FILES = {
    (Feed.SALES, "blank header.csv"): [
        "",
        "O1,P1,1,20240110,20240111,20240112,+20,2,-10",
        " \t",
        "#,,,,,,,,",
        "O2",
    ],
    (Feed.SALES, "_hidden/odd:name%.csv"): [
        "x",
        'O3,"a,\\"b",9223372036854775808, 7,1.0,2147483648,"5","",1e3,,',
    ],
    (Feed.DEMOGRAPHICS, "dates.csv"): [
        " gen , CID,bdate",
        "A,2023-02-30,",
        "B,31/12/2022,",
        "C,2024,",
        "D,0001-01-01",
    ],
    (Feed.LOCATIONS, "header only.csv"): ["cid,country"],
    ("unknown_feed", "stray.csv"): ["a,b", "1,2"],
}
_LINES = [
    (*file, line_number, text)
    for file, lines in FILES.items()
    for line_number, text in enumerate(lines, 1)
]

EDGE_CASE_ROWS = {
    Feed.CUSTOMERS: CUSTOMERS,
    Feed.PRODUCTS: PRODUCTS,
    Feed.SALES: SALES,
    Feed.DEMOGRAPHICS: [
        (None, None, None),
        ("NASK1", date(2025, 1, 1), "male "),
        ("K1", date(2025, 1, 2), "F"),
        ("NASNASK3", date(1923, 12, 31), " "),
        ("nasK3", date(1924, 1, 1), None),
        ("NASK4", date(2004, 2, 29), "f"),
        ("NASK5", date(2004, 2, 29), "f"),
        ("NAS" + "9" * 120, None, "M"),
    ],
    Feed.LOCATIONS: [
        (None, None),
        ("K-1", "USA "),
        ("K-1", "USA "),
        ("K--4", "de"),
        ("K–5", " Peru "),
        ("-", " "),
    ],
    Feed.CATEGORIES: [
        (None,) * 4,
        ("ZZ_AA", None, " ", "Yes"),
        ("ZZ_BB", "B", "b", None),
        ("ZZ_BB", "B", "b", None),
    ],
    DELIVERY_TABLES[Feed.CUSTOMERS]: [
        *((*record, january_timestamp(15)) for record in CUSTOMERS),
        (1, "K1", "Newer", "Quill", "M", "F", NEXT_DAY, january_timestamp(2)),
        (2, "K2", "Stale", "Quil", "M", "F", date(2020, 1, 1), january_timestamp(20)),
        (9, None, None, None, None, None, None, january_timestamp(20)),
        (9, "K9", "Late", "Comer", "S", "M", DAY, january_timestamp(3)),
    ],
    DELIVERY_TABLES[Feed.PRODUCTS]: [
        (None, "ZZ-AA-P9", "No id", 1, "M", DAY, None, january_timestamp(16)),
        (3, "ZZ-AA-P2", "Moved again", 3, "M", DAY, None, january_timestamp(2)),
        (3, None, "Lost its key", 3, "M", DAY, None, january_timestamp(20)),
        (3, None, "Lost its key", 3, "M", DAY, None, january_timestamp(20)),
        (
            7,
            "ZZ-AA-P1",
            "Backdated",
            2,
            "M",
            date(2021, 1, 1),
            None,
            january_timestamp(14, 23),
        ),
    ],
    DELIVERY_TABLES[Feed.SALES]: [
        *((*line, january_timestamp(4)) for line in SALES),
        (*make_sales_row("O4"), january_timestamp(15)),
        (*make_sales_row("O5", order_dt=0), january_timestamp(27)),
        (*make_sales_row("O5", order_dt=0), january_timestamp(27)),
    ],
    LINE_ARCHIVE: [(-position, *line) for position, line in enumerate(_LINES, 1)],
}
