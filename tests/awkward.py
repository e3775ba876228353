"""Small input tables that are dense with edge cases.

All data is synthetic, including the model responses and the deliberately malformed text.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAN = float("nan")
START = datetime(2024, 3, 1, 10)

DATES = (
    *(
        "2024-04-04",
        "2024-4-5",
        " 2024-04-06\t",
        "2024-04-06 7:05",
        "2024-04-06T23:59:59",
        "2018-11-04 00:30",
    ),
    *(
        "2024/4/7",
        "4/8/2024",
        "13/04/2024",
        "20240409",
        "APRIL 10, 2024",
        "11 apr 2024",
        "11/4/2018",
    ),
    *(
        None,
        None,
        "",
        "soon",
        "2023-02-30",
        "2024-04",
        "4/5/24",
        "2024-04-06 24:00",
        "Apr 5, 2024",
        "0000-01-01",
    ),
)
NUMBERS = (
    *(
        "1",
        "2",
        "2",
        "3",
        "4",
        "4",
        "0.1",
        "0.2",
        "0.3",
        "1.015",
        "2.675",
        "2.665",
        "-0.001",
        "-0",
        "7.",
        ".5",
    ),
    *(
        "+3",
        " 4\xa0",
        "1.2e1",
        "317.0",
        "100",
        "-250.5",
        None,
        None,
        "12,50",
        "1d",
        "0x1p3",
        "NaN",
        "inf",
        " ",
    ),
)
TEXTS = (
    *(
        "  NEW york ",
        "New York",
        "o'drennagh",
        "quillby-on-tarn",
        "9th street",
        "\xa0вЕРЛОГРАД",
        "Évrancelle\t",
    ),
    *("a  b", "nan", " nan ", "NAN", "", None),
)
NUMERIC = "product_id store_id city_id quantity sale_amount discount holiday_flag precpt avg_temperature".split()

CSV_BODIES = (
    None,
    "",
    " \t\r\n\n",
    "\ufeff",
    "dt\n",
    '\ufeff" DT ",Sale Amount,Avg  Temperature\r\n2024-04-04,1,2\r\n\r\n \t\r\n,"2",warm\r\n4/5/2024\r\n',
    'Date,note,city\n2024-04-04,"a, ""b""\r\nc",o\'fallon\n2024-04-04,5" nail,"NA"\n"2024-04-05"x,"",N/A\n""\n',
    'dt,note\n2024-04-04,"never closed\n2024-04-05,x\n',
    'dt,note\n2024-04-04,"ends in a pair""',
    "dt,a\n2024-04-04,1,\n",
    "dt,Date\n2024-04-04,2024-04-04\n",
    "a b,A_B,dt\n1,2,3\n",
    "day,sale_amount\n2024-04-04,1\n",
    "dt,quantity\nsoon,1\nlater,2",
    "sale_amount,dt,hours_sale,shelf\n1,bad,[0],3\n2,2024-04-04,[0],\n"
    "2,2024-04-04,[0] ,3\n2,2024-04-04,[1],3\n900,,x,3\n",
    "dt,discount,city\n2024-04-04 09:00,none,1\n2024-04-04 10:00,0.50,2\n2024-04-04 10:00,0.5,2\n",
    "dt,note\n2024-04-04,lone\rreturn\n,\n",
)
NARRATIVES = (
    "### Weekly Performance Report\n**Executive Summary**\n- Sales Highlights:\n---\n- Product **7** led\n\n"
    "#### 👥 Consumer Behavior\n### External Influences\n-5% in city 0\n**Performance** Report",
    "Executive Summary\r\nSales Highlights::\r\n\xa0\r\n· · Consumer Behavior now\r\nExternal Influences\r\n"
    "    Strategic Recommendations\r\n`PRODUCT 1` and product `2`.0, byproduct 3, product  4, product 1",
    "Sales Highlights\nExecutive Summary\n** **\n***a** `b` `c\n# ## x:\nproduct 1234567890123456789 product 099",
    "Returns took **-0.01**, about 0.0; city 3.0 and product 1.0 made 1,234.50, up 12.5% or 0.125. So 0.01.",
    "---",
    "",
)
INSIGHT_KEYS = (
    "llm-insights/weekly/report_2024-01-03.json",
    "llm-insights/monthly/report_2024-01.json",
    "llm-insights/bi-WEEKLY/report_report_x.json.json/more",
    "llm-insights//",
    "llm-insights/readme.json",
)
OBJECT_KEYS = (
    *INSIGHT_KEYS,
    "raw/",
    "raw/x/raw_É_1.csv",
    "retail-cleaned-data/dt=2024-4-4/cleaned_2024-04-05_10-00-00_2024-04-04_é_1.csv",
    "raw/a.csv",
    "retail-cleaned-data/dt=2024-04-04/",
    "retail-cleaned-data/dt=/a",
    "Retail-cleaned-data/dt=1/a",
    "retail-cleaned-data/dt=2024-04-04/a.csv",
    "retail-cleaned-data/dt=2024-04-04/b/c",
    "retail-cleaned-data/dt=?//",
    "actual-sales/weekly/actual_2024-01-03.csv",
    "actual-sales/monthly/actual_2024-01.csv",
    "actual-sales/weekly/a_1.csv",
    "pdf-reports/weekly/Retail_Weekly_2024-01-03.pdf",
    "pdf-reports/monthly/Retail_Monthly_2024-01.pdf",
    "pdf-reports/weekly/Retail_Monthly_2024-01.pdf",
    "pdf-reports/monthly/biweekly.pdf",
    "pdf-reports/weekly/a.PDF",
    "pdf-reports/weekly/old/é_1.pdf.pdf",
    "pdf-reports/weekly/ｚ.pdf",
    "pdf-reports/weekly/😀.pdf",
    "pdf-reports/a.pdf",
)


def sales_history(rng: random.Random, num_rows: int = 900) -> list[dict]:
    """Generate sales starting on a Thursday, with a multi-week gap, tied amounts and skew towards one product."""
    days = [
        date(2023, 12, 28) + timedelta(offset)
        for offset in (*range(12), *range(70, 76), 125, 127)
    ]
    dt_values = [
        *map(str, days),
        "2024-1-3",
        "2024-3-08",
        None,
        "",
        "2023-02-30",
        "2024-01",
        "2024-01-4 ",
        "12024-1-03",
    ]
    rows = [
        {
            "source_file": f"store_{rng.randrange(12)}.csv",
            "loaded_at": datetime(2023, 12, 30)
            + timedelta(days=rng.choice((0, 2, 12, 123, 130))),
            "dt": rng.choice(dt_values),
            "sold_at": rng.choice((START, None)),
            "product_id": rng.choice((*range(1, 14), *[7] * 7, 2**40, None)),
            "store_id": rng.choice((1, 1, 1, 2, 3, 4, 5, None)),
            "city_id": rng.choice((*range(12), *[0] * 9, None)),
            "city": rng.choice(("Ivry", "ivry", ' a,"b"\n', "", None)),
            "quantity": rng.choice((1.0, NAN, None)),
            "sale_amount": rng.choice(
                (
                    *map(
                        Decimal, ("1.00", "1.01", "2.50", "0", "-1.00", "123456789.99")
                    ),
                    None,
                )
            ),
            "discount": rng.choice((0.0, -0.0, -0.1, 0.49, 0.5, NAN, None)),
            "holiday_flag": rng.choice((0.0, 0.89, 0.9, 1.0, NAN, None)),
            "precpt": rng.choice((0.0, 5.0, 5.01, 9.0, NAN, None)),
            "avg_temperature": rng.choice(
                (14.99, 15.0, 30.0, 30.01, float("inf"), NAN, None)
            ),
        }
        for _ in range(num_rows)
    ]
    sparse_date_rows = [
        rows[0] | {"dt": "2024-04-02", "sale_amount": None, "product_id": None},
        rows[0]
        | {
            "dt": "2024-04-16",
            "sale_amount": Decimal("-0.01"),
            "source_file": "once.csv",
        },
        rows[0]
        | {"dt": "2024-04-16", "sale_amount": Decimal("0"), "source_file": "once.csv"},
    ]
    return (
        rows
        + sparse_date_rows
        + rows[:40]
        + [row | {"source_file": "again.csv"} for row in rows[:20]]
    )


def upload_rows(
    rng: random.Random, numbers: tuple[str | None, ...] = NUMBERS
) -> list[dict]:
    """Generate uploads of 1 to 90 rows with duplicates. Row numbers have gaps of varying size and may be negative."""
    rows = []
    for upload_id, num_rows in enumerate((1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 12, 30, 90)):
        column_values = {
            name: rng.sample(numbers, rng.choice((1, 2, 5, len(numbers))))
            for name in NUMERIC
        }
        column_values |= {
            "dt": rng.choice((DATES, DATES, (None,) * 9 + DATES[:2], (None,))),
            "city": TEXTS,
            "channel": TEXTS,
        }
        column_values |= {
            "hours_sale": ("[0]", " [0]", "[1]", None),
            "hours_stock_status": (None, "nan"),
        }
        row_no, row = rng.choice((1, -(2**41))), {}
        for _ in range(num_rows):
            if not row or rng.random() > 0.3:
                row = {
                    name: rng.choice(choices) for name, choices in column_values.items()
                }
            row_no += rng.choice((1, 1, 1, 9, 2**14, 2**40))
            rows.append(row | {"source_file": f"raw/{upload_id}.csv", "row_no": row_no})
            rows[-1]["hours_sale"] = rng.choice(column_values["hours_sale"])
    rng.shuffle(rows)
    return rows


def insight_files(rng: random.Random) -> list[dict]:
    well_formed = [
        json.dumps(
            {
                "report_type": report_type,
                "report_date": day,
                "generated_on": timestamp,
                "llm_summary": text,
            },
            indent=indent,
        )
        for text in NARRATIVES
        for report_type, day, timestamp, indent in (
            ("weekly", "2024-01-03", "2018-11-04T00:30:00.5Z", 2),
            ("monthly", "2024-04", "2024-03-05T07:08:09Z", None),
            ("monthly", "2024-02", "2024-03-05 07:08:09", None),
        )
    ]
    edge_cases = [
        None,
        "",
        "null",
        "[]",
        '"text"',
        "{}",
        '{"llm_summary": 5, "report_type": ["weekly"], "more": {}}',
    ]
    malformed = [
        well_formed[0][:-9],
        well_formed[1] + " trailing",
        well_formed[1] + "}",
        f"[{well_formed[1]}]",
        well_formed[1].replace('"', "'"),
    ]
    bodies = well_formed * 2 + edge_cases + malformed
    rng.shuffle(bodies)
    return [
        {
            "version_id": version_id,
            "bucket_name": rng.choice("abcde"),
            "object_key": rng.choice(INSIGHT_KEYS),
            "written_at": START + timedelta(seconds=rng.randrange(3)),
            "body": body,
        }
        for version_id, body in enumerate(bodies)
    ]


def build_s3_notification(*objects: tuple[str | None, object]) -> str:
    records = [
        {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}
        for bucket, key in objects
    ]
    return json.dumps({"Records": records})


def storage_events(rng: random.Random) -> list[dict]:
    encoded_keys = (
        "retail-cleaned-data/dt%3D2024-04-04/a.csv",
        "raw%2Fcaf%C3%A9+1%2B2%2541",
        "llm-insights/100%/%zz%4",
        7,
        None,
    )
    payloads = [
        build_s3_notification((bucket, key))
        for bucket in ("a", "b", None)
        for key in (*encoded_keys, *OBJECT_KEYS[:12])
    ]
    payloads += [
        build_s3_notification(("a", "raw/1"), ("a", None), ("c", encoded_keys[0])),
        payloads[0][:-3],
        payloads[0] + "x",
    ]
    payloads += [
        None,
        "{}",
        '{"Records": []}',
        '{"Records": {}}',
        '{"Records": [null, 1, {"s3": "x"}]}',
    ]
    rows = [
        {
            "event_id": event_id,
            "sent_at": START + timedelta(days=rng.randrange(20)),
            "payload": payload,
        }
        for event_id, payload in enumerate(payloads)
    ]
    return rows + rows[::3]


def model_calls(rng: random.Random) -> list[dict]:
    def build_response(*contents: object, reason: str = "stop") -> str:
        choices = [
            {"finish_reason": reason, "message": {"content": content}}
            for content in contents
        ]
        return json.dumps(
            {"choices": choices, "usage": {"prompt_tokens": 10, "completion_tokens": 3}}
        )

    responses = (
        build_response("first", "second"),
        build_response("cut", reason="length"),
        build_response(""),
        build_response(None),
        build_response(5),
        build_response(),
    )
    rows = [
        {
            "call_id": call_id,
            "run_id": rng.randrange(3),
            "bucket_name": rng.choice("abcdex"),
            **rng.choice(
                (
                    {"report_type": "weekly", "report_date": "2024-01-03"},
                    {"report_type": "monthly", "report_date": "2024-01"},
                )
            ),
            "model_rank": rng.randint(1, 3),
            "called_at": START + timedelta(seconds=rng.choice((0, 1, 2, 2.25, 9))),
            "error_text": rng.choice((None, None, "", f"error {call_id}")),
            "response": rng.choice(
                (*responses, responses[0], responses[0][:-2], "{}", None)
            ),
        }
        for call_id in range(110)
    ]
    return rows + rows[::4]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    mailing_time = datetime(2024, 6, 21, 10)
    timestamps = [
        mailing_time - timedelta(days=days, microseconds=offset)
        for days in (0, 7, 30)
        for offset in (-1, 0, 1)
    ]
    return {
        "sales_history": sales_history(rng),
        "upload_rows": upload_rows(rng),
        "upload_files": [
            {
                "file_id": file_id,
                "object_key": rng.choice(
                    ("raw/north/raw_Straw_Région.CSV", "till+web 1.csv")
                ),
                "uploaded_at": datetime(2018, 11, 4, 0, 30, 0, 999)
                + timedelta(days=file_id % 5),
                "body": body,
            }
            for file_id, body in enumerate(CSV_BODIES * 2)
        ],
        "bucket_objects": [
            {
                "bucket_name": bucket,
                "object_key": key,
                "size_bytes": rng.randrange(9),
                "last_modified": rng.choice(timestamps),
            }
            for bucket in "abcdef"
            for key in OBJECT_KEYS
            if rng.random() < 0.8
        ],
        "catalog_partitions": [
            {"bucket_name": bucket, "dt": day, "registered_at": timestamps[4]}
            for bucket in "acdz"
            for day in ("2024-04-04", "2024-4-4", "")
        ],
        "storage_events": storage_events(rng),
        "insight_files": insight_files(rng),
        "model_calls": model_calls(rng),
    }
