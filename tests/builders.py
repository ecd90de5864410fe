"""Builders for small test inputs. All rows and files are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pinwatch.operators.feed_rows import union_feeds
from pinwatch.operators.panel import with_feed_totals, score_panel
from pinwatch.schemas import FEEDS, INPUT_TABLES, MEASURES, ColumnTypes

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_RECEIVED_AT = datetime(2025, 4, 1)


def make_arrow_table(column_types: ColumnTypes, rows) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as `a bigint, b string`."""
    column_types = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(make_arrow_table(column_types, rows))


def tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    rows = map(tuple, result.select(*(columns or result.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_raw_row(
    date_text, pincode, *counts, remark=None, received=DEFAULT_RECEIVED_AT
) -> tuple:
    """Build one raw feed row."""
    return (date_text, pincode, *counts, remark, received)


def make_feed_rows(spark: SparkSession, **feeds) -> DataFrame:
    """Build a unioned feed DataFrame from lists of `make_raw_row` rows, keyed by feed name."""
    tables = {
        name: make_arrow_table(feed.layout, feeds.get(name, []))
        for name, feed in FEEDS.items()
    }
    return union_feeds(
        {name: spark.createDataFrame(table) for name, table in tables.items()}
    )


def month(pincode, name="2025-03", **measures) -> tuple:
    """Build one pincode-month row for `make_scored_panel`; omitted measures default to 0."""
    return (pincode, name, *(measures.get(measure, 0) for measure in MEASURES))


def make_scored_panel(spark: SparkSession, month_rows) -> DataFrame:
    """Build a scored panel from `month` rows."""
    schema = "pincode bigint, month string, " + ", ".join(
        f"{name} bigint" for name in MEASURES
    )
    return score_panel(with_feed_totals(frame(spark, schema, month_rows)))


def add_file(folder: Path | str, table: str, rows) -> None:
    """Append one Parquet part file to a table in a data folder."""
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    part_number = len(list(path.iterdir()))
    pq.write_table(
        make_arrow_table(INPUT_TABLES[table], rows),
        path / f"part-{part_number}.parquet",
    )


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to a data folder; omitted tables are written empty."""
    for table, rows in {**dict.fromkeys(INPUT_TABLES, ()), **tables}.items():
        add_file(folder, table, rows)
    return str(folder)


def write_months(folder: Path, month_rows, **tables) -> str:
    """Write a data folder whose feeds aggregate to the given `month` rows."""
    for feed in FEEDS.values():
        measure_indices = [MEASURES.index(measure) for measure in feed.measures]
        tables[feed.table] = [
            make_raw_row(
                f"{year_month}-01",
                pincode,
                *(measures[index] for index in measure_indices),
            )
            for pincode, year_month, *measures in month_rows
        ]
    return write_tables(folder, **tables)


# Synthetic dates that are intentionally invalid.
BAD_DATES = [
    None,
    "",
    "   ",
    "\t01-03-2025",
    "01-03-2025\n",
    "31-02-2025",
    "29-02-1900",
    "00-03-2025",
    "01-13-2025",
    "01-03-0999",
    "01-03-25",
    "01-03/2025",
    "001-03-2025",
    "1 -03-2025",
    "2025-3-1",
    "2025/03/01",
    "2025-03-01T00",
    "+025-03-01",
    "١٢-٠٥-٢٠٢٥",
    "17-08-2025 approx",
]

# Synthetic delivery files with intentional defects.
EDGE_CASE_FILES = [
    (
        "biometric",
        "date,pincode,bio_age_5_17,bio_age_17_\n01-03-2025,1,2,3\n1/3/2025,1.0,12.0, 4 ",
    ),
    (
        "biometric",
        "date,pincode,bio_age_5_17,bio_age_17_\n01-03-2025,1,2,3\n1/3/2025,1.0,12.0, 4 ",
    ),
    (
        "enrolment",
        "date,pincode,bio_age_5_17,bio_age_17_\n01-03-2025,1,2,3\n1/3/2025,1.0,12.0, 4 ",
    ),
    (
        "demographic",
        '\N{BYTE ORDER MARK}\r\n"demo_age_17_",note,"pincode",date,demo_age_5_17,date\r\n'
        '5,"a, ""b"", c",2,2025-04-30,"",x\r\n\r\n'
        '"1,5",,2,30-04-2025,1,\r\n'
        "demo_age_17_,note,pincode,date,demo_age_5_17,date\n"
        "1,,,30-04-2025,1,\n1,,2,31-04-2025,1,\n1,,2,,1,\n-1,,,never,1,\n"
        "1,,2,30-04-2025,1\n1,,2,30-04-2025,1,,\n \n"
        "1234567890123456,,2,30-04-2025,1,\n1.00,,2,30-04-2025,1,\n1e3,,2,30-04-2025,1,\n"
        f'007,"{"long, " * 5000}",123456789012345,30-04-2025,,\n',
    ),
    ("enrolment", "age_0_5,age_5_17,age_18_greater,pincode,date\n1,2,3,4,05-06-2025\n"),
    ("enrolment", "age_0_5,age_5_17,age_18_greater,pincode,date\n1,2,3,4,05-06-2025\r"),
    ("enrolment", "age_0_5,age_5_17,age_18_greater,pincode,date"),
    ("biometric", "date, pincode,bio_age_5_17,bio_age_17_\n01-03-2025,1,2,3"),
    ("biometric", "Date,pincode,bio_age_5_17,bio_age_17_\n01-03-2025,1,2,3"),
    ("iris/scan", "date,pincode,bio_age_5_17,bio_age_17_\n01-03-2025,1,2,3"),
    ("", "date,pincode\n01-03-2025,77"),
    ("biometric", "\n\r\n"),
    ("biometric", ""),
    ("biometric", ""),
    ("biometric", None),
    ("biometric", None),
]

# Synthetic biometric export lines, mapped to their expected rejection reason (None if valid).
EXPORT_HEADER = "date,office,pincode,bio_age_5_17,bio_age_17_,remark"
EXPORT_LINES = {
    '01-03-2025,A,1,1,0,"never closed, sorry': None,
    '01-03-2025,5" scanner,1, 10 ,0.0,': None,
    '"1/3/2025","A, ""B""","1","100","",': None,
    '01-03-2025,"never closed,1,7,7,': "malformed",
    "01-03-2025,A,1,7": "malformed",
    "01-03-2025,A,1,1,200,300,": "malformed",
    "01-03-2025,A,1,few,7,": "bad_number",
    "01-03-2025,A,1,1.5,7,": "bad_number",
    "01-03-2025,A,1,1.0.0,7,": "bad_number",
    "01-03-2025,A,1,-7,7,": "bad_number",
    "01-03-2025,A,PIN 1,7,7,": "bad_number",
    "31-02-2025,A,1,7,7,": "invalid_date",
    "01-03-2025,A,,7,7,": "missing_pincode",
}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every input table. Pincode pairs share data to force ties at cutoffs."""
    rng = random.Random(7)
    pincode_pairs = [(-5, 2**62), *((pincode, pincode + 1000) for pincode in range(30))]
    days = [date(2025, 3, 1) + timedelta(days=offset) for offset in range(0, 340, 9)]
    tables = {
        feed.table: _make_edge_case_feed(rng, len(feed.bands), pincode_pairs, days)
        for feed in FEEDS.values()
    }
    corrections = [
        (
            correction_id,
            rng.choice([*FEEDS, *FEEDS, "Biometric"]),
            rng.choice([None, 0, 1, 2, 3, 500]),
            rng.choice([None, *days[:12]]),
            rng.choice(["replace", "replace", "withdraw", "withdraw", "pending"]),
            *(rng.choice([None, 0, 7, 900]) for _ in range(3)),
            DEFAULT_RECEIVED_AT + timedelta(days=rng.randrange(2)),
        )
        for correction_id in range(400)
    ]
    directory_pincodes = [
        pincode for pair in pincode_pairs[:-3] for pincode in pair
    ] + [4040]
    district_ids = [1, 1, 1, 1, 2, 2, 3, 99, None]
    return {
        **tables,
        "feed_files": [
            (100 - index, feed, "export.csv", DEFAULT_RECEIVED_AT, text)
            for index, (feed, text) in enumerate(EDGE_CASE_FILES)
        ],
        "export_lines": [
            (index, "biometric", line)
            for index, line in enumerate([*EXPORT_LINES, None, "", EXPORT_HEADER])
        ],
        "feed_corrections": corrections + corrections[:50],
        "pincode_directory": [
            (pincode, rng.choice(district_ids), rng.choice([None, " Été "]))
            for pincode in directory_pincodes
        ],
        "districts": [
            (1, "North", "unknown"),
            (2, "North", None),
            (3, None, "East"),
            (4, "X", "Y"),
        ],
    }


def _make_edge_case_feed(
    rng: random.Random, num_bands: int, pincode_pairs, days
) -> list[tuple]:
    date_formats = ["{:%d-%m-%Y}", "{0.day}/{0.month}/{0.year}", " {:%Y-%m-%d}  "]
    ones = [1] * num_bands
    rows = [
        make_raw_row(date_text, rng.choice([None, 1]), *ones, remark=" Ünread ")
        for date_text in BAD_DATES
    ]
    rows += [
        make_raw_row(date_text, 9000, *ones)
        for date_text in ("1-1-1000", "10-10-1582", "29-02-2000")
    ]
    rows += [
        make_raw_row("01-03-2025", None, *ones),
        make_raw_row("01-03-2025", 9001, *[None] * num_bands),
    ]
    for pair in pincode_pairs:
        max_count = rng.choice([0, 3, 200, 200, 900])
        for day in rng.choices(days, k=rng.choice([0, 4, 25])):
            counts = [
                rng.choice([None, 0, *rng.choices(range(max_count + 1), k=4)])
                for _ in ones
            ]
            delay = timedelta(days=rng.choice([-2, 0, 1, 45, 61]))
            received = datetime.combine(day, datetime.min.time()) + delay
            for pincode in pair * rng.choice([1, 1, 1, 2]):
                date_text = rng.choice(date_formats).format(day)
                rows.append(
                    make_raw_row(date_text, pincode, *counts, received=received)
                )
    rng.shuffle(rows)
    return rows
