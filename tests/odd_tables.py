"""Generate a small test dataset with ties, nulls, skewed keys and boundary values for every rule.

All data is synthetic, including the deliberately corrupted text and CSV records.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from emberline.functions.text import MISSING_TOKENS
from emberline.schema import DECIMAL, FIELD_NAMES, FIELD_TYPES, RAW_TYPES, TIMESTAMP
from emberline.streaming.landing import CHANGE_TYPES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    DECIMAL: pa.decimal128(38, 9),
    TIMESTAMP: pa.timestamp("us"),
}

FEED_TYPES = {
    "row_id": "bigint",
    "drop_at": TIMESTAMP,
    **dict.fromkeys(FIELD_NAMES, "string"),
}

TABLE_TYPES = {
    "incident_store": RAW_TYPES,
    "incident_feed": FEED_TYPES,
    "full_extract": FEED_TYPES,
    "incident_changes": CHANGE_TYPES,
    "csv_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": TIMESTAMP,
        "header_text": "string",
    },
    "csv_lines": {"line_id": "bigint", "file_id": "bigint", "record_text": "string"},
    "archive_fact": {
        "incident_number": "string",
        "exposure_number": "int",
        "incident_time_key": "bigint",
        "district_key": "string",
        "battalion_key": "string",
        **dict.fromkeys(("number_of_alarms", "suppression_units", "ems_units"), "int"),
        **dict.fromkeys(
            ("primary_situation", "property_use", "station_area"), "string"
        ),
        **dict.fromkeys(("zipcode", "city_name", "geo_point"), "string"),
        "incident_date": "date",
        **dict.fromkeys(("alarm_dttm", "arrival_dttm", "close_dttm"), TIMESTAMP),
        **dict.fromkeys(("data_as_of_dttm", "data_loaded_at_dttm"), TIMESTAMP),
    },
    "archive_dim_time": {"time_key": "bigint", "date_day": "date"},
    "archive_dim_district": {"district_key": "string", "district_name": "string"},
    "archive_dim_battalion": {"battalion_key": "string", "battalion_name": "string"},
}

# The first load timestamp falls in the Los Angeles daylight saving gap (02:00 to 03:00).
LAST_LOAD_TIME = datetime(2025, 3, 8, 2, 30)
LOAD_TIMESTAMPS = [
    LAST_LOAD_TIME + timedelta(days, microseconds=250 * (days == 3))
    for days in (1, 2, 3)
]

EDGE_CASE_TEXTS = [
    "plain",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    " padded\t",
    "#hash",
    "NA",
    "",
    "é",
    "😀",
    "ｚ",
]
EDGE_CASE_NUMBERS = [
    "3.0",
    "+3",
    "1e3",
    "1000e-3",
    ".5",
    "5.",
    "-0",
    "1,000",
    "3.5",
    "3000000000",
    "1e40",
    "2147483647",
    "-2147483649",
    "0.0000000005",
    "-1.0000000005",
    "٣",
    "1 2",
    "0x1",
    "1d",
]
EDGE_CASE_TIMESTAMPS = [
    "2025/3/9 2:30:0 am",
    "2025/03/09 12:00:00 AM",
    "2025/03/09 13:00:00 PM",
    "2023/02/30",
    "2025/03/09 00:10:00 AM",
    "2025/003/09",
    "2025/3/9",
    "25/3/9",
    "2025/03/09  01:00:00 AM",
    "2025/03/09 01:60:00 AM",
    "2025-03-09",
    "2025/02/29 01:00:00 PM",
]
EDGE_CASE_POINTS = [
    "POINT (0 0)",
    "POINT (181 5)",
    "POINT EMPTY",
    "POINT (1 2)\n",
    "POINT (1e1 2)",
    "POINT (179.9995 10)",
    "POINT (-179.9995 10)",
    "POINT (10 89.9995)",
    "POINT (-170 89.9995)",
]

MALFORMED_RECORDS = [
    "",
    " \t",
    '1,0,"never closed',
    '"a"b,0',
    "8",
    "9,0",
    '5,0,5" hose',
]
NFD_ADDRESS = "2 Alle\N{COMBINING ACUTE ACCENT}e"

FIELD_VALUE_CHOICES = {
    "battalion": ["B1"] * 8 + ["B2", "B2", "b1", "B 1", "Ｂ1", "", 'B,"3"\n'],
    "supervisordistrict": ["1"] * 6 + ["01", "2", "10", ""],
    "address": ["1 Terminal Way"] * 5
    + ["1 terminal way", "2 Allée", NFD_ADDRESS, "--", "!"],
    "primarysituation": [
        "111 Fire",
        "111 fire",
        "140 Brush",
        "700 False",
        " 1",
        *EDGE_CASE_TEXTS,
    ],
    "propertyuse": ["home", "shop"],
    "heatsource": ["hob", "hob", "match"],
    "stationarea": ["S1", "S1", "S2", ""],
}


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are empty."""
    for name, types in TABLE_TYPES.items():
        schema = pa.schema(
            {column: ARROW_TYPES[type_name] for column, type_name in types.items()}
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=50)
    return data_dir


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def build(self) -> dict[str, list[dict]]:
        tables = {
            "incident_store": self.store(),
            "incident_feed": self.feed(),
            "incident_changes": self.changes(),
            **self.deliveries(),
            **self.archive(),
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables | {"full_extract": self.full_extract(tables["incident_store"])}

    def pick(self, *values):
        return self.random.choice(values)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def record(self, base_time: datetime) -> dict:
        row = {}
        for name, type_name in FIELD_TYPES.items():
            if type_name == "string":
                row[name] = self.pick(*FIELD_VALUE_CHOICES.get(name, EDGE_CASE_TEXTS))
            elif type_name == DECIMAL:
                row[name] = Decimal(
                    self.pick("0", "1e-9", "-12.5", "9" * 20 + ".123456789")
                )
            else:
                row[name] = self.pick(0, 1, 2, 3, 3, 7, -1, 2**31 - 1)
        alarm_time = base_time - timedelta(
            days=self.pick(0, 0, 0, 0, 1, 2, 30, 31, 70, 365, 366, 730),
            minutes=self.pick(0, 15, 30, 45, 60, 300),
            microseconds=self.pick(0, 0, 0, 1, 999_999),
        )
        duration = timedelta(seconds=self.pick(-9, 0, 0.4, 900, 1800, 3600, 2e6, 4e7))
        lon, lat = (self.random.randrange(-4, 5) / 1000 for _ in range(2))
        row |= {
            "id": str(self.random.randrange(2000)),
            "callnumber": self.random.randrange(3000),
            "incidentdate": alarm_time.date() - timedelta(self.pick(0, 0, 0, 1)),
            "alarmdttm": alarm_time,
            "arrivaldttm": alarm_time
            + timedelta(seconds=self.pick(-5, 0, 0.5, 59.9, 300, 301, 9e5)),
            "closedttm": alarm_time + duration,
            "data_as_of": base_time
            - timedelta(days=self.pick(-0.5, 0, 0.5, 0.5, 1, 1.5)),
            "data_loaded_at": self.pick(
                *EDGE_CASE_TIMESTAMPS, " 2025/03/09 02:15:00 AM\xa0"
            ),
            "point": (
                self.pick(*EDGE_CASE_POINTS)
                if self.chance(0.3)
                else f"POINT ({lon:.3f} {lat:.3f})"
            ),
        }
        row = {name: value for name, value in row.items() if not self.chance(0.08)}
        number = self.random.randrange(300)
        return row | {
            "incidentnumber": f"{number:03d}",
            "exposurenumber": self.pick(0, 0, 0, 1, 3),
        }

    def delivered(self, load_time: datetime) -> dict:
        """Generate an incoming record. About a third share one key to simulate skew."""
        hot_key = (
            {"incidentnumber": "007", "exposurenumber": 0} if self.chance(1 / 3) else {}
        )
        return self.record(load_time) | hot_key

    def as_text(self, row: dict) -> dict:
        text_row = {}
        for name, type_name in FIELD_TYPES.items():
            value = row.get(name)
            if value is None or self.chance(0.02):
                text = self.pick(None, " nan ", " NA ", "\xa0", "none", *MISSING_TOKENS)
            elif type_name != "string" and self.chance(0.1):
                text = self.pick(
                    *(
                        EDGE_CASE_TIMESTAMPS
                        if isinstance(value, date)
                        else EDGE_CASE_NUMBERS
                    )
                )
            elif isinstance(value, date):
                text = value.strftime(
                    "%Y/%m/%d" + " %I:%M:%S %p" * (type_name == TIMESTAMP)
                )
            else:
                text = str(value)
            text_row[name] = f"\t{text}\u3000" if text and self.chance(0.1) else text
        return text_row

    def store(self) -> list[dict]:
        ages = [timedelta(0), timedelta(1), timedelta(1, 1), timedelta(1, 0.5)]
        rows = (
            self.record(LAST_LOAD_TIME)
            | {"data_loaded_at_dttm": LAST_LOAD_TIME - self.pick(*ages)}
            for _ in range(350)
        )
        return list(
            {
                (row["incidentnumber"], row["exposurenumber"]): row for row in rows
            }.values()
        )

    def feed(self) -> list[dict]:
        # The second batch contains only stale updates, so it loads no rows.
        update_times = [
            LOAD_TIMESTAMPS[0],
            LAST_LOAD_TIME - timedelta(9),
            LOAD_TIMESTAMPS[2],
        ]
        rows = [
            self.as_text(self.delivered(updated_at))
            | {"drop_at": load_time, "row_id": i - 1000 * batch}
            for batch, (load_time, updated_at) in enumerate(
                zip(LOAD_TIMESTAMPS, update_times)
            )
            for i in range(90)
        ]
        valid_key = {"incidentnumber": "x", "exposurenumber": "0"}
        return [
            *rows,
            valid_key | {"row_id": 5000, "drop_at": LOAD_TIMESTAMPS[2] + timedelta(1)},
        ]

    def full_extract(self, stored_rows: list[dict]) -> list[dict]:
        """Generate an extract of most stored records, with some duplicates and new records."""
        rows = self.random.choices(stored_rows, k=400) + [
            self.delivered(LOAD_TIMESTAMPS[0]) for _ in range(40)
        ]
        return [
            self.as_text(row)
            | {"row_id": row_id, "drop_at": self.pick(*LOAD_TIMESTAMPS[:2])}
            for row_id, row in enumerate(rows)
        ]

    def changes(self) -> list[dict]:
        rows = [
            self.delivered(batch_time)
            | {"batch_at": batch_time, "change_id": i - 1000 * batch}
            for batch, batch_time in enumerate([LAST_LOAD_TIME, *LOAD_TIMESTAMPS[1:]])
            for i in range(90)
        ]
        for row in self.random.sample(rows, 20):
            row |= self.pick(
                {"battalion": "B9"}, {"supervisordistrict": "99"}, {"closedttm": None}
            )
        resent_rows = [
            rows[n] | {"change_id": 500 + n, "batch_at": LOAD_TIMESTAMPS[2]}
            for n in range(9)
        ]
        return rows + resent_rows + self.random.sample(rows, 30)

    def deliveries(self) -> dict[str, list[dict]]:
        fields = list(FIELD_NAMES)
        reversed_quoted_names = ",".join(
            f'"{name},\n"' for name in reversed(fields[:-1])
        )
        files = [
            (fields, ",".join(name.upper() for name in fields)),
            (fields, None),
            (fields, ",".join([*fields, "Surplus"])),
            (fields, ",".join([*fields, "I D", "(%)"])),
            (fields, '"incidentnumber"x,exposurenumber'),
            (fields[::-1], f"\N{BYTE ORDER MARK}{fields[-1]},{reversed_quoted_names}"),
            (fields[:30], ",".join(fields[:30])),
            (fields, "  "),
        ]
        lines = []
        for file_id, (names, header) in enumerate([*files, (fields, "unknown file")]):
            records = [
                self.csv_record(names, LOAD_TIMESTAMPS[file_id // 3]) for _ in range(70)
            ]
            records[40:40] = [header or "", *MALFORMED_RECORDS]
            lines += [{"file_id": file_id, "record_text": text} for text in records]
        return {
            "csv_files": [
                {
                    "file_id": n,
                    "file_name": "same name.csv",
                    "received_at": LOAD_TIMESTAMPS[n // 3],
                    "header_text": header,
                }
                for n, (_, header) in enumerate(files)
            ],
            "csv_lines": [
                line | {"line_id": line_id} for line_id, line in enumerate(lines)
            ],
        }

    def csv_record(self, names: list[str], load_time: datetime) -> str:
        text_row = self.as_text(self.delivered(load_time))
        cells = [text_row[name] or "" for name in names]
        cells = self.pick(*[cells] * 12, cells[:14], [*cells, ""])
        return ",".join(
            (
                '"' + cell.replace('"', '""') + '"'
                if set(cell) & set('",\n\r') or self.chance(0.05)
                else cell
            )
            for cell in cells
        )

    def archive(self) -> dict[str, list[dict]]:
        keys = [None, "", "a", "A", "b", "c"]
        names = [None, "", "North", "South"]
        days = [None, date(2011, 12, 31), date(2012, 1, 1), date(2013, 5, 5)]
        return {
            "archive_fact": [
                {
                    "incident_number": self.pick(
                        None, "1", "01", *map(str, range(2, 20))
                    ),
                    "exposure_number": self.pick(None, 0, 0, 1),
                    "incident_time_key": self.pick(None, *range(8)),
                    "district_key": self.pick(*keys, "lost"),
                    "battalion_key": self.pick(*keys, "lost"),
                    "primary_situation": self.pick(None, *EDGE_CASE_TEXTS[-4:]),
                    "suppression_units": self.pick(None, -1, 0, 2, 2**31 - 1),
                    "incident_date": self.pick(*days),
                }
                for _ in range(120)
            ],
            "archive_dim_time": [
                {"time_key": self.pick(None, *range(6)), "date_day": self.pick(*days)}
                for _ in range(10)
            ],
            "archive_dim_district": [
                {"district_key": self.pick(*keys), "district_name": self.pick(*names)}
                for _ in range(8)
            ],
            "archive_dim_battalion": [
                {"battalion_key": self.pick(*keys), "battalion_name": self.pick(*names)}
                for _ in range(8)
            ],
        }
