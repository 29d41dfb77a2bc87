"""Brute-force reference implementations of exact queries that are hard to express in SQL."""

import hashlib
import itertools
import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator
from datetime import timedelta
from fractions import Fraction


def position(row: dict) -> tuple[Fraction, Fraction] | None:
    match = re.fullmatch(
        r"POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)", row["point"] or ""
    )
    lon, lat = map(Fraction, match.groups()) if match else (0, 0)
    return (lon, lat) if abs(lon) <= 180 and abs(lat) <= 90 and (lon or lat) else None


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def _pairs_with_same_value(
    records: list[dict], column: str
) -> Iterator[tuple[dict, dict]]:
    groups = defaultdict(list)
    for row in records:
        if row[column] is not None:
            groups[row[column]].append(row)
    for rows in groups.values():
        yield from itertools.combinations(rows, 2)


def linked_incident_groups(records: list[dict]) -> list[tuple]:
    def is_within_time_window(pair: tuple[dict, dict]) -> bool:
        alarm_times = [row["alarmdttm"] for row in pair]
        return all(alarm_times) and max(alarm_times) - min(alarm_times) <= timedelta(
            minutes=15
        )

    address_pairs = filter(
        is_within_time_window, _pairs_with_same_value(records, "address")
    )
    edges = (
        (left["incidentnumber"], right["incidentnumber"])
        for left, right in (
            *_pairs_with_same_value(records, "callnumber"),
            *address_pairs,
        )
    )
    groups = components((row["incidentnumber"] for row in records), edges)
    return [(incident, min(group), len(group)) for incident, group in groups.items()]


def events_per_year(records: list[dict]) -> list[tuple]:
    event_ids = {
        incident: group_id for incident, group_id, _ in linked_incident_groups(records)
    }
    incidents_by_year = defaultdict(list)
    for row in records:
        if None not in (
            row["incidentdate"],
            row["supervisordistrict"],
            row["battalion"],
        ):
            incidents_by_year[row["incidentdate"].year].append(row["incidentnumber"])
    return [
        (
            year,
            len(incidents),
            len(set(incidents)),
            len({event_ids[incident] for incident in incidents}),
        )
        for year, incidents in incidents_by_year.items()
    ]


def hotspot_regions(records: list[dict]) -> list[tuple]:
    points = filter(
        None, (position(row) for row in records if row["exposurenumber"] == 0)
    )
    cell_counts = Counter(
        (math.floor(lon * 500), math.floor(lat * 500)) for lon, lat in points
    )
    dense_cells = [
        cell
        for cell, count in cell_counts.items()
        if count * len(cell_counts) > cell_counts.total()
    ]
    adjacent_pairs = (
        pair
        for pair in itertools.combinations(dense_cells, 2)
        if math.dist(*pair) < 1.5
    )
    return [
        (
            *cell,
            cell_counts[cell],
            *min(region),
            len(region),
            sum(cell_counts[other] for other in region),
        )
        for cell, region in components(dense_cells, adjacent_pairs).items()
    ]


def _folded(value: str) -> str:
    normalized = unicodedata.normalize("NFKC", value).lower()
    return "".join(c for c in normalized if c.isalpha() or c.isdecimal())


def member_spelling_variants(records: list[dict]) -> list[tuple]:
    groups = defaultdict(Counter)
    for column in (
        "battalion",
        "city",
        "neighborhood_district",
        "primarysituation",
        "address",
    ):
        for value in (row[column] for row in records if row[column] is not None):
            groups[column, _folded(value)][value] += 1
    variants = []
    for (column, _), counts in groups.items():
        canonical, *others = sorted(counts, key=lambda value: (-counts[value], value))
        variants += [
            (column, value, canonical, counts[value], counts[canonical])
            for value in others
        ]
    return variants


def conformed_dimensions(records: list[dict]) -> list[tuple]:
    def get_canonical_names(column: str) -> dict[str, str]:
        counts = Counter(row[column] for row in records if row[column] is not None)
        match_keys = {value: _folded(value) for value in counts}
        match_keys |= {
            value: int(key)
            for value, key in match_keys.items()
            if re.fullmatch("[0-9]+", key)
        }
        ranked = sorted(counts, key=lambda value: (-counts[value], value))
        return {
            value: next(n for n in ranked if match_keys[n] == match_keys[value])
            for value in counts
        }

    districts = get_canonical_names("supervisordistrict")
    battalions = get_canonical_names("battalion")
    rows = []
    other_columns = (
        "numberofalarms",
        "primarysituation",
        "propertyuse",
        "suppressionunits",
        "emsunits",
    )
    for row in records:
        day = row["incidentdate"]
        district = row["supervisordistrict"]
        battalion = row["battalion"]
        if None not in (day, district, battalion):
            names = districts[district], battalions[battalion]
            keys = int(f"{day:%Y%m%d}"), *(
                hashlib.md5(name.encode()).hexdigest() for name in names
            )
            source_values = district, battalion, day, *map(row.get, other_columns)
            rows.append(
                (
                    row["incidentnumber"],
                    row["exposurenumber"],
                    *keys,
                    *names,
                    *source_values,
                )
            )
    return rows


def scan_csv_record(text: str, start: int) -> tuple[int, float]:
    """Return a record's end offset and field count. The count is infinite if quoting is invalid."""
    state, field_count = "start", 1
    for offset in range(start, len(text)):
        if state == "quoted":
            state = "closed" if text[offset] == '"' else state
        elif text[offset] == "\n":
            return offset, field_count
        elif text[offset] == ",":
            state, field_count = "start", field_count + 1
        elif text[offset] == '"' and state != "plain":
            state = "quoted"
        elif state == "closed":
            break
        else:
            state = "plain"
    return len(text), math.inf


def split_csv_records(text: str, width: int) -> Iterator[tuple[int, int, str, str]]:
    """Yield (first line number, line count, status, text) for each record in headerless CSV."""
    start, line_number = 0, 1
    while start < len(text):
        end, field_count = scan_csv_record(text, start)
        record = text[start : end if field_count <= width else text.index("\n", start)]
        status = (
            "malformed"
            if field_count > width
            else "kept" if record.strip() else "blank"
        )
        yield line_number, record.count("\n") + 1, status, record
        start = start + len(record) + 1
        line_number = line_number + record.count("\n") + 1
