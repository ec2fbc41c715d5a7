"""Brute-force reference implementations for Spark job logic that SQL cannot express."""

from collections import defaultdict
from dataclasses import dataclass

from brickledger.schema import COLUMNS


@dataclass
class CsvFile:
    encoding: str
    header: list[str]
    records: list[list[str]]

    @property
    def missing(self) -> list[str]:
        return [name for name in COLUMNS if name not in self.header]

    def rows(self) -> list[dict]:
        """Return each record's twelve column values and its field count (``fields``).

        Return an empty list if the header is missing a required column.
        """
        if self.missing:
            return []
        positions = {name: self.header.index(name) for name in COLUMNS}
        return [
            {name: "".join(record[i : i + 1]) or None for name, i in positions.items()}
            | {"fields": len(record)}
            for record in self.records
        ]


def parse_csv(content: bytes, skip_padding: bool = False) -> CsvFile:
    encoding = {b"\xff\xfe": "UTF-16LE", b"\xfe\xff": "UTF-16BE"}.get(
        content[:2], "UTF-8"
    )
    try:
        text = content.decode(encoding).removeprefix("\ufeff")
    except UnicodeDecodeError:
        text = ""
    header, *records = list(_parse_records(text, skip_padding)) or [[]]
    return CsvFile(encoding, [name.strip() for name in header], records)


def _parse_records(text, skip_padding):
    """Yield CSV records using a character-by-character state machine."""
    fields = [""]
    state = "fresh"
    record_start = 0
    pos = 0
    while pos < len(text):
        char = text[pos]
        pos += 1
        if state == "quoted":
            if char == '"' and not text.startswith('"', pos):
                state = "plain"
            else:
                fields[-1] += char
                pos += char == '"'
        elif char == "\n" or (char == "\r" and text.startswith("\n", pos)):
            if text[record_start : pos - 1].strip(" \t"):
                yield fields
            pos += char == "\r"
            fields, state, record_start = [""], "fresh", pos
        elif char == ",":
            fields.append("")
            state = "fresh"
        elif state == "fresh" and char == '"':
            state = "quoted"
        elif not (state == "fresh" and skip_padding and char in " \t"):
            fields[-1] += char
            state = "plain"
    if text[record_start:].strip(" \t"):
        yield fields


def find_connected_components(edges) -> list[set]:
    """Return the connected components as sets of nodes, using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                other for node in frontier for other in neighbours[node]
            } - component
        unvisited -= component
        components.append(component)
    return components
