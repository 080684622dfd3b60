"""Pure-Python reference implementations of the warehouse rules, kept simple for use as test oracles."""

import csv
import io
import re
from datetime import date

WHITE_SPACE = " \t\n\x0b\x0c\r"
MONTH_NAMES = "janv Feb mars Apr May juin juil Aug sept oct nov Dec".split()
LABEL_MONTHS = {
    f"{name}{separator}{century}{year:02d}": date(2000 + year, month, 1)
    for month, name in enumerate(MONTH_NAMES, 1)
    for separator in "- "
    for century in ("", "20")
    for year in range(100)
}


def parse_integer(text: str | None) -> int | None:
    integer_part, _, fractional_part = (text or "").strip(WHITE_SPACE).partition(".")
    if not (
        re.fullmatch("[+-]?[0-9]+", integer_part)
        and re.fullmatch("[0-9]*", fractional_part)
    ):
        return None
    return int(integer_part) if -(2**31) <= int(integer_part) < 2**31 else None


def parse_positive_integer(text: str | None) -> int | None:
    return value if (value := parse_integer(text)) and value > 0 else None


def clean(text: str | None) -> str | None:
    return (
        " ".join(
            word for word in re.split(f"[{WHITE_SPACE}]", text or "") if word
        ).upper()
        or None
    )


def parse_point(text: str | None) -> tuple[float, float] | None:
    match = re.fullmatch(
        r"POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)", text or ""
    )
    if match and abs(float(match[1])) <= 180 and abs(float(match[2])) <= 90:
        return float(match[1]), float(match[2])
    return None


def parse_sheet(content: str | None) -> tuple[list[str], list[list[str]]]:
    """Parse a sales CSV into its header and data rows; both are empty if the file is invalid."""
    try:
        rows = [
            row
            for row in csv.reader(io.StringIO(content or "", newline=""), strict=True)
            if row
        ]
    except csv.Error:
        return [], []
    return (
        (rows[0], rows[1:])
        if rows and rows[0][:3] == ["Make", "Model", "Logo"]
        else ([], [])
    )


def parse_sheet_cells(content: str | None) -> list[tuple]:
    """Unpivot a sales CSV into (make, model, logo, label, text), skipping rows with the wrong field count."""
    header, rows = parse_sheet(content)
    return [
        (*[field or None for field in row[:3]], label, text or None)
        for row in rows
        if len(row) == len(header)
        for label, text in zip(header[3:], row[3:])
    ]


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]
