"""Pure-Python reference implementation of export line parsing and validation."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from adtally.exports.parsing import SCHEMAS_BY_KIND
from adtally.sources import schemas

_NULL_MARKERS = {"", "NA", "N/A", "NaN", "null", "NULL"}


def _split_csv_line(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character != '"':
            if state == "closed":
                return None
            fields[-1] += character
            state = "quoted" if state == "quoted" else "bare"
        elif state == "bare":
            return None
        else:
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
    return None if state == "quoted" else fields


def _is_digits(text: str, max_length: int = 10**6) -> bool:
    return text.isascii() and text.isdigit() and len(text) <= max_length


def _parse_field(text: str, data_type):
    """Parse a field as ``data_type``, raising ``ValueError`` if it is invalid."""
    if text in _NULL_MARKERS:
        return None
    integer_part, point, fraction = text.removeprefix("-").partition(".")
    if data_type == schemas.STRING:
        return text
    if data_type == schemas.DATE and date.fromisoformat(text).isoformat() == text:
        return date.fromisoformat(text)
    if (
        data_type == schemas.LONG
        and _is_digits(integer_part, 15)
        and point + fraction in ("", ".0")
    ):
        return int(Decimal(text))
    if (
        data_type == schemas.AMOUNT
        and _is_digits(integer_part, 9)
        and (not point or _is_digits(fraction))
    ):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
    raise ValueError(text)


def _validate_line(kind: str, header: list[str], text: str) -> str | tuple:
    if kind not in SCHEMAS_BY_KIND or sorted(header) != sorted(
        SCHEMAS_BY_KIND[kind].names
    ):
        return "bad_header"
    fields = _split_csv_line(text)
    if fields is None or len(fields) != len(header):
        return "bad_shape"
    values, errors = [], []
    for column in SCHEMAS_BY_KIND[kind]:
        try:
            values.append(
                _parse_field(fields[header.index(column.name)], column.dataType)
            )
        except ValueError:
            errors.append(
                "bad_date" if column.dataType == schemas.DATE else "bad_number"
            )
    return min(errors) if errors else tuple(values)


def validate_lines(lines: list[tuple]) -> tuple[dict[str, list[tuple]], list[tuple]]:
    """Split ``export_lines`` rows into typed rows by source kind and rejected lines."""
    headers = {
        file_name: text.removeprefix("\ufeff").removesuffix("\r").split(",")
        for file_name, line_no, _, text in lines
        if line_no == 1 and text
    }
    rows_by_kind = {kind: [] for kind in SCHEMAS_BY_KIND}
    rejected = []
    for file_name, line_no, kind, text in lines:
        if line_no == 1 or text in (None, "", "\r"):
            continue
        result = _validate_line(
            kind, headers.get(file_name, []), text.removesuffix("\r")
        )
        if isinstance(result, str):
            rejected.append((file_name, line_no, kind, result, text))
        else:
            rows_by_kind[kind].append((file_name, line_no, *result))
    return rows_by_kind, rejected
