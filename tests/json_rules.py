"""Pure-Python reference for landing JSON validation, used to cross-check the Spark expressions."""

import json
import math
import re
from datetime import date

ID_PATTERN = re.compile(r"0|[1-9][0-9]{0,17}")
INTEGER_PATTERN = re.compile(r" *-?[0-9]{1,18} *")
NUMBER_PATTERN = re.compile(r" *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *")
REQUIRED_TEXT_FIELDS = {
    "parliaments": {"Name", "Shortcut", "Election"},
    "parties": {"Name", "Shortcut"},
    "institutes": {"Name"},
    "taskers": {"Name"},
    "methods": {"Name"},
}
INTEGER_FIELDS = {
    "Institute_ID",
    "Parliament_ID",
    "Method_ID",
    "Tasker_ID",
    "Surveyed_Persons",
}


def read_object(text: str | None) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_validation_error(entity: str, key: str, entry) -> str | None:
    if not ID_PATTERN.fullmatch(key):
        return "bad_id"
    if not isinstance(entry, dict):
        return "not_object"
    if entity != "surveys":
        return None if REQUIRED_TEXT_FIELDS[entity] <= entry.keys() else "missing_field"
    results = entry.get("Results", {})
    period = entry.get("Survey_Period")
    if results == {}:
        return None
    if not isinstance(results, dict) or not all(map(_is_result, results.items())):
        return "bad_results"
    has_period = (
        isinstance(period, dict) and {"Date_Start", "Date_End"} <= period.keys()
    )
    if not has_period or not {"Date", *INTEGER_FIELDS} <= entry.keys():
        return "missing_field"
    if not all(INTEGER_PATTERN.fullmatch(str(entry[name])) for name in INTEGER_FIELDS):
        return "bad_integer"
    dates = entry["Date"], period["Date_Start"], period["Date_End"]
    return (
        None if all(value is None or _is_date(value) for value in dates) else "bad_date"
    )


def _is_result(item: tuple) -> bool:
    party_id, percent = item
    return bool(
        ID_PATTERN.fullmatch(party_id) and NUMBER_PATTERN.fullmatch(str(percent))
    ) and math.isfinite(float(percent))


def _is_date(value) -> bool:
    try:
        return date.fromisoformat(value).isoformat() == value
    except (TypeError, ValueError):
        return False
