"""Column expressions shared by the loaders, transforms and reports."""
from playmart.functions.time import (
    day_of_week,
    epoch_ms_to_date,
    epoch_ms_to_timestamp,
    floor_seconds,
    time_parts,
    weekday_flag,
)
from playmart.functions.json import json_path_key, json_path_values, quote_bare_numbers

__all__ = [
    "day_of_week", "epoch_ms_to_date", "epoch_ms_to_timestamp",
    "floor_seconds", "time_parts", "weekday_flag", "json_path_key", "json_path_values",
    "quote_bare_numbers",
]
