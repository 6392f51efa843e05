"""Column expressions shared by the jobs: keys, calendar labels, tags, measures."""

from costcube.functions.calendar import calendar_columns, week_number, weekday_number
from costcube.functions.keys import (
    fold,
    guid_from_hex,
    meter_key,
    resource_group_key,
    resource_name,
    subscription_label,
    tag_key,
)
from costcube.functions.measures import format_measures, measure_columns

__all__ = [
    "calendar_columns",
    "week_number",
    "weekday_number",
    "fold",
    "guid_from_hex",
    "meter_key",
    "resource_group_key",
    "resource_name",
    "subscription_label",
    "tag_key",
    "format_measures",
    "measure_columns",
]
