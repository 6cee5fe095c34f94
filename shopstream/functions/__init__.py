"""Scalar Column builders: time parts, masking, JSON field access and search tokens."""

from shopstream.functions.masking import mask_name, mask_phone
from shopstream.functions.time import (clock_parts, day_of_ms, hour_of_ms, minute_of_ms,
                                       previous_day, split_create_time, time_parts)

__all__ = [
    "clock_parts", "day_of_ms", "hour_of_ms", "mask_name", "mask_phone",
    "minute_of_ms", "previous_day", "split_create_time", "time_parts",
]
