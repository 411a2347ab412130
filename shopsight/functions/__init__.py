"""Column-level helpers: time buckets, text parsing and masking, JSON stamping."""

from shopsight.functions.text import (hour_after_space, mask_phone, plain_decimal,
                                      strict_date, text_before_space)
from shopsight.functions.timecols import (local_text_to_ms, ms_date, ms_hour,
                                          with_log_day_hour)

__all__ = ["hour_after_space", "local_text_to_ms", "mask_phone", "ms_date", "ms_hour",
           "plain_decimal", "strict_date", "text_before_space", "with_log_day_hour"]
