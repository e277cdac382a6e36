"""Column-level helpers: id validity, the hash cohort, time arithmetic and vectors."""

from listenwise.functions.ids import has_id, hash_cohort, is_padded
from listenwise.functions.time import hour_start, utc_date, whole_seconds_between

__all__ = ["has_id", "hash_cohort", "hour_start", "is_padded", "utc_date", "whole_seconds_between"]
