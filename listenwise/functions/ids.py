"""Id predicates and the hash cohort.

Ids are text and are compared exactly as stored: case, padding, leading zeros and the
literal text ``null`` all make a distinct id. A missing id is a null or an empty string
(an empty CSV field reads as null, so both readers agree).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of buckets of the hash cohort.
HASH_COHORT_BUCKETS = 40


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_id(c: str | Column) -> Column:
    """True when the id is present: not null and not the empty string."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def is_padded(c: str | Column) -> Column:
    """True when a non-null id starts or ends with a space character."""
    c = _col(c)
    return c.isNotNull() & (c.startswith(" ") | c.endswith(" "))


def hash_cohort(c: str | Column, buckets: int = HASH_COHORT_BUCKETS) -> Column:
    """Model-free cohort of a user: CRC-32 of the UTF-8 bytes of the id, modulo ``buckets``.

    It is reproducible across runs and engines, needs no fitted model and no join, and
    serves as the cohort assignment for runs that must not depend on a K-means fit
    (baselines, reruns of reports, tests).
    """
    return (F.crc32(_col(c).cast("binary")) % F.lit(buckets)).cast("int")
