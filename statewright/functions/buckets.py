"""Hash buckets of the widget key.

The stored log is partitioned by bucket, so a refresh of a few widgets reads only the
folders of their buckets.  The bucket is computed by a built-in hash, so it stays inside
generated code and is the same on every executor and in every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET = "widget_bucket"


def bucket_of(key: Column, buckets: int) -> Column:
    """Bucket of ``key`` in ``[0, buckets)``; NULL for a NULL key."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
