"""Event payloads cut by position, against a plain split."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from paratime.functions.payload import has_parts, payload_columns


def test_payload_parts_by_position_equal_a_split(spark):
    texts = ["".join(x) for n in range(7) for x in itertools.product("|é", repeat=n)] + ["q||a||b|||c||1", "q|||||1"]
    p = F.col("p")
    cols = payload_columns(p)
    rows = spark.createDataFrame([(t,) for t in texts], "p string").select(
        "p", cols["variable"], cols["value"], cols["row"], has_parts(p, 2), has_parts(p, 3)).collect()
    for text, *got in rows:
        parts = text.split("||")
        n = len(parts)
        want = [parts[0] or None, "||".join(parts[1:-1]) or None if n > 2 else None, parts[-1] or None if n > 1 else None, n > 1, n > 2]
        assert got == want, text
