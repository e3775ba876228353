"""As-of lookup of the object version that a notification refers to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.groups import forward_fill, apply_per_group
from tillroll.runtime import materialize


def get_versions_as_of(
    requests: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct request (``keys`` and timestamp ``at``) with the ``version`` as of that time, or null.

    Selects the latest version at or before ``at``, breaking ties by highest version. Instead of joining every request
    to every version, this unions both into one timeline per object and forward-fills it, in blocks if it is long.
    """
    request_events = (
        requests.select(*keys, "at").distinct().withColumn("is_request", F.lit(1))
    )
    matching_versions = versions.join(
        requests.select(*keys).distinct(), list(keys), "left_semi"
    )
    version_events = matching_versions.groupBy(*keys, "at").agg(
        F.max("version").alias("version")
    )
    timeline = request_events.unionByName(
        version_events.withColumn("is_request", F.lit(0)), allowMissingColumns=True
    ).withColumns(
        {
            "object": F.to_json(F.array(*keys)),
            "moment": F.expr(
                "2 * timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', at) + is_request"
            ),
        }
    )
    filled_df = apply_per_group(
        materialize(timeline),
        "object",
        lambda *args: forward_fill(*args, "version", "moment"),
    )
    return filled_df.filter("is_request = 1").select(*keys, "at", "version")
