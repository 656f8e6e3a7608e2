"""Session settings sized for the data, not for the machine.

``recommended_conf(input_bytes)`` returns Spark settings for a job reading
about ``input_bytes`` of telemetry: shuffle partitions of roughly
``target_partition_bytes`` each (at least ``min_partitions``), input splits
of the same size, and adaptive execution with partition coalescing and
skew-join splitting.  Broadcasts stay behind Spark's measured-size threshold.
"""

from __future__ import annotations

import math

MB = 1 << 20


def recommended_conf(
    input_bytes: int,
    target_partition_bytes: int = 256 * MB,
    min_partitions: int = 8,
    broadcast_bytes: int = 64 * MB,
) -> dict[str, str]:
    partitions = max(min_partitions, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


def apply(spark, conf: dict[str, str]) -> None:
    for k, v in conf.items():
        spark.conf.set(k, v)
