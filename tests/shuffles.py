"""Helpers for inspecting shuffles in physical plans and building small impression DataFrames."""

import re
from datetime import datetime

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

IMPRESSIONS = """trackingId string, contextId string, sessionId long, vcid string, searchTime timestamp_ntz,
                 vhid string, position int, outcome int"""


def shuffle_keys(*plans):
    """Return the partition keys of each hash exchange, excluding exchanges in the lineage of cached tables."""
    keys, cache_scan_depth = [], None
    for line in "\n".join(plans).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if cache_scan_depth is None or depth <= cache_scan_depth:
            cache_scan_depth = depth if "InMemoryTableScan" in line else None
            if exchange := re.search(r"Exchange hashpartitioning\((.*)\)", line):
                keys.append(tuple(re.findall(r"(\w+)#\d+", exchange[1])))
    return keys


def make_impressions(spark, sessions):
    """Build synthetic impressions for city "c". Each session maps hotels to outcomes in display order."""
    rows = [
        (
            "visitor",
            "context",
            session_id,
            "c",
            datetime(2024, 3, 1),
            hotel,
            position,
            outcome,
        )
        for session_id, outcomes in enumerate(sessions)
        for position, (hotel, outcome) in enumerate(outcomes.items(), 1)
    ]
    return spark.createDataFrame(rows, IMPRESSIONS)
