"""Resolve visitor identities by linking devices that share an account or email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import ascii_lower, is_non_empty, union_by_name
from stayrank.operators.components import connected_components
from stayrank.operators.skew import join_summary
from stayrank.sources.scratch import materialize

# One-letter prefixes prevent collisions between identifiers of different types.
DEVICE, ACCOUNT, EMAIL = "d", "a", "e"


def visitor_identity_groups(*logs: DataFrame) -> DataFrame:
    """Return one row per tracking id in the flat logs, with its group's id (the smallest tracking id) and size."""
    records = union_by_name(
        log.select("trackingId", "userId", "email") for log in logs
    ).distinct()
    id_cols = {
        ACCOUNT: F.col("userId"),
        EMAIL: ascii_lower(F.trim("email")),
        DEVICE: F.col("trackingId"),
    }
    prefixed_ids = [
        F.when(is_non_empty(value), F.concat(F.lit(prefix), value))
        for prefix, value in id_cols.items()
    ]
    identifiers = records.select(F.array_compact(F.array(*prefixed_ids)).alias("ids"))
    edges = identifiers.select(
        F.get("ids", 0).alias("left"), F.explode("ids").alias("right")
    )

    node = F.col("node")
    members = materialize(
        connected_components(edges).select(
            "component",
            F.when(node.startswith(DEVICE), F.substr(node, F.lit(2))).alias(
                "trackingId"
            ),
            node.startswith(ACCOUNT).alias("is_account"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("trackingId").alias("group_id"),
        F.count("trackingId").alias("n_devices"),
        F.count_if("is_account").alias("n_accounts"),
    )
    return join_summary(members.dropna(), groups, ["component"]).drop(
        "component", "is_account"
    )
