"""Append-only booking revenue ledger: each update reverses the previous version and posts the new one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import union_by_name, sum_or_zero
from stayrank.functions.revenue import DEFAULT_RULES, RevenueRules
from stayrank.operators.economics import (
    ADDITIVE_MEASURES,
    ListedHotels,
    booking_economics,
)
from stayrank.operators.extracts import with_log_columns
from stayrank.operators.skew import KeyStrategy, apply_per_key
from stayrank.operators.windows import earlier

POST, REVERSE = "post", "reverse"
VERSION_ORDER = ("updated_at", "update_id")

# Statement totals are rounded to this many decimal places so that a posting and its reversal net to exactly 0.
STATEMENT_DECIMALS = 6


def revenue_ledger(
    bookings: DataFrame,
    updates: DataFrame,
    listed: ListedHotels = (),
    rules: RevenueRules = DEFAULT_RULES,
) -> DataFrame:
    """Build a ledger with a ``post`` entry per booking ``version`` and a ``reverse`` entry per superseded version.

    Versions are numbered from 1: the row in ``bookings``, if any, then the deduplicated updates in ``VERSION_ORDER``,
    regardless of arrival order. Entries use their own version's ``vcid`` and ``vhid``, so revenue is reattributed when
    a booking changes city or hotel. ``posted_at`` is the time of the update that caused the entry, or null for the
    posting of a row in ``bookings``. Null measures count as 0, and a booking's entries sum to its latest version.

    Revenue measures are computed before the single shuffle. Bookings with very many versions are split into slices
    to limit skew.
    """
    economics = with_log_columns(
        booking_economics(union_by_name([bookings, updates]), listed, rules)
    )
    amounts = [
        F.coalesce(name, F.lit(0).cast("long")).alias(name)
        for name in ADDITIVE_MEASURES
    ]
    # The ordering columns come first, so the max struct over preceding rows is the previous version.
    state = F.struct(*VERSION_ORDER, "vcid", "vhid", *ADDITIVE_MEASURES)

    def build_entries(strategy: KeyStrategy, versions: DataFrame) -> DataFrame:
        ordered = strategy.ordered(versions.distinct(), ["booking_id"], VERSION_ORDER)
        history = ordered.measure(
            replaced=earlier(F.max, state), n_before=earlier(F.sum, F.lit(1))
        ).rows
        n_before = F.coalesce("n_before", F.lit(0))
        reversal = F.when(
            n_before > 0, _build_ledger_entry(n_before, REVERSE, F.col("replaced"))
        )
        entries = F.explode(
            F.array(reversal, _build_ledger_entry(n_before + 1, POST, state))
        ).alias("entry")
        return (
            history.select("booking_id", entries)
            .filter(F.col("entry").isNotNull())
            .select("booking_id", "entry.*")
        )

    return apply_per_key(
        ["booking_id"],
        build_entries,
        economics.select("booking_id", *VERSION_ORDER, "vcid", "vhid", *amounts),
    )


def compute_revenue_as_of(
    ledger: DataFrame, keys: Sequence[str], cutoff: Column
) -> DataFrame:
    """Compute ``n_bookings`` and the measures per key, including null keys, as of just before ``cutoff``.

    Each also gets a ``<name>_restated`` column with the net change from entries posted at or after the cutoff.
    """
    amounts = {"n_bookings": F.when(F.col("entry") == POST, 1).otherwise(-1)}
    amounts |= {name: F.col(name) for name in ADDITIVE_MEASURES}
    is_restatement = F.coalesce(F.col("posted_at") >= cutoff, F.lit(False))
    return ledger.groupBy(*keys).agg(
        *(
            F.round(sum_or_zero(F.when(condition, amount)), STATEMENT_DECIMALS).alias(
                name + suffix
            )
            for suffix, condition in (
                ("", ~is_restatement),
                ("_restated", is_restatement),
            )
            for name, amount in amounts.items()
        )
    )


def _build_ledger_entry(version: Column, entry_type: str, state: Column) -> Column:
    # Subtract from 0 instead of negating to avoid -0.0.
    amounts = [
        (state[name] if entry_type == POST else 0 - state[name]).alias(name)
        for name in ADDITIVE_MEASURES
    ]
    return F.struct(
        version.cast("int").alias("version"),
        F.lit(entry_type).alias("entry"),
        F.col("updated_at").alias("posted_at"),
        state["vcid"].alias("vcid"),
        state["vhid"].alias("vhid"),
        *amounts,
    )
