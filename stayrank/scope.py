"""The city and date range covered by a log preparation run."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from stayrank.functions.clock import LOCAL_ZONE

DateLike = date | str


def parse_date(value: DateLike) -> date:
    """Parse a strict YYYY-MM-DD string, or return a date unchanged."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if not isinstance(value, str) or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value
    ):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    return date.fromisoformat(value)


def local_today() -> date:
    """Return today's date in the business time zone, regardless of the host's time zone."""
    return datetime.now(ZoneInfo(LOCAL_ZONE)).date()


@dataclass(frozen=True)
class RunScope:
    """A city and an inclusive range of load dates."""

    city: str
    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the start date {self.start} is after the end date {self.end}"
            )

    @classmethod
    def parse(
        cls, city: str | int, start: DateLike | None = None, end: DateLike | None = None
    ) -> RunScope:
        """Parse and validate run arguments. Omitted dates default to today."""
        today = local_today()
        start, end = (
            today if bound is None else parse_date(bound) for bound in (start, end)
        )
        return cls(str(city), start, end)
