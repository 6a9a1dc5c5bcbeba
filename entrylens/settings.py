"""Site-specific configuration: parameter keys, event names, scope and thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date
from typing import Any


@dataclass(frozen=True)
class ParameterKeys:
    """The parameter keys that populate the columns of a flattened hit."""

    session_id: str = "ga_session_id"
    page_location: str = "page_location"
    type_page: str = "type_page"
    demande_intention: str = "demande_intention"
    is_id_tracking: str = "is_id_tracking"
    id_tracking: str = "id_tracking"
    univers_affichage: str = "univers_affichage"
    sous_univers: str = "sous_univers"
    user_logged: str = "user_logged"


@dataclass(frozen=True)
class QueryDates:
    """Dates used by some named queries. Jobs take their dates as arguments."""

    run_date: date = date(2024, 4, 8)
    first_scored_day: date = date(2024, 4, 5)
    first_forecast_day: date = date(2024, 3, 18)

    # The date range read back from new shards, and the range loaded last into the visitor table.
    scan_first: date = date(2024, 3, 29)
    scan_last: date = date(2024, 4, 2)
    gap_first: date = date(2024, 4, 1)
    gap_last: date = date(2024, 4, 6)


@dataclass(frozen=True)
class Settings:
    """A site's tagging conventions and the rules for its two funnels. String comparisons are always exact."""

    keys: ParameterKeys = ParameterKeys()
    dates: QueryDates = QueryDates()

    # Event names.
    start_event: str = "session_start"
    tracking_event: str = "debug"
    page_event: str = "page_view"
    purchase_event: str = "purchase"

    # The product lines that the funnels report on.
    universes: tuple[str, ...] = ("internet", "mobile")
    sub_universes: tuple[str, ...] = ("fibre", "terminal")

    # Page type substrings that indicate progress towards a purchase, in funnel order.
    progress_markers: tuple[str, ...] = ("configurateur", "tunnel")

    # Values that the tags send.
    logged_value: str = "oui"
    tracking_value: str = "true"
    unstated_intent: str = "nr"
    test_visitor_prefix: str = "00000"

    # The minimum group size for each funnel, and whether the start funnel includes groups without a conversion.
    start_min_sessions: int = 21
    tracked_min_sessions: int = 10
    keep_unconverted_groups: bool = False

    # Retention period for raw hits.
    retention_days: int = 7

    # Fail on an invalid date or a duplicate session or login parameter, instead of working around it.
    strict: bool = False

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if isinstance(value, list):
                value = tuple(value)
                object.__setattr__(self, field.name, value)
            expected_type = type(field.default)
            if not isinstance(value, expected_type):
                raise TypeError(
                    f"setting {field.name} must be of type {expected_type.__name__}, not {value!r}"
                )
        if self.retention_days < 0:
            raise ValueError("setting retention_days must not be negative")

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON. Omitted settings use their defaults; unknown names raise an error."""
        dates = {
            name: date.fromisoformat(day)
            for name, day in dict(values.get("dates", {})).items()
        }
        return cls(
            **{
                **values,
                "keys": ParameterKeys(**values.get("keys", {})),
                "dates": QueryDates(**dates),
            }
        )


DEFAULT_SETTINGS = Settings()
