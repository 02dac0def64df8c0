"""Cleaning rules and defaults shared by every job.

The values here decide which raw trip lines survive and how their fields are
typed, so every query that reads cleaned trips inherits them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Spellings that mean "no value" in a delivered trip file (matched exactly,
# case and blanks included).
MISSING_TOKENS: tuple[str, ...] = ("", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan")

# Extra spelling of an unknown birth year used by the early files.
BIRTH_YEAR_SENTINELS: tuple[str, ...] = ("\\N",)

# Age bracket edges; a bracket is open on the left and closed on the right,
# and ages outside (-1, 1000] get no bracket.
AGE_EDGES: tuple[int, ...] = (-1, 1, 18, 25, 45, 65, 100, 1000)

# The fifteen positional trip fields of a delivered file, in file order.
RAW_TRIP_COLUMNS: tuple[str, ...] = (
    "duration_s",
    "start_time",
    "stop_time",
    "start_station_id",
    "start_station_name",
    "start_lat",
    "start_lon",
    "end_station_id",
    "end_station_name",
    "end_lat",
    "end_lon",
    "bike_id",
    "user_type",
    "birth_year",
    "gender",
)

# Mean Earth radius used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def age_bracket_labels(edges: tuple[int, ...] = AGE_EDGES) -> list[str]:
    """Labels of the brackets between consecutive edges, such as '(18, 25]'."""
    return [f"({lo}, {hi}]" for lo, hi in zip(edges[:-1], edges[1:])]


@dataclass(frozen=True)
class CleaningConfig:
    """Parameters of the raw-to-typed trip cleaning.

    first_year / last_year: year folders whose files are imported.
    as_of_year: reference year for rider age (age = as_of_year - birth year).
    default_birth_year: fill for a missing or sentinel birth year.
    coord_decimals: decimals kept when rounding station positions.
    missing_end_station: 'fill' sets a missing end station id to 0,
        'drop' removes the trip instead.
    """

    first_year: int = 2013
    last_year: int = 2020
    as_of_year: int = 2020
    default_birth_year: int = 2020
    coord_decimals: int = 3
    missing_end_station: str = "fill"
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    birth_year_sentinels: tuple[str, ...] = BIRTH_YEAR_SENTINELS
    age_edges: tuple[int, ...] = field(default=AGE_EDGES)
    folders: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.missing_end_station not in ("fill", "drop"):
            raise ValueError("missing_end_station must be 'fill' or 'drop'")


DEFAULT_CONFIG = CleaningConfig()
