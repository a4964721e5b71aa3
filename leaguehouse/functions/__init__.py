"""Column functions: pure expressions that stay inside whole-stage codegen."""

from leaguehouse.functions.names import normalize_name, remap_values
from leaguehouse.functions.text import (
    contains_ci,
    digits_to_int,
    leading_year,
    strip_annotations,
)
from leaguehouse.functions.dates import (
    age_in_season,
    calendar_attributes,
    date_spine,
    season_attributes,
    season_of,
    valid_birth_date,
)
from leaguehouse.functions.payload import (
    MATCH_PAYLOAD_SCHEMA,
    flatten_match_payload,
    strict_date,
    strict_int,
    strict_timestamp,
)
from leaguehouse.functions.outcomes import match_outcome, match_points, match_slug, round_mean

__all__ = [
    "normalize_name",
    "remap_values",
    "contains_ci",
    "digits_to_int",
    "leading_year",
    "strip_annotations",
    "age_in_season",
    "calendar_attributes",
    "date_spine",
    "season_attributes",
    "season_of",
    "valid_birth_date",
    "MATCH_PAYLOAD_SCHEMA",
    "flatten_match_payload",
    "strict_date",
    "strict_int",
    "strict_timestamp",
    "match_outcome",
    "match_points",
    "match_slug",
    "round_mean",
]
