"""Column expressions used by the cleaning recipes and metrics."""

from wardlens.functions.dates import admission_midnight, length_of_stay, parse_mdy_date
from wardlens.functions.flags import indicator
from wardlens.functions.names import normalize_name, title_header, underscore_header
from wardlens.functions.numbers import clamp_min, round_half_up

__all__ = [
    "admission_midnight", "clamp_min", "indicator", "normalize_name",
    "parse_mdy_date", "round_half_up", "title_header", "underscore_header",
]
