"""Column expressions shared by the operators."""

from touchline.functions.columns import (
    kickoff_instant,
    match_result,
    percent,
    ratio,
    season_year,
    utc_day,
)
