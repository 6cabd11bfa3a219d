"""Column expressions shared by the jobs: features, clamping, score bands, parsing."""

from halfstar.functions.columns import (
    SCORE_BANDS,
    clamp,
    epoch_month,
    release_year,
    score_band,
    split_tokens,
    utc_date,
)

__all__ = [
    "SCORE_BANDS",
    "clamp",
    "epoch_month",
    "release_year",
    "score_band",
    "split_tokens",
    "utc_date",
]
