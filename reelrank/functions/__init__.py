"""Column expressions shared by the jobs."""

from reelrank.functions.text import (
    java_split,
    is_decimal_text,
    is_int32_text,
    strip_ws_ctrl,
    word_tokens,
)
from reelrank.functions.hashing import java_string_hash
from reelrank.functions.time import epoch_ms_to_seconds, year_month
from reelrank.functions.ranking import pack_lists, rank_within, top_n, unpack_lists

__all__ = [
    "java_split",
    "is_decimal_text",
    "is_int32_text",
    "strip_ws_ctrl",
    "word_tokens",
    "java_string_hash",
    "epoch_ms_to_seconds",
    "year_month",
    "pack_lists",
    "rank_within",
    "top_n",
    "unpack_lists",
]
