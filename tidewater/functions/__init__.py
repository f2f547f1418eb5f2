"""Column expressions shared by the jobs; all run inside the JVM."""

from tidewater.functions.time import epoch_ms, window_start
from tidewater.functions.text import WORD_SPLIT, has_word_char, token_array, token_rows
from tidewater.functions.device_json import DEVICE_FIELDS, parse_device_value

__all__ = [
    "epoch_ms",
    "window_start",
    "WORD_SPLIT",
    "has_word_char",
    "token_array",
    "token_rows",
    "DEVICE_FIELDS",
    "parse_device_value",
]
