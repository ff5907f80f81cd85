"""Column expressions shared by the operators: tokenizers, parsers, times."""

from tidepool.functions.parse import (parse_message_time, parse_order, parse_telemetry,
                                      parse_tick, strict_double, strict_int)
from tidepool.functions.text import (is_blank, render_csv, render_tuple, render_words,
                                     whitespace_tokens, word_tokens)
from tidepool.functions.timecols import (epoch_ms, epoch_us, from_ms, ms_text, utc_text,
                                         window_start_ts, window_start_us)

__all__ = [
    "parse_message_time", "parse_order", "parse_telemetry", "parse_tick", "strict_double",
    "strict_int", "is_blank", "render_csv", "render_tuple", "render_words",
    "whitespace_tokens", "word_tokens", "epoch_ms", "epoch_us", "from_ms", "ms_text",
    "utc_text", "window_start_ts", "window_start_us",
]
