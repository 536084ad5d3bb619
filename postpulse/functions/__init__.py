"""Column expressions shared by the operators. All are Spark built-ins."""

from postpulse.functions.text import (
    has_ascii_alnum,
    split_tokens,
    text_words,
    normalize_phrase,
    phrase_words,
    strip_whitespace,
)
from postpulse.functions.location import location_key, normalize_name, country_name
from postpulse.functions.client import client_label
from postpulse.functions.timeparse import post_time, hour_start, utc_day
from postpulse.functions.urls import url_host
