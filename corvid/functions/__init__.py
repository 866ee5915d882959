"""Column expressions.  Every function takes and returns ``Column`` objects and
compiles to built-in Spark expressions, so it runs inside whole-stage code
generation with no Python in the data path."""

from corvid.functions.text import (ASCII_SEPARATOR, STOP_WORDS, UNICODE_SEPARATOR,
                                   count_separators, split_fields, strip_non_ascii,
                                   tokenize_ascii, tokenize_unicode)
from corvid.functions.titles import (YEAR_PATTERN, clean_title, extract_year, movie_key,
                                     release_year_int, strip_year)
from corvid.functions.numeric import (exact_sum, is_digits, round_half_up, tenths_to_units,
                                      safe_divide, to_cents)
from corvid.functions.formatting import format_line, map_lookup

__all__ = ["ASCII_SEPARATOR", "STOP_WORDS", "UNICODE_SEPARATOR", "count_separators",
           "split_fields", "strip_non_ascii", "tokenize_ascii", "tokenize_unicode",
           "YEAR_PATTERN", "clean_title", "extract_year", "movie_key", "release_year_int",
           "strip_year", "exact_sum", "is_digits", "round_half_up", "tenths_to_units",
           "safe_divide", "to_cents", "format_line", "map_lookup"]
