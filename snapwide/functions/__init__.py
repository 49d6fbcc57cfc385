"""Column expressions used by the operators and jobs."""

from snapwide.functions.expressions import (ceil_divide, concat_null_as_empty,
                                            day_start_plus, enforce_width,
                                            guard_single, mod_plus_one,
                                            statement_time)

__all__ = ["ceil_divide", "concat_null_as_empty", "day_start_plus",
           "enforce_width", "guard_single", "mod_plus_one", "statement_time",
           "timestamp_literal"]
