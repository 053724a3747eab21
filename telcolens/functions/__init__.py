"""Column expressions shared by the operators."""

from telcolens.functions.text import empty, is_set, strip_ws, nz, flag
from telcolens.functions.rounding import pct1, round_half_up, safe_div_one

__all__ = ["empty", "is_set", "strip_ws", "nz", "flag", "pct1", "round_half_up", "safe_div_one"]
