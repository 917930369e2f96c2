"""Skew-tolerant DataFrame operators that are independent of the lake's table schemas."""
