"""Column expressions shared by the models and reports (all built-in Spark functions)."""

from reelgrid.functions.columns import decade, is_person, pick_key

__all__ = ["decade", "is_person", "pick_key"]
