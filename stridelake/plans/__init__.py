"""Transformations, jobs and build orchestration for the five zone tables."""
