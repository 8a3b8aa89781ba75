"""Spark pipelines that score course withdrawal risk from student records for early warning."""

from termwatch.settings import FALL_2023, Settings

__all__ = ["FALL_2023", "Settings"]
__version__ = "0.1.0"
