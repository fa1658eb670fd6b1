"""Registry of jobs that can be run from the command line."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Job = TypeVar("Job", bound=Callable)

COMMANDS: dict[str, Callable] = {}


def command(job: Job) -> Job:
    """Register ``job(spark, ...)`` as a CLI command under its function name and return it unchanged."""
    if job.__name__ in COMMANDS:
        raise ValueError(f"there is already a command called {job.__name__}")
    COMMANDS[job.__name__] = job
    return job
