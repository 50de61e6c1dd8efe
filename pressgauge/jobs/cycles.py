"""Periodic job execution."""

from __future__ import annotations

import itertools
import logging
import time
from collections.abc import Callable
from datetime import timedelta

log = logging.getLogger(__name__)


def run_periodically(
    job: Callable[[], object], every: timedelta, cycles: int | None = None
) -> None:
    """Run `job` `cycles` times or indefinitely, sleeping `every` between runs. Failures are logged."""
    for cycle in itertools.islice(itertools.count(), cycles):
        if cycle:
            time.sleep(every.total_seconds())
        try:
            job()
        except Exception:
            log.exception("the cycle failed; the next one will take up its work")
