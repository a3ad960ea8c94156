"""Progress reporting for job steps."""

import logging
from collections.abc import Callable

log = logging.getLogger(__name__)

# Called with the name of each completed step. May raise to abort the job at that point.
ProgressCallback = Callable[[str], None]


def log_progress(step: str) -> None:
    log.info("finished %s", step)
