"""A global rate limit enforced across tasks without coordination.

Time is divided into ticks, one per permitted call, which are assigned to tasks round-robin. A task
only makes calls on its own ticks. The limit therefore holds in every second, regardless of late
task starts, slow responses or task retries. The only requirement is that the machines' clocks are
roughly synchronized.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass


class Clock:
    """The wall clock. Any object with these two methods can be substituted."""

    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


@dataclass
class TaskRateLimit:
    """Rate limiter for one `task` out of `tasks`. Disabled if `calls_per_second` is None."""

    clock: Clock
    calls_per_second: float | None
    task: int = 0
    tasks: int = 1
    last_tick: int = -1

    def wait_for_turn(self) -> None:
        if self.calls_per_second is None:
            return
        now = self.clock.now()
        earliest_tick = max(math.ceil(now * self.calls_per_second), self.last_tick + 1)
        self.last_tick = earliest_tick + (self.task - earliest_tick) % self.tasks
        self.clock.sleep(max(self.last_tick / self.calls_per_second - now, 0))
