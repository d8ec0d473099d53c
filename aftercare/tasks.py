"""The two outcomes predicted at discharge: readmission and mortality."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Task:
    """A prediction task: its label columns and survival curve time grid (in days, one ``grid_unit`` apart)."""

    name: str
    time_column: str
    event_column: str
    horizon_name: str
    grid_unit: str
    grid_days: tuple[int, ...]

    @property
    def horizon_days(self) -> int:
        return self.grid_days[-1]

    @property
    def risk_column(self) -> str:
        return f"{self.name}_risk"

    def on_daily_grid(self) -> Task:
        return replace(
            self, grid_unit="day", grid_days=tuple(range(self.horizon_days + 1))
        )


READMISSION = Task(
    name="readmission",
    time_column="readmission_time_days",
    event_column="readmission_event_30d",
    horizon_name="30d",
    grid_unit="day",
    grid_days=tuple(range(31)),
)
MORTALITY = Task(
    name="mortality",
    time_column="mortality_time_days",
    event_column="mortality_event_12m",
    horizon_name="12m",
    grid_unit="month",
    grid_days=(*range(0, 360, 30), 365),
)
TASKS = (READMISSION, MORTALITY)
TASKS_BY_NAME = {task.name: task for task in TASKS}

SPLITS = ("train", "val", "test")

# Minimum number of rows required to fit a model or report a ranking metric.
MIN_ROWS = 10
