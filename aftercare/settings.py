"""Site-configurable clinical and modelling settings, and their defaults."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, field, fields, is_dataclass, replace
from typing import Any

Limits = Mapping[str, Sequence[float]]

# Inclusive plausibility limits. Vital signs without an entry are unbounded.
VITAL_LIMITS: Limits = {"sbp": (40, 300), "spo2": (50, 100), "hr": (20, 250)}

# Stop words: common English words and boilerplate terms found in every discharge note.
GENERAL_STOP_WORDS = tuple(
    "a an and as at by for in is of on or the to was with".split()
)
MEDICAL_STOP_WORDS = tuple("patient admission discharge mg daily".split())

# Discharge location -> (age above which the location lowers risk, years of age per unit of log odds).
LOCATION_TERMS = {"HOME HEALTH CARE": (55.5, 100.0), "SNF": (67.2, 50.0)}


@dataclass(frozen=True)
class Cohort:
    """Cohort inclusion criteria and the last admission years of the train and val splits."""

    min_age: int = 18
    min_stay_days: int = 1
    last_train_year: int = 2155
    last_val_year: int = 2157


@dataclass(frozen=True)
class NoteSettings:
    """Settings for cleaning, selecting and embedding discharge notes."""

    general_stop_words: Sequence[str] = GENERAL_STOP_WORDS
    medical_stop_words: Sequence[str] = MEDICAL_STOP_WORDS
    policy: str = "at_discharge"
    dimensions: int = 128
    min_occurrences: int = 5

    @property
    def stop_words(self) -> list[str]:
        return [*self.general_stop_words, *self.medical_stop_words]


@dataclass(frozen=True)
class RiskThresholds:
    """Inclusive lower bounds of the medium and high risk levels."""

    medium: float = 0.15
    high: float = 0.35


@dataclass(frozen=True)
class DischargeOptions:
    """The options compared in discharge planning, ordered from least to most intensive care.

    Each value is the hospital's ``discharge_location`` for that option, trimmed and upper-cased.
    """

    home: str = "HOME"
    home_health: str = "HOME HEALTH CARE"
    snf: str = "SNF"

    @property
    def locations(self) -> list[str]:
        return list(astuple(self))


@dataclass(frozen=True)
class RiskFormula:
    """Coefficients for computing an outcome's log odds from age, length of stay and discharge location."""

    intercept: float
    per_year_of_age: float
    per_log_day: float
    location_terms: Mapping[str, Sequence[float]] = field(
        default_factory=LOCATION_TERMS.copy
    )
    shape: float = 0.8


@dataclass(frozen=True)
class BoostingSettings:
    """Boosted survival model hyperparameters. Training stops early after ``patience`` trees without val improvement."""

    max_depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    patience: int = 20


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for all jobs.

    ``window_hours`` is the feature extraction window after admission; None means the whole stay.
    ``item_signals`` maps item ids to signals, for items that are missing or abbreviated differently in ``d_items``.
    ``readmission_rule`` is ``next_stay`` or ``after_discharge``; see :mod:`aftercare.operators.labels`.
    ``risk_model`` selects the model used for scoring, dashboards and evaluation: ``formula`` or ``learned``.
    ``mortality_grid`` is ``monthly`` or ``daily``, and sets the time grid and RMST unit of scored mortality curves.
    ``worklist_moment`` is the UTC as-of timestamp for the list of current inpatients; None means now.
    """

    cohort: Cohort = Cohort()
    window_hours: int | None = 24
    vital_limits: Limits = field(default_factory=lambda: dict(VITAL_LIMITS))
    item_signals: Mapping[str, str] = field(default_factory=dict)
    readmission_rule: str = "next_stay"
    notes: NoteSettings = NoteSettings()
    risk_model: str = "formula"
    mortality_grid: str = "monthly"
    worklist_moment: str | None = "2159-03-05 12:00:00"
    risk_cuts: RiskThresholds = RiskThresholds()
    discharge_options: DischargeOptions = DischargeOptions()
    readmission_formula: RiskFormula = RiskFormula(-3.8, 0.005, 1.2)
    mortality_formula: RiskFormula = RiskFormula(-6.7, 0.05, 1.1)
    boosting: BoostingSettings = BoostingSettings()
    cox_penalizer: float = 0.1
    sample_share: float = 0.1
    sample_cap: int = 50_000
    seed: int = 42

    def __post_init__(self) -> None:
        _check_choice(
            "readmission_rule", self.readmission_rule, ("next_stay", "after_discharge")
        )
        _check_choice("risk_model", self.risk_model, ("formula", "learned"))
        _check_choice("mortality_grid", self.mortality_grid, ("monthly", "daily"))
        _check_choice(
            "notes.policy", self.notes.policy, ("none", "at_discharge", "retrospective")
        )

    @classmethod
    def from_dict(cls, overrides: Mapping[str, Any]) -> Settings:
        """Return the default settings with ``overrides`` applied, such as ``{"cohort": {"min_age": 21}}``."""
        return _apply_overrides(cls(), overrides)

    def fingerprint(self, names: Iterable[str]) -> str:
        """Serialise the named settings to JSON, for detecting changes since a table or model was built."""
        values = asdict(self)
        return json.dumps({name: values[name] for name in names}, sort_keys=True)


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = sorted(
        set(overrides) - {section_field.name for section_field in fields(section)}
    )
    if unknown_keys:
        raise ValueError(
            f"Unknown settings in {type(section).__name__}: {', '.join(unknown_keys)}"
        )
    changes = {}
    for name, value in overrides.items():
        default = getattr(section, name)
        changes[name] = (
            _apply_overrides(default, value) if is_dataclass(default) else value
        )
    return replace(section, **changes)


def _check_choice(name: str, value: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")
