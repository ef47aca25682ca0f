"""Risk model configuration: thresholds, weights, severities and labels."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

# The four risk levels, from low to critical, as stored and displayed.
LEVELS = ("Faible", "Modere", "Eleve", "Critique")

# How much each WMO weather code disrupts deliveries, from 0 to 100.
CODE_SEVERITIES = {
    0: 0,
    1: 5,
    2: 10,
    3: 15,
    45: 50,
    48: 55,
    51: 30,
    53: 35,
    55: 40,
    56: 45,
    57: 50,
    61: 40,
    63: 55,
    65: 70,
    66: 60,
    67: 75,
    71: 30,
    73: 40,
    75: 50,
    77: 35,
    80: 45,
    81: 55,
    82: 70,
    85: 45,
    86: 60,
    95: 85,
    96: 95,
    99: 100,
}

# WMO codes for each sky condition label. "Neige" includes the rain shower codes, 80 to 82.
SKY_CODES = {
    "Ciel degage": (0,),
    "Nuageux": (1, 2, 3),
    "Brouillard": (45, 48),
    "Pluie/Bruine": tuple(range(51, 68)),
    "Neige": tuple(range(71, 87)),
    "Orage": (95, 96, 99),
}

# The smallest positive double, so `x >= MIN_POSITIVE_FLOAT` is equivalent to `x > 0`.
MIN_POSITIVE_FLOAT = math.ulp(0.0)


@dataclass(frozen=True)
class Ramp:
    """A sub-score that scales linearly from 0 at `low` to 100 at `high`, clamped at both ends."""

    low: float
    high: float

    def __post_init__(self) -> None:
        if not self.low < self.high:
            raise ValueError(
                f"a ramp must rise, but runs from {self.low} to {self.high}"
            )


@dataclass(frozen=True)
class Bands:
    """Ascending bin edges and one label per bin, lowest bin first."""

    edges: Sequence[float]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if not self.edges or len(self.labels) != len(self.edges) + 1:
            raise ValueError(
                "bands need at least one edge, and one label more than edges"
            )
        if list(self.edges) != sorted(self.edges):
            raise ValueError(f"band edges must ascend: {self.edges}")


@dataclass(frozen=True)
class Weights:
    """The weight of each sub-score in the weighted mean."""

    wind: float = 0.35
    rain: float = 0.35
    temp: float = 0.15
    code: float = 0.15


@dataclass(frozen=True)
class RiskModel:
    """Parameters that map daily weather to categories, a 0-100 risk score and a risk level.

    The score blends the weighted mean of four sub-scores with their maximum, so that one
    extreme factor is not averaged away by three low ones. Units are °C, mm and km/h.
    """

    temp_ramp: Ramp = Ramp(33, 45)
    rain_ramp: Ramp = Ramp(0, 35)
    wind_ramp: Ramp = Ramp(30, 80)
    code_severities: Mapping[int, float] = field(default_factory=CODE_SEVERITIES.copy)
    unknown_code_severity: float = 10
    weights: Weights = Weights()
    worst_share: float = 0.6
    mean_share: float = 0.4
    levels: Bands = Bands((25, 50, 75), LEVELS)

    temperature_bands: Bands = Bands(
        (20, 33, 45), ("Fraiche", "Moderee", "Chaude", "Extreme")
    )
    rain_bands: Bands = Bands(
        (MIN_POSITIVE_FLOAT, 15, 35), ("Aucune", "Faible", "Moderee", "Forte")
    )
    wind_bands: Bands = Bands((30, 90), ("Normal", "Fort", "Danger"))
    sky_codes: Mapping[str, Sequence[int]] = field(default_factory=SKY_CODES.copy)
    unknown_sky: str = "Inconnu"

    @property
    def safe_levels(self) -> Sequence[str]:
        """The lower half of the risk levels."""
        return self.levels.labels[: len(self.levels.labels) // 2]

    @property
    def high_levels(self) -> Sequence[str]:
        """The levels above `safe_levels`, at which deliveries are at risk."""
        return self.levels.labels[len(self.safe_levels) :]

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Self:
        """Build a model from parsed JSON settings, using defaults for omitted fields."""
        defaults = cls()
        overrides = {}
        for name, value in settings.items():
            default = getattr(defaults, name, None)
            if isinstance(default, Ramp | Bands | Weights):
                value = type(default)(**value)
            elif name == "code_severities":
                value = {int(code): severity for code, severity in value.items()}
            overrides[name] = value
        return cls(**overrides)


DEFAULT_MODEL = RiskModel()
