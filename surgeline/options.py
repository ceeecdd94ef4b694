"""Configuration for a training run."""

from dataclasses import dataclass, fields

HIST_DAYS = 7
FUTURE_DAYS = 14
VAL_FRAC = 0.15
SEARCH_STRATEGIES = ("full", "halving")


@dataclass(frozen=True)
class TrainingOptions:
    """Settings that determine which models a training run produces.

    Attributes:
        hist_days: Days of history in an example.
        future_days: Forecast horizon in days. A flood within it makes the example positive.
        val_frac: Fraction of each station's examples, the most recent, held out for validation.
        trials: Number of random hyperparameter configurations to try.
        keep: Number of top trials included in the ensemble.
        seed: Base seed for all random sampling and model fitting.
        round_limit: Maximum number of boosting rounds (trees) per trial.
        patience: Consecutive rounds without a lower validation loss before a trial stops early.
        round_floor: Minimum number of rounds that a refit's tree count is scaled from.
        max_bins: Number of equal-frequency bins per feature used for split finding.
        search: 'full' runs every trial to completion. 'halving' uses successive halving: all trials
            get a few rounds, then the better half gets twice as many, until ``keep`` remain.
        first_rounds: Initial number of rounds for every trial in a halving search.
        store_every: Number of rounds between checkpoints of a running fit.
    """

    hist_days: int = HIST_DAYS
    future_days: int = FUTURE_DAYS
    val_frac: float = VAL_FRAC
    trials: int = 80
    keep: int = 5
    seed: int = 42
    round_limit: int = 15_000
    patience: int = 350
    round_floor: int = 50
    max_bins: int = 256
    search: str = "full"
    first_rounds: int = 50
    store_every: int = 25

    def __post_init__(self) -> None:
        if not 0 < self.val_frac < 1:
            raise ValueError("val_frac must lie strictly between 0 and 1")
        if self.search not in SEARCH_STRATEGIES:
            raise ValueError(f"search must be one of {', '.join(SEARCH_STRATEGIES)}")
        for field in fields(self):
            if (
                field.type is int
                and field.name != "seed"
                and getattr(self, field.name) < 1
            ):
                raise ValueError(f"{field.name} must be at least 1")
