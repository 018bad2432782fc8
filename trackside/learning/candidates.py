"""The four kinds of classifier that compete, and the settings that are searched for each."""

import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import cycle, product

from trackside.domain import SEED
from trackside.learning.boosting import fit_depthwise, fit_leafwise
from trackside.learning.classifier import Classifier
from trackside.learning.forest import UNLIMITED_DEPTH, fit_forests
from trackside.learning.grid import N_BINS
from trackside.learning.linear import fit_logistic
from trackside.learning.samples import TrainingSample

Hyperparameters = Mapping[str, float]

N_SEARCH_TRIALS = 20


@dataclass(frozen=True)
class Candidate:
    """A kind of classifier with its search.

    `learner` fits each of some settings on each of some samples. `draws` settings are drawn from
    the `space` without replacement; with None, the whole grid is tried in order.
    `settings_at_once` bounds how many settings' models are held in memory together. Trees see
    each number in at most `n_bins` bins; candidates that are tuned together share the finest.
    A learner that `shares_jobs` among its samples takes hardly longer for one more.
    """

    name: str
    learner: Callable[[Sequence[TrainingSample], Sequence[Hyperparameters]], Sequence]
    space: Mapping[str, Sequence[float]]
    draws: int | None = N_SEARCH_TRIALS
    settings_at_once: int = 5
    n_bins: int = N_BINS
    shares_jobs: bool = False

    def settings(self) -> list[Hyperparameters]:
        """The settings to try. Asking for more draws keeps the earlier ones."""
        grid = [
            dict(zip(self.space, row, strict=True))
            for row in product(*self.space.values())
        ]
        if self.draws is None:
            return grid
        dice = random.Random(SEED)
        return [
            grid.pop(dice.randrange(len(grid)))
            for _ in range(min(self.draws, len(grid)))
        ]

    def fit_all(
        self, samples: Sequence[TrainingSample], settings: Sequence[Hyperparameters]
    ) -> list[Classifier]:
        """A classifier for every setting and sample, setting by setting."""
        return [
            Classifier(sample.class_names, sample.preparation, scorer)
            for scorer, sample in zip(self.learner(samples, settings), cycle(samples))
        ]

    def fit(self, sample: TrainingSample, setting: Hyperparameters) -> Classifier:
        return self.fit_all([sample], [setting])[0]

    def narrowed(self, draws: int | None, **ranges: Sequence[float]) -> "Candidate":
        """The same kind of classifier with another budget."""
        return replace(self, draws=draws, space={**self.space, **ranges})


# The search ranges of a full training.
LOGISTIC = Candidate(
    "logistic_regression",
    fit_logistic,
    {"c": (0.1, 0.3, 1.0, 3.0, 10.0)},
    draws=None,
    n_bins=0,
)
FOREST = Candidate(
    "random_forest",
    fit_forests,
    {
        "n_trees": (300, 500, 800),
        "max_depth": (10, 20, 30, UNLIMITED_DEPTH),
        "min_split": (2, 5, 10),
        "min_leaf": (1, 2, 4),
    },
    settings_at_once=2,
)
DEPTHWISE = Candidate(
    "boosted_depthwise",
    fit_depthwise,
    {
        "n_rounds": (200, 400, 600),
        "learning_rate": (0.01, 0.05, 0.1),
        "tree_size": (3, 5, 7, 9),
    },
    shares_jobs=True,
)
LEAFWISE = Candidate(
    "boosted_leafwise",
    fit_leafwise,
    {
        "n_rounds": (200, 400, 600),
        "learning_rate": (0.01, 0.05, 0.1),
        "tree_size": (15, 31, 63),
    },
    shares_jobs=True,
)

# Where candidates tie, the earlier one wins.
FULL_SEARCH = (LOGISTIC, FOREST, DEPTHWISE, LEAFWISE)

# The same contest with two small settings each, for interactive runs.
QUICK_SEARCH = (
    LOGISTIC.narrowed(None, c=(0.1, 1.0)),
    FOREST.narrowed(2, n_trees=(30,), max_depth=(8, 10)),
    DEPTHWISE.narrowed(2, n_rounds=(6, 12), learning_rate=(0.3,), tree_size=(3,)),
    LEAFWISE.narrowed(2, n_rounds=(6, 12), learning_rate=(0.3,), tree_size=(15,)),
)
