"""Settings for the feature jobs and models. Defaults are the production values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any, TypeVar

SEED = 42
HOME_CURRENCY = "TWD"

# Default rates in TWD per unit of each currency, used when no rate table is provided.
EXCHANGE_RATES = {
    "AUD": 20.0,
    "CAD": 22.0,
    "CHF": 34.0,
    "CNY": 4.3,
    "EUR": 33.0,
    "GBP": 38.0,
    "HKD": 3.9,
    "JPY": 0.2,
    "MXN": 1.8,
    "NZD": 19.0,
    "SEK": 2.8,
    "SGD": 22.5,
    "THB": 0.85,
    "TWD": 1.0,
    "USD": 30.0,
    "ZAR": 1.6,
}


@dataclass(frozen=True)
class NetworkShape:
    """Dimensions of the graph attention network."""

    layers: int = 2
    heads: int = 4
    head_width: int = 16

    @property
    def width(self) -> int:
        return self.heads * self.head_width


@dataclass(frozen=True)
class PretrainSettings:
    """Masked-feature pre-training settings. Each update is one pass over the subgraph its seed nodes depend on."""

    epochs: int = 40
    learning_rate: float = 1e-3
    weight_decay: float = 1e-5
    dropout: float = 0.6
    batch_size: int = 2048
    mask_rate: float = 0.75
    updates_per_epoch: int = 4


@dataclass(frozen=True)
class FinetuneSettings:
    """Supervised fine-tuning settings.

    Each batch is split into up to ``parts_per_batch`` parts that run as separate tasks. Every epoch uses all batches,
    and each update accumulates as many batches as needed to finish the epoch within ``updates_per_epoch`` updates.
    """

    epoch_limit: int = 200
    patience: int = 20
    learning_rate: float = 3e-4
    min_learning_rate: float = 1e-6
    plateau_epochs: int = 6
    plateau_gain: float = 1e-4
    weight_decay: float = 1e-5
    dropout: float = 0.6
    batch_size: int = 512
    parts_per_batch: int = 4
    updates_per_epoch: int = 128
    fanouts: tuple[int, ...] = (20, 15)
    report_fanouts: tuple[int, ...] = (15, 15)
    focal_alpha: float = 0.25
    focal_gamma: float = 2.0
    train_share: float = 0.8
    negatives_per_positive: int = 10


@dataclass(frozen=True)
class BoostingSettings:
    """Logistic boosted trees, one per round. ``patience`` rounds without a better validation log-loss end the fit.

    ``l2`` penalises large leaves. A tree's splits may be chosen while earlier trees whose rates add up to at most
    ``pending_rate`` are unfinished; with 0, every tree waits for all before it.
    """

    max_trees: int = 2000
    patience: int = 100
    learning_rate: float = 0.01
    max_depth: int = 5
    row_share: float = 0.8
    feature_share: float = 0.8
    min_child_weight: float = 1.0
    max_bins: int = 32
    l2: float = 1.0
    pending_rate: float = 0.05

    @property
    def lookahead(self) -> int:
        """Number of rounds a tree may start early. Capped at ``max_depth``, beyond which there is no speedup."""
        return min(self.max_depth, int(self.pending_rate / self.learning_rate + 1e-9))


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a full pipeline run."""

    seed: int = SEED
    split_ratio: float = 0.8
    folds: int = 5
    manual_threshold: float | None = None
    leak_free: bool = False
    top_node_features: int | None = None
    exchange_rates: Mapping[str, float] = field(default_factory=EXCHANGE_RATES.copy)
    network: NetworkShape = NetworkShape()
    pretrain: PretrainSettings = PretrainSettings()
    finetune: FinetuneSettings = FinetuneSettings()
    boosting: BoostingSettings = BoostingSettings()
    selection: BoostingSettings = BoostingSettings(
        100, learning_rate=0.3, max_depth=6, row_share=1, feature_share=1
    )

    def of_graph_stage(self) -> Settings:
        """Return a copy with the fields used only by the stacking stage reset to their defaults."""
        stacking_only_fields = ("folds", "manual_threshold", "leak_free", "boosting")
        return replace(
            self, **{name: getattr(Settings, name) for name in stacking_only_fields}
        )


Section = TypeVar("Section")


def apply_overrides(settings: Section, overrides: Mapping[str, Any]) -> Section:
    """Return a copy of ``settings`` with nested overrides applied, such as ``{"boosting": {"max_trees": 500}}``."""
    unknown_keys = sorted(set(overrides) - {item.name for item in fields(settings)})
    if unknown_keys:
        raise ValueError(
            f"unknown settings for {type(settings).__name__}: {', '.join(unknown_keys)}"
        )
    merged = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        if is_dataclass(current):
            merged[name] = apply_overrides(current, value)
        else:
            merged[name] = tuple(value) if isinstance(value, list) else value
    return replace(settings, **merged)
