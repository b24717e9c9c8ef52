"""Default thresholds and weights, kept in frozen dataclasses so callers can override them."""

from __future__ import annotations

from dataclasses import dataclass, field

# Calendar origin of the hour counter `step`: 2020-01-01 00:00 UTC, as epoch seconds.
STEP_EPOCH_SECONDS = 1_577_836_800
STEP_ORIGIN_DATE = "2020-01-01"

MONEY_COLUMNS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
NUMERIC_COLUMNS = ("step",) + MONEY_COLUMNS + ("isFraud", "isFlaggedFraud")
PAYMENT_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds and weights of the four AML rules."""

    large_amount: float = 10_000.0
    structuring_limit: float = 9_000.0
    structuring_window_rows: int = 24
    rapid_min_rows: int = 5
    rapid_min_short_gaps: int = 4
    rapid_max_gap_steps: int = 10
    weight_large: float = 2.0
    weight_structuring: float = 3.0
    weight_rapid: float = 2.0
    weight_watchlist: float = 3.0
    max_score: float = 10.0
    suspicious_score: float = 2.0
    # A sender with more rows than this is cut into blocks for the window rules (see functions.skew).
    hot_key_block_rows: int = 2_000_000


@dataclass(frozen=True)
class FusionConfig:
    """Weights of the fused risk score and the floor of the adaptive high-risk cut."""

    weight_rule: float = 1.0
    weight_ml: float = 3.0
    weight_network: float = 2.0
    min_threshold: float = 2.0
    std_multiplier: float = 1.5


@dataclass(frozen=True)
class GraphConfig:
    """Payment-graph limits."""

    max_cycle_length: int = 10
    fan_threshold: int = 10
    min_top_central: int = 100
    central_fraction_divisor: int = 10


@dataclass(frozen=True)
class MetricMinimums:
    """Minimum acceptable model-quality figures."""

    accuracy: float = 0.90
    precision: float = 0.85
    recall: float = 0.80
    f1: float = 0.85
    auc: float = 0.90

    def as_dict(self) -> dict[str, float]:
        return {"accuracy": self.accuracy, "precision": self.precision, "recall": self.recall,
                "f1": self.f1, "auc": self.auc}


@dataclass(frozen=True)
class MerchantBenchmarks:
    """Industry reference values a merchant is compared with."""

    fraud_rate: float = 0.02
    avg_risk_score: float = 3.5
    typical_amount: float = 5_000.0


@dataclass(frozen=True)
class OnboardingLists:
    """Term lists of the merchant onboarding assessment."""

    # Industries that score as high risk (matched as lower-case substrings).
    high_risk_industries: tuple[str, ...] = (
        "gambling", "casino", "betting", "cryptocurrency", "crypto", "bitcoin",
        "adult entertainment", "forex", "money transfer", "remittance", "precious metals",
        "jewelry", "arms", "weapons", "tobacco", "cannabis", "pawn shop",
        "cash intensive business", "money service business",
    )
    # Industries that score as medium risk (matched as lower-case substrings).
    medium_risk_industries: tuple[str, ...] = (
        "real estate", "car dealer", "art dealer", "nonprofit", "charity", "travel agency",
        "import export", "consulting",
    )
    # Countries that score as high risk (lower-cased, trimmed, matched exactly).
    high_risk_countries: tuple[str, ...] = (
        "iran", "north korea", "myanmar", "afghanistan", "syria", "yemen",
    )
    # Countries under monitoring (lower-cased, trimmed, matched exactly).
    monitored_countries: tuple[str, ...] = ("cayman islands", "panama", "uae", "philippines")


@dataclass(frozen=True)
class ModelConfig:
    """Model training settings."""

    seed: int = 42
    test_fraction: float = 0.2
    gbt_trees: int = 100
    gbt_depth: int = 6
    gbt_step: float = 0.1
    # Each tree node keeps at least this share of the (class-weighted) training weight, so a
    # heavily weighted fraud row cannot get a leaf of its own; it is a fraction, so it scales.
    gbt_min_weight_fraction: float = 0.02
    # Boosted trees that grow where the loss falls most instead of level by level.
    leafwise_trees: int = 100
    leafwise_leaves: int = 31
    leafwise_step: float = 0.05
    leafwise_bins: int = 64
    leafwise_min_rows: int = 20
    leafwise_min_weight_fraction: float = 0.02
    rf_trees: int = 100
    rf_depth: int = 10
    lr_max_iter: int = 1000
    iforest_trees: int = 100
    iforest_sample: int = 256
    ae_hidden: int = 14
    ae_epochs: int = 50
    ae_batch: int = 256
    extra: dict = field(default_factory=dict)
