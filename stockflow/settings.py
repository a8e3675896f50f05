"""Reorder policy settings."""

from dataclasses import dataclass


@dataclass(frozen=True)
class PolicySettings:
    """Parameters for calculating reorder levels and the overstock threshold.

    Attributes:
        safety_factor: Standard deviations of lead-time demand held as safety stock;
            1.65 targets a 95% cycle service level.
        review_period: Days of demand between the reorder point and the order-up-to level.
        policy_window: Lookback window, in days, for calculating reorder levels.
        buffer_days: Days of cover allowed above the target before stock counts as overstock.
        recent_window: Lookback window, in days, for measuring the current demand rate.
    """

    safety_factor: float = 1.65
    review_period: int = 7
    policy_window: int = 120
    buffer_days: int = 21
    recent_window: int = 28

    def __post_init__(self) -> None:
        if min(self.policy_window, self.recent_window) < 1:
            raise ValueError("policy_window and recent_window must be at least one day")
        if min(self.safety_factor, self.review_period, self.buffer_days) < 0:
            raise ValueError(
                "safety_factor, review_period and buffer_days must not be negative"
            )


DEFAULT_POLICY = PolicySettings()
