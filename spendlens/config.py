"""Tunable constants of the calibration and month-close jobs.

Every value that the original spreadsheet workflow hard-coded is a field here,
so a data team can change a rule without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ledger labels as the spreadsheet export writes them.
EXPENSE_LABEL = "支出"
INCOME_LABEL = "收入"

# Parameter names of the calibration parameter sheet: large-event threshold,
# routine spending level, 30-day trend drift, weekend fold change, last calibration date.
PARAM_THRESHOLD = "大額事件門檻(P95)"
PARAM_LEVEL = "基礎消費水位(STL)"
PARAM_DRIFT = "30天趨勢漂移"
PARAM_WEEKEND = "週末效應倍率(STL)"
PARAM_CALIBRATED = "上次校準日期"

# Feature names of the nine forecasting predictors, in model order, as they are
# published in the diagnostics sheet.
FEATURE_NAMES = (
    "DayOfWeek",
    "IsWeekend",
    "Lag_1",
    "Lag_7",
    "Rolling_Mean_3",
    "Rolling_Mean_7",
    "Days_To_Month_End",
    "Days_To_Payday",
    "Low_Spend_Streak",
)
# The same predictors as model_frame columns, in the same order.
FEATURE_COLUMNS = (
    "weekday",
    "is_weekend",
    "lag_1",
    "lag_7",
    "mean_3",
    "mean_7",
    "days_to_month_end",
    "days_to_payday",
    "low_streak",
)


@dataclass(frozen=True)
class Config:
    """Parameters of every rule; the defaults reproduce the household workflow."""

    # Categories that are fixed bills or investments rather than discretionary spend:
    # stocks, fixed bills.
    excluded_categories: tuple[str, ...] = ("股票", "固定帳單")
    large_quantile: float = 0.95
    approx_accuracy: int = 10000
    payday: int = 5
    low_quantile: float = 0.25
    low_lookback: int = 12
    low_min_samples: int = 4
    train_days: int = 90
    test_days: int = 30
    ewma_span: int = 7
    ridge_alpha: float = 1.0
    month_days: float = 30.0
    stl_period: int = 7
    drift_offset: int = 29
    min_category_rows: int = 20
    corr_lags: tuple[int, ...] = (1, 2, 3)
    min_lag_pairs: int = 30
    significance: float = 0.05
    k_values: tuple[int, ...] = (2, 3, 4, 5, 6)
    seed: int = 42
    restarts: int = 10
    smoothing: float = 0.3
    weekend_lead_floor: float = 1.5
    concentration_pct: float = 40.0
    goal_factor: float = 0.9
    goal_min_baseline: float = 1000.0
    goals_shown: int = 3
    # Categories that get a reduction goal, in goal order: drinks, meals,
    # snacks/late-night food, household, leisure/travel/toys, clothing/haircut,
    # electronics/appliances.
    goal_categories: tuple[str, ...] = (
        "飲料",
        "餐費",
        "點心/消夜",
        "居家生活",
        "娛樂/旅遊/玩具",
        "服飾/理髮",
        "3C/家電",
    )
    # Pattern names by rising mean daily total: saving day, ordinary day,
    # spending day, splurge day, extreme day, other.
    pattern_names: tuple[str, ...] = ("省錢日", "一般日", "花費日", "爆買日", "極端日", "其他")

    @property
    def ewma_alpha(self) -> float:
        return 2.0 / (self.ewma_span + 1.0)


DEFAULT = Config()
