"""Vocabulary, feature layout and default constants of the propensity model."""

from __future__ import annotations

# Acquisition channel whose signups are modelled.
TARGET_MEDIA_ID = 8
# Earliest signup date of the training population.
TRAINING_START = "2017-04-01"
# A training member must be this many days old so that conversion can be judged.
MATURITY_DAYS = 90
# Recent signups between these ages (in days) are ranked.
SCORING_MAX_DAYS = 90
SCORING_MIN_DAYS = 3
# Early engagement counts page views up to this many hour boundaries after signup.
OBSERVATION_HOURS = 72
# Listed members lose applications made within this many days of signup.
EXCLUSION_DAYS = 90
# Run date of the snapshot the jobs were written against; pass ``as_of`` for other snapshots.
DEFAULT_AS_OF = "2025-01-01"
# Past day on which a backtest replays the ranking.
BACKTEST_CUTOFF = "2024-10-01"

# The 18 page categories, in the column order of the wide table.
PAGE_CATEGORIES = (
    "detail", "edit_hope", "edit_resume", "edit_scout", "else", "entry", "login",
    "mypage_consider", "mypage_index", "mypage_scout", "register", "search_city",
    "search_hello", "search_multi", "search_other", "search_pref", "search_user", "voice_compa",
)
# Raw page types that are their own category.
PASS_THROUGH_PAGE_TYPES = (
    "detail", "entry", "voice_compa", "search_other", "search_user", "search_city",
    "search_pref", "search_multi", "search_hello", "login", "register",
)
# Raw page types split by the first matching URL substring, in matching order.
EDIT_URL_RULES = (("resume", "edit_resume"), ("scout", "edit_scout"), ("hope", "edit_hope"))
MYPAGE_URL_RULES = (
    ("consider", "mypage_consider"), ("scout", "mypage_scout"), ("index", "mypage_index"),
)
# Fallback category of every other page view.
OTHER_PAGE_CATEGORY = "else"

# Mail provider families, in matching order; anything else is "other".
MAIL_FAMILIES = ("gmail", "yahoo", "ezweb", "icloud", "softbank", "docomo")
OTHER_MAIL_FAMILY = "other"

# Engagement measures, in the column order of the wide table.
MEASURES = ("trajectory", "hit", "stay")
# Categories the 54-feature model leaves out.
UNMODELLED_CATEGORIES = ("else", "entry")
# Profile attributes turned into target-encoded features, in feature order.
CATEGORY_ATTRIBUTES = (
    "landing_page_type", "pref_id", "occupation_id", "os", "mail_domain_type", "age",
)
# Profile attributes in the column order of the profile extract and the wide table's struct.
PROFILE_ATTRIBUTES = ("landing_page_type", "os", "pref_id", "occupation_id", "age", "mail_domain_type")
# Width of the age buckets used as the age category.
AGE_BUCKET_YEARS = 5
# The label column.
LABEL = "entry_flg"
# Missing categories are encoded as this string.
MISSING_CATEGORY = "0"

# Principal components of the pca modelling mode.
PCA_COMPONENTS = 20

# Model search defaults: C grid of 100 log-spaced values from 1e-10 to 1e10, 100 folds.
C_GRID_SIZE = 100
C_GRID_MIN_EXP = -10.0
C_GRID_MAX_EXP = 10.0
CV_FOLDS = 100
TEST_SHARE = 0.2
SEED = 42
# Probability above which a member is predicted to apply.
DECISION_THRESHOLD = 0.5
# Clipping of hard predictions in the log loss.
LOG_LOSS_EPS = 1e-15


def measure_columns(categories=None) -> list[str]:
    """``{category}_{measure}`` names, trajectory first, then hit, then stay."""
    cats = PAGE_CATEGORIES if categories is None else categories
    return [f"{c}_{m}" for m in MEASURES for c in cats]


def modelled_categories() -> tuple[str, ...]:
    return tuple(c for c in PAGE_CATEGORIES if c not in UNMODELLED_CATEGORIES)


def encoded_columns() -> list[str]:
    return [f"{a}_encode" for a in CATEGORY_ATTRIBUTES]


def feature_columns(all_categories: bool = False) -> list[str]:
    """Ordered model features: 48 (or 54) behaviour measures, then the six encodings."""
    cats = PAGE_CATEGORIES if all_categories else modelled_categories()
    return measure_columns(cats) + encoded_columns()


def component_columns(k: int = PCA_COMPONENTS) -> list[str]:
    return [f"pc_{i}" for i in range(k)]


def c_grid(size: int = C_GRID_SIZE, lo: float = C_GRID_MIN_EXP, hi: float = C_GRID_MAX_EXP):
    """Log-spaced inverse regularisation strengths, smallest first."""
    import numpy as np

    return [float(c) for c in np.logspace(lo, hi, size)]
