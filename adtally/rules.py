"""Business rules shared by all jobs. Operators use them as default arguments."""

# Ad rows with a click-through rate above this threshold are treated as bot traffic.
MAX_DAILY_CTR = 0.5

# A campaign gets one flag each for a click-through rate and a conversion rate below this
# quantile of all campaigns, and one for a return on ad spend (ROAS) below the minimum.
LOW_RATE_QUANTILE = 0.25
MIN_ROAS = 1.5

# A campaign with at least this many flags is an underperformer.
MIN_UNDERPERFORMER_FLAGS = 2

# Below this ROAS a campaign loses money, and its spend counts as wasted.
BREAK_EVEN_ROAS = 1.0

# Performance tiers from worst to best, and the inclusive ROAS upper bound of all but the last.
TIERS = ("Poor", "Below Average", "Good", "Excellent")
TIER_UPPER_BOUNDS = (0.5, 1.5, 3.0)

# Recommended action for a campaign, keyed by flag count.
ACTIONS_BY_FLAG_COUNT = {3: "PAUSE IMMEDIATELY", 2: "REVIEW & OPTIMIZE"}
DEFAULT_ACTION = "MONITOR"

# Recommended budget increase for the best campaign type, in percent.
SCALE_UP_PCT = 20

# Number of campaigns in the top-N and bottom-N reports.
DEFAULT_TOP_N = 10

# Number of decimal places for each published KPI.
KPI_DECIMAL_PLACES = {
    "ctr": 4,
    "cvr": 4,
    "cpc": 2,
    "cpa": 2,
    "roas": 2,
    "roi_pct": 1,
    "cpm": 2,
    "revenue_per_click": 2,
}
