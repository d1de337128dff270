"""Default business parameters for jobs, which callers can override."""

from datetime import date

# The market to analyze.
MARKET_CITY = "Port Harcourt"

# Customers acquired on or after this date form the "new" cohort.
NEW_CUSTOMER_CUTOFF = date(2024, 3, 1)

# A delivery is late if it arrives more than this many days after the expected date.
LATE_AFTER_DAYS = 3

# Delays beyond this many days, early or late, are treated as data entry errors.
MAX_PLAUSIBLE_DELAY_DAYS = 30

# The top percentage of products classified as high demand.
TOP_PERCENT = 20

# Models are trained on orders placed before this date and score the rest.
SCORING_START = date(2024, 10, 1)
