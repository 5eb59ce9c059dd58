"""Default business dates and constants shared by the jobs."""

from datetime import datetime

# Purchases before this timestamp are historical data; later ones are the prediction targets.
CUTOFF = datetime(2017, 1, 1)

# End of the outcome month, and the reference date for computing a product's time on the site.
AS_OF = datetime(2017, 2, 1)

SEED = 42

# A purchase is predicted when the score is strictly above this value.
THRESHOLD = 0.5

UNKNOWN = "Unknown"
OTHER = "Other"
NO_DISCOUNT = "No Discount"

# Null marker for a missing listing date in the catalogue export.
MISSING_DATE_MARKER = "\\N"

PAIR_KEY = ["customer_id", "product_id"]
VIEW_KEY = [*PAIR_KEY, "viewed_at"]
LABEL = "purchased"
