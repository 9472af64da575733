"""Constants for the values and identifiers used by the source systems."""

# Payment status and payment type values from the billing system, lowercased.
SUCCESS_STATUS = "успешно"
AUTOPAY_TYPE = "автоплатеж"
PRIMARY_TYPE = "первичный"

# Publisher names and web traffic source IDs that indicate organic (unpaid) traffic, lowercased.
ORGANIC_PUBLISHERS = ("органика", "organic", "(organic)", "(not set)", "none", "")
ORGANIC_SOURCES = ("direct", "organic", "internal")

# Tracked web conversion goals: the video goal and the simple goal.
GOALS = ("vod", "simple")

# Fallback tracker for payments that cannot be attributed to an install with a tracker name.
UNKNOWN_TRACKER = "unknown"

# Placeholders for an unknown payer or device. Many unrelated users share these values.
PLACEHOLDER_EMAIL = "guest@example.com"
PLACEHOLDER_DEVICE = "0000000000000000"

# Business-specific defaults; every job that uses them accepts overrides as arguments.
BILLING_APP_IDS = (561, 582)
PUSH_SENDER_APP_IDS = (11, 12, 13, 14, 15)
PUSH_CAMPAIGN = "Demo push"
PUSH_KEYWORD = "demo"
EXCLUSION_DOMAIN = "example.com"
