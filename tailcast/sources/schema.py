"""Column names of the store export and the feature sets built on them."""

KEY = "KEY"
AMOUNT = "target_amount_tableau"
AVG_AMOUNT = "average_target_amount_in_length_of_relationship"
CUISINE = "CUISINE_CAT_origin"
CUISINE_GROUP = "CUISINE_CAT"
CITY = "CITY"
AREA = "AREA"
CHAIN = "CHAIN_ID"
OBSERVED_AT = "observed_at"

# Levels of the coarse cuisine; each has a one-hot column named
# CUISINE_CAT_1_<level with spaces as underscores>.
CUISINE_GROUP_LEVELS = [
    "bread and desert",
    "cafe and coffee shop",
    "cafeteria",
    "chinese cuisine",
    "convenience store",
    "family restaurant",
    "fastfood light meal",
    "foreign ethnic cuisine",
    "hotel and ryokan",
    "italian cuisine",
    "izakaya",
    "japanese cuisine",
    "noodles",
    "other",
    "restaurant",
]


def onehot_column(level: str) -> str:
    """Name of the one-hot column of a coarse cuisine level."""
    return "CUISINE_CAT_1_" + level.replace(" ", "_")


ONEHOT_COLUMNS = [onehot_column(level) for level in CUISINE_GROUP_LEVELS]

FLAGS = ["IS_FAMILY_FRIENDLY", "IS_FRIEND_FRIENDLY", "IS_ALONE_FRIENDLY"]
PRESENCE = ["DINNER_INFO", "LUNCH_INFO", "HOLIDAY", "HOME_PAGE_URL", "PHONE_NUM"]

# Nine continuous store features used for imputation and scaling.
CORE_FEATURES = [
    "AVG_MONTHLY_POPULATION",
    "NUM_SEATS",
    "NEAREST_STATION_INFO_count",
    "DISTANCE_VALUE",
    "RATING_CNT",
    "RATING_SCORE",
    "DINNER_PRICE",
    "LUNCH_PRICE",
    "AGE_RESTAURANT",
]

# Twenty variables correlated with the amount in the band reports.
CORRELATION_VARIABLES = [
    "AVG_MONTHLY_POPULATION",
    "NEAREST_STATION_INFO_count",
    "DISTANCE_VALUE",
    "RATING_CNT",
    "RATING_SCORE",
    "IS_FAMILY_FRIENDLY",
    "IS_FRIEND_FRIENDLY",
    "IS_ALONE_FRIENDLY",
    "DINNER_INFO",
    "LUNCH_INFO",
    "DINNER_PRICE",
    "LUNCH_PRICE",
    "HOLIDAY",
    "HOME_PAGE_URL",
    "PHONE_NUM",
    "NUM_SEATS",
    "AGE_RESTAURANT",
    "CITY_count",
    "rate_count",
    "seats_rate_count",
]

# Four drivers whose means appear in the band profile.
BAND_DRIVERS = ["NUM_SEATS", "AVG_MONTHLY_POPULATION", "RATING_CNT", "RATING_SCORE"]

# Thirty-five classification features: the numeric columns, flags, the
# one-hot cuisine columns and two derived rating columns.
CLASSIFICATION_FEATURES = (
    [
        "AVG_MONTHLY_POPULATION",
        "NEAREST_STATION_INFO_count",
        "DISTANCE_VALUE",
        "RATING_CNT",
        "RATING_SCORE",
        "IS_FAMILY_FRIENDLY",
        "IS_FRIEND_FRIENDLY",
        "IS_ALONE_FRIENDLY",
        "DINNER_INFO",
        "LUNCH_INFO",
        "DINNER_PRICE",
        "LUNCH_PRICE",
        "HOLIDAY",
        "HOME_PAGE_URL",
        "PHONE_NUM",
        "NUM_SEATS",
        "AGE_RESTAURANT",
        "CITY_count",
    ]
    + ONEHOT_COLUMNS
    + ["rate_count", "seats_rate_count"]
)

# The same without the convenience-store column (34 features).
BALANCED_FEATURES = [c for c in CLASSIFICATION_FEATURES if c != onehot_column("convenience store")]

# Fifteen numeric columns of the ensemble, scaled before fitting.
ENSEMBLE_NUMERIC = [
    "AVG_MONTHLY_POPULATION",
    "DISTANCE_VALUE",
    "rate_count",
    "seats_rate_count",
    "DINNER_PRICE",
    "LUNCH_PRICE",
    "AGE_RESTAURANT",
    "NEAREST_STATION_INFO_count",
    "RATING_CNT",
    "RATING_SCORE",
    "DINNER_INFO",
    "LUNCH_INFO",
    "HOME_PAGE_URL",
    "PHONE_NUM",
    "NUM_SEATS",
]
ENSEMBLE_CATEGORIES = ["CUISINE_CAT", "CUISINE_CAT_origin"]
ENSEMBLE_SCALED = [
    "AVG_MONTHLY_POPULATION",
    "DISTANCE_VALUE",
    "rate_count",
    "seats_rate_count",
    "DINNER_PRICE",
    "LUNCH_PRICE",
    "AGE_RESTAURANT",
    "NEAREST_STATION_INFO_count",
    "RATING_CNT",
    "RATING_SCORE",
    "NUM_SEATS",
    "CITY_count",
]

# Six features of the store segmentation (the cuisine cluster is added).
STORE_CLUSTER_FEATURES = [
    "AVG_MONTHLY_POPULATION",
    "NUM_SEATS",
    "NEAREST_STATION_INFO_count",
    "RATING_CNT",
    "RATING_SCORE",
]

# Clustering-range correlation variables.
CLUSTERING_RANGE_VARIABLES = [
    AMOUNT,
    "AVG_MONTHLY_POPULATION",
    "NUM_SEATS",
    "NEAREST_STATION_INFO_count",
    "DINNER_PRICE",
    "IS_FAMILY_FRIENDLY",
]

# Models written to the score log.
LOGGED_MODELS = ["gate", "tree_a", "tree_b", "ridge", "tweedie", "mixture", "blend", "stack", "final"]
GATE_LABELS = ["low", "middle", "high"]
