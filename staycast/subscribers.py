"""Schema, column roles and consistency rules for a telecom provider's subscriber table."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from staycast.spec import Rule, TableSpec

ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

# Export columns, in CSV field order.
COLUMNS = (
    "customer_id",
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tenure",
    "phone_service",
    "multiple_lines",
    "internet_service",
    *ADD_ONS,
    "contract",
    "paperless_billing",
    "payment_method",
    "monthly_charges",
    "total_charges",
    "churn",
)

# All other columns are strings, including total_charges, which is blank for new subscribers.
NUMBER_TYPES = {
    "senior_citizen": LongType(),
    "tenure": LongType(),
    "monthly_charges": DoubleType(),
}

SCHEMA = StructType(
    [StructField(name, NUMBER_TYPES.get(name, StringType())) for name in COLUMNS]
)

# Display names for labels 0 and 1 in reports.
CLASS_NAMES = ("No Churn", "Churn")

# Values associated with the highest churn rates, as name: (column, value).
RISK_SIGNALS = {
    "month_to_month": ("contract", "Month-to-month"),
    "electronic_check": ("payment_method", "Electronic check"),
    "senior": ("senior_citizen", 1),
}

_YES_NO = ("Yes", "No")

SUBSCRIBERS = TableSpec(
    key=("customer_id",),
    target="churn",
    positive="Yes",
    negative="No",
    numeric=("tenure", "monthly_charges", "total_charges"),
    binary=(
        "gender",
        "senior_citizen",
        "partner",
        "dependents",
        "phone_service",
        "paperless_billing",
    ),
    categorical=(
        "multiple_lines",
        "internet_service",
        *ADD_ONS,
        "contract",
        "payment_method",
    ),
    profiled=(
        "contract",
        "payment_method",
        "internet_service",
        "senior_citizen",
        "paperless_billing",
    ),
    rules=(
        Rule("phone", "phone_service", "No", ("multiple_lines",), "No phone service"),
        Rule(
            "internet",
            "internet_service",
            "No",
            ADD_ONS,
            "No internet service",
            "all_addons",
        ),
    ),
    # All binary features, including gender, share one case-sensitive mapping.
    binary_codes={"Yes": 1, "No": 0, "Male": 1, "Female": 0},
    domains={
        "gender": ("Male", "Female"),
        "senior_citizen": ("0", "1"),
        "partner": _YES_NO,
        "dependents": _YES_NO,
        "phone_service": _YES_NO,
        "multiple_lines": (*_YES_NO, "No phone service"),
        "internet_service": ("DSL", "Fiber optic", "No"),
        **dict.fromkeys(ADD_ONS, (*_YES_NO, "No internet service")),
        "contract": ("Month-to-month", "One year", "Two year"),
        "paperless_billing": _YES_NO,
        "payment_method": (
            "Bank transfer (automatic)",
            "Credit card (automatic)",
            "Electronic check",
            "Mailed check",
        ),
        "churn": _YES_NO,
    },
    age="tenure",
)
