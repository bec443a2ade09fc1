"""Constants for long column names and labels shared across modules."""

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
DELIVERED = "order_delivered_customer_date"
PROMISED = "order_estimated_delivery_date"
CATEGORY = "product_category_name_english"
LATE = "late_delivery"
PROBABILITY = "late_delivery_probability"

# Key columns of a demand series, also called a lane: a category sold into a customer state.
SERIES = ("series_id", "category", "state_id")

# The values of the `split` column.
TRAIN = "train"
VALIDATION = "validation"

# The values of the `model` column in the metric and importance tables.
DELIVERY_MODEL = "Late Delivery Risk"
DEMAND_MODEL = "Demand Forecast"
