"""Dashboard marts: active users, daily sales and cohort retention."""
