"""Marketing KPIs on Spark: build a campaign master and reports from daily ad and order data."""
