"""Define and publish the four analytics models, and build the dashboard metrics from them."""
