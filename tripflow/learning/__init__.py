"""Machine learning on trip data. Predictive models train on data before a cut-off date and are evaluated after it."""
