"""Models trained on warehouse data. Predictive models train before a cutoff date and predict from that date onward."""

from datetime import date

# A past cutoff runs a backtest, with actuals alongside the predictions. For live predictions, pass today's date.
DEFAULT_CUTOFF = date(2025, 2, 10)
