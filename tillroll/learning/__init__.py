"""Machine learning models trained on the shop's historical data.

The predictive jobs hold out the most recent period, train only on earlier data, and return predictions
alongside actuals, so every run also backtests the model. To predict beyond the end of the data, set
``look_ahead`` or use a holdout of zero days.
"""
