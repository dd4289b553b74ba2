"""Models trained on cleaned invoice lines: segments, forecasts, recommendations and anomalies.

The predictive models hold out the most recent period. They train only on earlier data and return
actuals alongside predictions, so every run is also a backtest. With a holdout of zero, they train
on all the data and predict future dates.
"""
