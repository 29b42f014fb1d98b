"""riskmon: monitoring of deployed credit-risk models on Spark.

Given a training baseline and monthly batches of loan applications, the library
cleans the data, derives features, scores and approves loans, measures feature
and score drift, ranking quality and calibration, totals expected loss and
profit, and turns those metrics into alerts and retraining decisions.

Every operator takes and returns DataFrames and groups by caller-chosen columns
(``by``), so one plan covers every month, partner or model version at once.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
