"""MLlib withdrawal-risk models: snapshot preprocessing, training, tuning and explanation.

Row-level data stays on the executors. Only category lists, imputation values, counts, histograms
and trees are collected to the driver.
"""
