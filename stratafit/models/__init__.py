"""Regression models. All per-row work runs in Spark; only model-sized arrays are collected.

For squared error, every solver iterate depends only on the data's means and cross-products. These
sufficient statistics take one pass and are reused across sweeps, steps, penalties and folds.
Logistic, stochastic and very wide models make one pass per iteration over cached blocks instead.
"""
