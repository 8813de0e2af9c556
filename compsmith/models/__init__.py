"""Spark ML models. Each is fitted eagerly when called; only coefficients are collected."""
