"""Scalar Column expressions: dates, exact rounding, text classifiers, alert levels."""
