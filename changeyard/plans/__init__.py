"""End-to-end jobs and queries; each query takes ``(spark, folder)`` and returns a DataFrame."""
