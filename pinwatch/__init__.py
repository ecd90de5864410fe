"""Audit identity-service activity by postal code ("pincode") with PySpark.

Three feeds report daily counts of biometric updates, demographic updates and enrolments. The
library consolidates them into a monthly panel, flags months in which the update feeds are
imbalanced, segments and profiles the pincodes, and publishes reports and chart tables.
"""

from pinwatch.config import DEFAULTS, AuditConfig

__all__ = ["DEFAULTS", "AuditConfig"]
