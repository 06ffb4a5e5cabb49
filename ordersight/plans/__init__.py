"""Runnable jobs: functions of (spark, folder) that read the order tables and return or
write reports."""
