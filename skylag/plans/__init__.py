"""Runnable jobs and multi-step plans (dashboard refresh, stored summaries)."""
