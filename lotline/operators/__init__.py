"""Reusable DataFrame -> DataFrame steps the jobs are composed of."""
