"""Reports, chart data and dashboard measures over the scored country panel.

All functions take DataFrames with one row per country and year and scores rounded to two decimals,
so they work on both freshly computed scores and the stored score table.
"""
