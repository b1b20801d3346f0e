"""The seventeen standard planning reports.

These preserve the counting conventions behind the published figures; non-obvious ones are noted
in each report's docstring. String comparisons are exact, null grouping keys form their own
groups, and source rows are not deduplicated.
"""
