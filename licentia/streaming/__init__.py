"""Structured Streaming jobs that clean and merge the portal's data as it arrives.

No job uses a watermark, so late data is never dropped. Each job can be stopped at any time and
restarted with the same root folder without losing or duplicating rows.
"""
